"""Shared pieces of the jobs: table access, written tables, reference SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pelage.session import work_dir
from pelage.sources.tables import read_table

DEFAULT_SEED = 42
MAIN_BACKBONE = "stand_in_r18_pool"
BASELINE_RUN = "hf-base"

_HERE = os.path.dirname(os.path.abspath(__file__))
_SQL_DIRS = (_HERE, os.path.join(os.path.dirname(_HERE), "streaming"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def write_table(df: DataFrame, spark: SparkSession, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table in the shared work folder and read it back.

    The read-back cuts the lineage: later stages and retries start from the
    written files instead of recomputing the plan.
    """
    path = work_dir(spark, "tables", name, fresh=True)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def reference_sql(name: str) -> str | None:
    """The SQL statement shipped beside a job, if it has one."""
    for folder in _SQL_DIRS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as f:
                return f.read()
    return None
