"""Each run's early-stopping state, kept current from a stream of epoch logs.

The merged history is kept as a table: each micro-batch appends its epochs, one
row each, and the batch job's merge and stopping rule run over the table on
read. So late, repeated and re-logged epochs give the same state as the batch
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pelage.operators import runs as R
from pelage.sources import changelog
from pelage.sources.tables import read_table, stream_table
from pelage.streaming.common import run_available, stream_dirs


def _merged(changes: DataFrame) -> DataFrame:
    return R.merge_history(changes.drop(changelog.CHANGE_COLUMN))


def current_states(spark: SparkSession, table_path: str, run_configs: DataFrame) -> DataFrame:
    history = changelog.current(spark, table_path, _merged)
    if history is None:
        return spark.createDataFrame([], "run_id string, stop_epoch int, baseline double, "
                                         "counter int, last_epoch int")
    return R.early_stop(history, run_configs)


def start_run_monitor(spark: SparkSession, source_dir: str, checkpoint: str, table_path: str,
                      max_files_per_trigger: int | None = None, compact_every: int = 100) -> None:
    logs = stream_table(spark, source_dir, "run_epochs", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.append_changes(R.merge_history(batch), table_path, batch_id)
        if batch_id and batch_id % compact_every == 0:
            changelog.compact(spark, table_path, _merged)

    run_available(logs.writeStream.foreachBatch(upsert), checkpoint, "stream_run_monitor")


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream epoch logs into the history and return each run's stopping state."""
    checkpoint, table_path = stream_dirs(spark, "stream_run_monitor", data_dir)
    start_run_monitor(spark, data_dir, checkpoint, table_path)
    return current_states(spark, table_path, read_table(spark, data_dir, "run_configs"))
