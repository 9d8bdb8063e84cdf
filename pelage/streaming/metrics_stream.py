"""Per-epoch loss and accuracy kept current while scored rows stream in.

Rows seen before are dropped in the stream's state. What is left of each
micro-batch is reduced to sums per training batch and appended; the sums are
added up on read, so no row is read again however long the stream runs, and
late rows count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.operators import metrics as X
from pelage.sources import changelog
from pelage.sources.tables import read_table, stream_table
from pelage.streaming.common import run_available, stream_dirs

SUMS = ["n", "weight_sum", "loss_sum", "correct"]

def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*X.BATCH).agg(*[F.sum(c).alias(c) for c in SUMS])


def current_metrics(spark: SparkSession, sums_path: str) -> DataFrame:
    """Loss and accuracy per run, epoch and phase as of all rows read so far."""
    sums = changelog.current(spark, sums_path, _added_up)
    if sums is None:
        return spark.createDataFrame([], "run_id string, epoch int, phase string, n bigint, "
                                         "loss double, accuracy double")
    return X.evaluate_epoch(X.losses_of(sums))


def start_metrics_stream(spark: SparkSession, source_dir: str, run_configs: DataFrame,
                         checkpoint: str, sums_path: str,
                         max_files_per_trigger: int | None = None,
                         compact_every: int = 100) -> None:
    scored = stream_table(spark, source_dir, "scored_rows", max_files_per_trigger)
    new = scored.select(*X.SCORED_COLUMNS).filter(X.scored_problem().isNull()).dropDuplicates()

    def update(batch: DataFrame, batch_id: int) -> None:
        changelog.append_changes(X.batch_sums(batch, run_configs), sums_path, batch_id)
        if batch_id and batch_id % compact_every == 0:
            changelog.compact(spark, sums_path, _added_up)

    run_available(new.writeStream.foreachBatch(update), checkpoint, "epoch_metrics_stream")


def epoch_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scored rows into per-epoch metrics and return the metrics table."""
    checkpoint, sums_path = stream_dirs(spark, "epoch_metrics_stream", data_dir)
    start_metrics_stream(spark, data_dir, read_table(spark, data_dir, "run_configs"),
                         checkpoint, sums_path)
    return current_metrics(spark, sums_path)
