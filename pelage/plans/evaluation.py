"""Jobs over logged logits: row checks, predictions, losses, batch and epoch
metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.operators import manifest as M
from pelage.operators import metrics as X
from pelage.plans.common import table, write_table

log = logging.getLogger(__name__)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "scored_rows")


def _configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "run_configs")


def validate_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scored rows with copies and problem; rows with a problem are
    written to a quarantine table."""
    checked = write_table(X.checked_scored_rows(_scored(spark, data_dir)), spark,
                          "scored_rows_checked")
    quarantine = write_table(checked.filter(F.col("problem").isNotNull()), spark,
                             "scored_rows_quarantine")
    log.info("scored rows quarantined: %d", quarantine.count())
    return checked.select("run_id", "epoch", "phase", "batch_id", "file_id", "scored_at",
                          "copies", "problem")


def predict_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard predictions for every scored row."""
    return X.predict_scored(_scored(spark, data_dir))


def row_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row cross-entropy and class weight from the run's settings."""
    return X.row_cross_entropy(_scored(spark, data_dir), _configs(spark, data_dir))


def batch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean loss, size and correct count of every batch."""
    return X.batch_losses(_scored(spark, data_dir), _configs(spark, data_dir))


def evaluate_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and accuracy per run, epoch and phase, averaged over batches."""
    return X.evaluate_epoch(batch_losses(spark, data_dir))


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch loss and accumulated accuracy after each batch.

    The batch table (one row per batch) is written first: the running sums
    read it twice (local sums and block totals), and the scored rows should
    be scanned and shuffled once.
    """
    return X.running_accuracy(write_table(batch_losses(spark, data_dir), spark, "batch_losses"))


def compare_weight_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether class weighting helps the rarer class: recalls by weight mode."""
    return X.recall_by_weight_mode(_scored(spark, data_dir), _configs(spark, data_dir))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images whose name and predictions disagree, to find misnamed photos."""
    return X.label_errors(M.labelled_manifest(table(spark, data_dir, "image_files")), _scored(spark, data_dir))
