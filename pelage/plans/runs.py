"""Jobs over training runs: merged history, early stopping, saved epochs,
summaries, schedules, resume points and checkpoint audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pelage.operators import runs as R
from pelage.plans.common import table
from pelage.session import work_dir
from pelage.sources import changelog


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.merge_history(table(spark, data_dir, "run_epochs"))


def upsert_history_table(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge logged epochs into the history table at ``path``; returns it."""
    changelog.append_changes(updates.select(*R.HISTORY_COLUMNS), path)
    return changelog.current(spark, path, lambda d: R.merge_history(d.drop(changelog.CHANGE_COLUMN)))


def run_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every logged epoch into a history table keyed by run and epoch."""
    path = work_dir(spark, "run_history", fresh=True)
    return upsert_history_table(spark, path, table(spark, data_dir, "run_epochs"))


def early_stop_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on validation accuracy for every run."""
    return R.early_stop(history(spark, data_dir), table(spark, data_dir, "run_configs"),
                        "valid_acc", "max")


def early_stop_on_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping in minimising mode on validation loss."""
    return R.early_stop(history(spark, data_dir), table(spark, data_dir, "run_configs"),
                        "valid_loss", "min")


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs at which each run saves a checkpoint."""
    h = history(spark, data_dir)
    stops = R.early_stop(h, table(spark, data_dir, "run_configs"), "valid_acc", "max")
    return R.best_epochs(h, stops)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per run."""
    return R.run_summary(table(spark, data_dir, "run_epochs"))


def lr_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged against expected cosine learning rates."""
    return R.lr_schedule(history(spark, data_dir), table(spark, data_dir, "run_configs"))


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each configured run restarts, from its latest checkpoint."""
    return R.resume_point(table(spark, data_dir, "run_configs"),
                          table(spark, data_dir, "checkpoints"))


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and shape checks of every saved head."""
    return R.checkpoint_audit(table(spark, data_dir, "head_params"),
                              table(spark, data_dir, "checkpoints"),
                              table(spark, data_dir, "run_configs"))
