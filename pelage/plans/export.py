"""Jobs that turn raw predictions into checked ``id,label`` submissions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.operators import export as E
from pelage.plans.common import BASELINE_RUN, table, write_table
from pelage.plans.scoring import unlabelled_predictions
from pelage.session import work_dir

log = logging.getLogger(__name__)


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "pred_rows")


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported label of every raw prediction, flagging unknown values."""
    return E.map_labels(_preds(spark, data_dir))


def coerce_and_sort_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, whether all ids are integers, and each row's integer id."""
    return E.coerce_and_sort_ids(_preds(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, whether ids, predictions and rows agree in number."""
    return E.reconcile_counts(_preds(spark, data_dir))


def _submission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.submission_rows(_preds(spark, data_dir))


def export_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one checked CSV per accepted run and return the rows read back."""
    preds = _preds(spark, data_dir)
    rejected = write_table(E.rejected_runs(preds), spark, "rejected_runs")
    for r in rejected.orderBy("run_id").toLocalIterator():
        log.warning("run %s rejected: %s", r.run_id, r.reason)
    rows = write_table(E.submission_rows(preds), spark, "submission_rows")
    counts = E.reconcile_counts(rows.withColumn("prediction", F.col("label")))
    bad = 0
    for bad, r in enumerate(counts.filter(~F.col("consistent")).toLocalIterator(), 1):
        log.error("run %s: %d rows, %d ids, %d labels", r.run_id, r.n_rows, r.n_ids, r.n_predictions)
    if bad:
        raise ValueError(f"ids, predictions and rows disagree for {bad} runs; each is logged")
    out_dir = out_dir or work_dir(spark, "submissions", fresh=True)
    stamp = E.submission_stamp()
    written = E.write_submissions(rows, out_dir, stamp)
    log.info("wrote %d submissions under %s", len(written), out_dir)
    return rows.orderBy("run_id", "id_int", "id", "label").select("run_id", "id", "label")


def audit_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, null cells, id range and labels of each exported run."""
    return E.audit_submission(_submission_rows(spark, data_dir))


def preview_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of each exported run in file order."""
    return E.preview_submission(_submission_rows(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported rows per run and label, most frequent label first per run."""
    counts = E.prediction_distribution(_submission_rows(spark, data_dir))
    return counts.orderBy("run_id", F.desc("n"), "label")


def submit(spark: SparkSession, preds: DataFrame, run_id: str, out_dir: str | None = None) -> DataFrame:
    """Write stored ``id, prediction`` rows as the submission of a run.

    Checks counts, writes the CSV, reports its audit and label counts and shows
    its first rows; returns the written rows.
    """
    raw = preds.select(F.lit(run_id).alias("run_id"), "id", "prediction")
    counts = E.reconcile_counts(raw).first()
    if counts is None:
        log.warning("nothing was scored: the submission is empty")
    elif not counts.consistent:
        raise ValueError(f"ids, predictions and rows disagree: {counts.asDict()}")
    rows = write_table(E.submission_rows(raw), spark, "inference_submission_rows")
    out_dir = out_dir or work_dir(spark, "inference_submission", fresh=True)
    written = E.write_submissions(rows, out_dir, E.submission_stamp())
    log.info("wrote %s", list(written.values()))
    for a in E.audit_submission(rows).collect():
        log.warning("submission: %d rows, %d null cells, ids %s..%s, labels %s",
                    a.n_rows, a.null_cells, a.min_id, a.max_id, list(a.labels))
    for d in E.prediction_distribution(rows).orderBy("label").collect():
        log.warning("label %s: %d", d.label, d.n)
    for p in E.preview_submission(rows).orderBy("rank").collect():
        log.warning("%d: %s,%s", p.rank, p.id, p.label)
    return rows.orderBy("id_int", "id", "label").select("id", "label")


def inference_to_submission(spark: SparkSession, data_dir: str, run_id: str = BASELINE_RUN,
                            out_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Score the unlabelled folder with a saved head and write the submission."""
    preds = write_table(unlabelled_predictions(spark, data_dir, run_id, checkpoint=checkpoint), spark,
                        "inference_predictions")
    return submit(spark, preds, run_id, out_dir)
