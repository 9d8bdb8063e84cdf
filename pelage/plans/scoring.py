"""Jobs that apply a saved head: logits, predictions, checkpoint validation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.logits import argmax_first, cross_entropy
from pelage.operators import head as HD
from pelage.operators import labels as L
from pelage.operators import manifest as M
from pelage.operators.ranking import rank_by_key
from pelage.operators.training import load_checkpoint
from pelage.plans.common import BASELINE_RUN, MAIN_BACKBONE, table, write_table
from pelage.plans.features import store

log = logging.getLogger(__name__)
VALID_BATCH = 64


def baseline_head(spark: SparkSession, data_dir: str, run_id: str = BASELINE_RUN,
                  checkpoint: str | None = None) -> HD.Head:
    """The latest head of a run in the tables, or the best one that training
    saved under the ``checkpoint`` folder."""
    if checkpoint:
        return load_checkpoint(spark, checkpoint)[0].head
    return HD.load_head(table(spark, data_dir, "head_params"), run_id)[0]


def score_head(spark: SparkSession, data_dir: str, run_id: str = BASELINE_RUN,
               backbone: str = MAIN_BACKBONE, checkpoint: str | None = None) -> DataFrame:
    """Logits of the run's latest saved head for every current vector."""
    head = baseline_head(spark, data_dir, run_id, checkpoint)
    vectors = store(spark, data_dir).filter(F.col("backbone") == F.lit(backbone))
    return HD.score_head(vectors, head)


def unlabelled_predictions(spark: SparkSession, data_dir: str, run_id: str = BASELINE_RUN,
                           backbone: str = MAIN_BACKBONE,
                           checkpoint: str | None = None) -> DataFrame:
    head = baseline_head(spark, data_dir, run_id, checkpoint)
    manifest = M.unlabelled_manifest(table(spark, data_dir, "image_files"))
    vectors = store(spark, data_dir).filter(F.col("backbone") == F.lit(backbone)) \
        .select("file_id", "features")
    rows = manifest.select("file_id", "id").join(vectors, "file_id", "inner")
    scored = HD.score_head(rows, head, keys=("file_id", "id"))
    return scored.select("file_id", "id", argmax_first(F.col("logits")).alias("prediction"))


def score_unlabelled(spark: SparkSession, data_dir: str, run_id: str = BASELINE_RUN,
                     checkpoint: str | None = None) -> DataFrame:
    """One hard prediction per unlabelled image with a vector; the predictions
    are written as a table and files without a vector are counted."""
    preds = write_table(unlabelled_predictions(spark, data_dir, run_id, checkpoint=checkpoint), spark,
                        "unlabelled_predictions")
    manifest = M.unlabelled_manifest(table(spark, data_dir, "image_files"))
    missing = manifest.join(preds, "file_id", "left_anti").count()
    log.warning("unlabelled files without features: %d", missing)
    return preds


def validate_checkpoint(spark: SparkSession, data_dir: str, run_id: str = BASELINE_RUN,
                        backbone: str = MAIN_BACKBONE, batch_size: int = VALID_BATCH,
                        checkpoint: str | None = None) -> DataFrame:
    """Loss (batch losses averaged by batch size) and accuracy of the saved head
    over every labelled image with a vector, batches in file_id order."""
    head = baseline_head(spark, data_dir, run_id, checkpoint)
    listing = table(spark, data_dir, "image_files")
    labelled = M.labelled_manifest(listing)
    weights = L.weights_array(L.class_weights_balanced(labelled))
    vectors = store(spark, data_dir).filter(F.col("backbone") == F.lit(backbone)) \
        .select("file_id", "features")
    rows = labelled.select("file_id", "label").join(vectors, "file_id", "inner")
    # Ranking reads its rows more than once: store short ones, without vectors.
    scored = write_table(HD.score_head(rows, head, keys=("file_id", "label")), spark, "scored_labelled")
    ranked = rank_by_key(scored, "file_id", out="rank")
    w = F.element_at(F.array(*[F.lit(x) for x in weights]), F.col("label") + 1)
    per_row = ranked.select(
        F.floor(F.col("rank") / F.lit(batch_size)).alias("batch_id"), w.alias("w"),
        cross_entropy(F.col("logits"), F.col("label")).alias("l"),
        (argmax_first(F.col("logits")) == F.col("label")).cast("int").alias("ok"))
    batches = per_row.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.sum(F.col("w") * F.col("l")), F.sum("w")).alias("loss"),
        F.sum("ok").alias("ok"))
    total = batches.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_batches"),
                        F.sum(F.col("n") * F.col("loss")).alias("nl"), F.sum("ok").alias("ok"))
    return total.select(F.col("n").cast("long").alias("n"),
                        F.col("n_batches").cast("long").alias("n_batches"),
                        (F.col("nl") / F.col("n")).alias("loss"),
                        (F.col("ok") / F.col("n")).alias("accuracy"))
