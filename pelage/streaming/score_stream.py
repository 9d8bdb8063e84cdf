"""Predictions for unlabelled images, kept current as feature vectors stream in.

A streaming aggregate keeps, per file, the winning vector by the feature
store's rule (latest extraction, then element-wise smallest); its state is one
vector per file. Each micro-batch scores only the files whose winner changed
and upserts their predictions. Which files are unlabelled, and their ids, is
looked up on read, so a vector may arrive before its file is listed. Every head
has progress and predictions of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.logits import argmax_first
from pelage.operators import manifest as M
from pelage.operators.features import is_valid_vector
from pelage.operators.head import Head, load_head, score_head
from pelage.sources import changelog
from pelage.sources.tables import read_table, stream_table
from pelage.streaming.common import run_available, stream_dirs

MAIN_BACKBONE = "stand_in_r18_pool"
BASELINE_RUN = "hf-base"


def current_predictions(spark: SparkSession, table_path: str, manifest: DataFrame) -> DataFrame:
    """The current prediction of every file in ``manifest`` that has a vector."""
    changes = changelog.read_changes(spark, table_path)
    if changes is None:
        return spark.createDataFrame([], "file_id bigint, id string, prediction int")
    found = changelog.latest_by_key(changes, ["file_id"])
    return manifest.select("file_id", "id").join(found, "file_id").select("file_id", "id", "prediction")


def start_score_stream(spark: SparkSession, source_dir: str, head: Head, checkpoint: str,
                       table_path: str, backbone: str = MAIN_BACKBONE,
                       max_files_per_trigger: int | None = None,
                       compact_every: int = 100) -> None:
    feats = stream_table(spark, source_dir, "image_features", max_files_per_trigger)
    valid = feats.filter((F.col("backbone") == F.lit(backbone))
                         & is_valid_vector(F.col("features")))
    order = F.struct(F.col("extracted_at").alias("t"),
                     F.transform("features", lambda x: -x).alias("neg"))
    winners = valid.groupBy("file_id").agg(F.max(order).alias("b"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("file_id", F.transform("b.neg", lambda x: -x).alias("features"))
        scored = score_head(changed, head, keys=("file_id",))
        preds = scored.select("file_id", argmax_first(F.col("logits")).alias("prediction"))
        changelog.append_changes(preds, table_path, batch_id)
        if batch_id and batch_id % compact_every == 0:
            changelog.compact(spark, table_path, lambda d: changelog.latest_by_key(d, ["file_id"]))

    writer = winners.writeStream.outputMode("update").foreachBatch(upsert)
    run_available(writer, checkpoint, "stream_score_new_features")


def stream_score_new_features(spark: SparkSession, data_dir: str,
                              run_id: str = BASELINE_RUN) -> DataFrame:
    """Stream feature vectors into current predictions of the unlabelled images."""
    head, _ = load_head(read_table(spark, data_dir, "head_params"), run_id)
    manifest = M.unlabelled_manifest(read_table(spark, data_dir, "image_files"))
    layers = b"".join(x.tobytes() for x in (*head.weights, *head.biases))
    checkpoint, table_path = stream_dirs(spark, "stream_score_new_features", data_dir, layers)
    start_score_stream(spark, data_dir, head, checkpoint, table_path)
    return current_predictions(spark, table_path, manifest)
