"""Jobs that start from photos: a real directory to tables, and pixels to a submission."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.logits import argmax_first
from pelage.functions.names import UNLABELLED
from pelage.operators import head as HD
from pelage.operators import images as IM
from pelage.operators import labels as L
from pelage.operators import manifest as M
from pelage.operators import training as TR
from pelage.operators.photos import lossless_blobs
from pelage.operators.sampling import split_exact
from pelage.plans.common import DEFAULT_SEED, table, write_table
from pelage.plans.export import submit
from pelage.plans.images import photo_features, photo_manifest
from pelage.session import work_dir
from pelage.sources.files import directory_entries, file_contents
from pelage.sources.tables import TABLE_SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)


def import_image_folder(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Turn one directory of labelled images into tables that all jobs read.

    Writes under ``out_dir`` the listing (``image_files``), the images
    (``image_blobs``, JPEG photos as PNG), the labelled ``manifest`` and a
    ``quarantine`` of labelled files that do not decode. Returns every entry of
    the directory, with label and size where it has them.
    """
    out_dir = out_dir or work_dir(spark, "imported", fresh=True)
    path = F.concat(F.lit(root.rstrip("/") + "/"), "file_name")
    listing = directory_entries(spark, root).select(
        F.xxhash64("file_name").alias("file_id"), path.alias("path"),
        F.lit(M.LABELLED_FOLDER).alias("folder"), "file_name", "is_dir", "length", "modified",
        F.current_timestamp().alias("listed_at"))
    listing.select(TABLE_SCHEMAS["image_files"].names).write.parquet(table_path(out_dir, "image_files"))
    entries = read_table(spark, out_dir, "image_files")
    M.labelled_manifest(entries).write.parquet(table_path(out_dir, "manifest"))
    manifest = spark.read.parquet(table_path(out_dir, "manifest"))
    files = IM.spread_for_cpu(manifest.select("file_id", "file_name"))
    lossless_blobs(file_contents(files, root)).write.parquet(table_path(out_dir, "image_blobs"))
    decoded = write_table(IM.decode_summary(read_table(spark, out_dir, "image_blobs")), spark, "imported_sizes")
    IM.corrupt_images(manifest.withColumn("folder", F.lit(M.LABELLED_FOLDER)), decoded).write.parquet(
        table_path(out_dir, "quarantine"))
    bad = spark.read.parquet(table_path(out_dir, "quarantine")).count()
    log.warning("%s: tables under %s, %d labelled files do not decode", root, out_dir, bad)
    return (entries.join(manifest.select("file_id", "label"), "file_id", "left")
            .join(decoded.select("file_id", "width", "height"), "file_id", "left")
            .select("file_name", "is_dir", "length", "label", "width", "height"))


def photos_to_submission(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         checkpoint: str | None = None, out_dir: str | None = None) -> DataFrame:
    """From camera photos to predictions and a submission.

    Extracts features, trains a head on the labelled photos and scores every
    photo with the best head it saved. Training continues from the ``checkpoint``
    folder where that holds one, and saves there. The submission covers the
    unlabelled photos.
    """
    features = photo_features(spark, data_dir).select("file_id", "features")
    rows = write_table(photo_manifest(table(spark, data_dir, "photos")).select("file_id", "id", "label")
                       .join(features, "file_id"), spark, "photo_rows")
    labelled = rows.where(F.col("label") != UNLABELLED)
    cfg = TR.TrainConfig(seed=seed)
    parts = write_table(labelled.join(split_exact(labelled, seed), "file_id"), spark, "photo_split")
    train = parts.where("split = 'train'").select("file_id", "label", "features")
    valid = parts.where("split = 'valid'").select(
        "file_id", "label", "features",
        F.floor(F.col("split_rank") / F.lit(cfg.batch_size)).cast("long").alias("batch_id"))
    root = checkpoint or work_dir(spark, "checkpoints", "photos", fresh=True)
    result = TR.fit(spark, train, valid, L.weights_array(L.class_weights_balanced(train)), cfg,
                    "photos", root, TR.resume_from(spark, checkpoint))
    log.warning("best validation accuracy %.4f, saved under %s", result.best_acc, root)
    head = TR.load_checkpoint(spark, root)[0].head
    scored = HD.score_head(rows, head, keys=("file_id", "id"))
    split = F.coalesce("split", F.lit(M.UNLABELLED_FOLDER)).alias("split")
    found = write_table(scored.join(parts.select("file_id", "split"), "file_id", "left").select(
        "file_id", split, "id", argmax_first(F.col("logits")).cast("int").alias("label")),
        spark, "photo_predictions")
    unlabelled = found.where(F.col("split") == M.UNLABELLED_FOLDER)
    n, expected = unlabelled.count(), rows.where(F.col("label") == UNLABELLED).count()
    if n != expected:
        raise ValueError(f"{n} predictions for {expected} unlabelled photos")
    submit(spark, unlabelled.select("id", F.col("label").alias("prediction")), "photos", out_dir)
    return found
