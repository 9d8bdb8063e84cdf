"""Folder manifests kept current from a stream of listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.operators import manifest as M
from pelage.sources import changelog
from pelage.sources.tables import stream_table
from pelage.streaming.common import run_available, stream_dirs

LISTING_COLUMNS = ["path", "file_id", "folder", "file_name", "is_dir", "listed_at"]
MANIFEST_COLUMNS = ["path", "file_id", "folder", "file_name", "id", "label"]


def latest_listing(changes: DataFrame) -> DataFrame:
    """Per path, its latest listing row (ties by file_id, then the other fields)."""
    order = F.struct("listed_at", "file_id", "folder", "file_name", "is_dir")
    best = changes.groupBy("path").agg(F.max(order).alias("b"))
    return best.select("path", "b.file_id", "b.folder", "b.file_name", "b.is_dir", "b.listed_at")


def manifest_from_listing(listing: DataFrame) -> DataFrame:
    """Both manifests with their folder, from listing rows unique by path."""
    return M.both_manifests(listing).select(*MANIFEST_COLUMNS)


def current_manifest(spark: SparkSession, table_path: str) -> DataFrame:
    changes = changelog.read_changes(spark, table_path)
    if changes is None:
        return spark.createDataFrame([], "path string, file_id bigint, folder string, "
                                         "file_name string, id string, label int")
    return manifest_from_listing(latest_listing(changes.drop(changelog.CHANGE_COLUMN)))


def start_manifest_stream(spark: SparkSession, source_dir: str, checkpoint: str, table_path: str,
                          max_files_per_trigger: int | None = None,
                          compact_every: int = 100) -> None:
    """Upsert every listing row into the listing store by path, then stop when
    all available files are read. Every ``compact_every`` batches the store is
    compacted."""
    rows = stream_table(spark, source_dir, "image_files", max_files_per_trigger) \
        .select(*LISTING_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.append_changes(latest_listing(batch), table_path, batch_id)
        if batch_id and batch_id % compact_every == 0:
            changelog.compact(spark, table_path,
                              lambda d: latest_listing(d.drop(changelog.CHANGE_COLUMN)))

    run_available(rows.writeStream.foreachBatch(upsert), checkpoint, "incremental_manifest")


def incremental_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing into the manifest store and return the manifests."""
    checkpoint, table_path = stream_dirs(spark, "incremental_manifest", data_dir)
    start_manifest_stream(spark, data_dir, checkpoint, table_path)
    return current_manifest(spark, table_path)
