"""Turn a folder tree of images into the listing and blob tables, so every
table-based job can run on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pelage.sources.folders import folder_blobs, folder_listing
from pelage.sources.tables import read_table, table_path


def write_folder_tables(spark: SparkSession, root: str, out_dir: str,
                        glob: str | None = None) -> DataFrame:
    """Write ``image_files`` and ``image_blobs`` of every file under ``root``
    into ``out_dir`` (one parquet folder each) and return the listing.

    Paths relative to ``root`` give the folders ('train', 'test',
    'train/extra', ...), so the manifest jobs find the labelled and unlabelled
    folders by name.
    """
    folder_listing(spark, root, glob).write.parquet(table_path(out_dir, "image_files"))
    folder_blobs(spark, root, glob).write.parquet(table_path(out_dir, "image_blobs"))
    return read_table(spark, out_dir, "image_files")
