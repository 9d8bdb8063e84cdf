"""Folder listings to image manifests.

A listing holds one row per directory entry (``image_files``). A manifest is
the set of image files directly inside one folder, with a label and an id
derived from each file name. None of these operators reads file bytes, so the
scans touch only the listing's name columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.functions.names import (CAT_PREFIX, UNLABELLED, id_from_name,
                                    is_image_name, label_from_name)

LABELLED_FOLDER = "train"
UNLABELLED_FOLDER = "test"
MANIFEST_COLUMNS = ["file_id", "path", "file_name", "id", "label"]


def scan_folder(listing: DataFrame, folder: str = LABELLED_FOLDER) -> DataFrame:
    """Every entry directly inside ``folder`` (files and sub-folders), as stored."""
    return (listing.filter(F.col("folder") == F.lit(folder))
            .select("file_id", "file_name", "is_dir", "length"))


def image_entries(listing: DataFrame, folder: str) -> DataFrame:
    """Non-directory entries of ``folder`` whose name has an image extension."""
    return listing.filter((F.col("folder") == F.lit(folder)) & ~F.col("is_dir")
                          & is_image_name(F.col("file_name")))


def labelled_manifest(listing: DataFrame, folder: str = LABELLED_FOLDER,
                      cat_prefix: str = CAT_PREFIX) -> DataFrame:
    """Images of the training folder with the cat/dog label from their name."""
    name = F.col("file_name")
    return image_entries(listing, folder).select(
        "file_id", "path", "file_name", id_from_name(name).alias("id"),
        label_from_name(name, cat_prefix).alias("label"))


def unlabelled_manifest(listing: DataFrame, folder: str = UNLABELLED_FOLDER) -> DataFrame:
    """Images of the scoring folder with the placeholder label -1."""
    name = F.col("file_name")
    return image_entries(listing, folder).select(
        "file_id", "path", "file_name", id_from_name(name).alias("id"),
        F.lit(UNLABELLED).cast("int").alias("label"))


def both_manifests(listing: DataFrame, labelled_folder: str = LABELLED_FOLDER,
                   unlabelled_folder: str = UNLABELLED_FOLDER) -> DataFrame:
    """Both manifests in one scan, with the folder each row comes from."""
    name = F.col("file_name")
    folder = F.col("folder")
    rows = listing.filter(folder.isin(labelled_folder, unlabelled_folder) & ~F.col("is_dir")
                          & is_image_name(name))
    label = F.when(folder == F.lit(labelled_folder), label_from_name(name)) \
        .otherwise(F.lit(UNLABELLED)).cast("int")
    return rows.select("file_id", "path", "folder", "file_name",
                       id_from_name(name).alias("id"), label.alias("label"))


def class_census(manifest: DataFrame) -> DataFrame:
    """Images per label; a partial aggregate, so only class-sized rows shuffle."""
    return manifest.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def dataset_size(listing: DataFrame, labelled_folder: str = LABELLED_FOLDER,
                 unlabelled_folder: str = UNLABELLED_FOLDER) -> DataFrame:
    """Sizes of both manifests from one scan; an empty folder gives 0."""
    rows = both_manifests(listing, labelled_folder, unlabelled_folder)
    counts = rows.agg(
        F.count_if(F.col("label") != F.lit(UNLABELLED)).alias("labelled"),
        F.count_if(F.col("label") == F.lit(UNLABELLED)).alias("unlabelled"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("labelled").alias("dataset"), F.col("labelled").alias("n")),
        F.struct(F.lit("unlabelled").alias("dataset"), F.col("unlabelled").alias("n")),
    )).alias("r")).select("r.dataset", "r.n")
