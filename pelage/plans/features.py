"""Jobs over extracted features: validation, the feature store, training rows,
gaps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.operators import features as FT
from pelage.operators import manifest as M
from pelage.plans.common import MAIN_BACKBONE, table, write_table
from pelage.session import work_dir
from pelage.sources import changelog

log = logging.getLogger(__name__)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "image_features")


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current vector per file and backbone, computed from the table."""
    return FT.current_vectors(_features(spark, data_dir))


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and finiteness of every distinct feature row; invalid rows are
    written to a quarantine table."""
    feats = _features(spark, data_dir)
    checked = write_table(FT.validate_features(feats), spark, "features_checked")
    bad = feats.select(*FT.FEATURE_COLUMNS).filter(~FT.is_valid_vector(F.col("features"))).distinct()
    log.info("feature rows quarantined: %d",
             write_table(bad, spark, "features_quarantine").count())
    return checked


def upsert_store(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge feature rows into the store at ``path``; returns the store."""
    changelog.append_changes(FT.current_vectors(updates), path)
    return changelog.current(
        spark, path, lambda d: FT.current_vectors(d.drop(changelog.CHANGE_COLUMN)))


def feature_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every stored feature row into a store keyed by file and backbone."""
    path = work_dir(spark, "feature_store", fresh=True)
    return upsert_store(spark, path, _features(spark, data_dir))


def training_set_assembly(spark: SparkSession, data_dir: str,
                          backbone: str = MAIN_BACKBONE) -> DataFrame:
    """Labelled files with their current vector of the main backbone."""
    labelled = M.labelled_manifest(table(spark, data_dir, "image_files"))
    return FT.training_rows(labelled, store(spark, data_dir), backbone)


def missing_features(spark: SparkSession, data_dir: str,
                     backbone: str = MAIN_BACKBONE) -> DataFrame:
    """Manifest files without a usable vector of the main backbone."""
    manifests = M.both_manifests(table(spark, data_dir, "image_files"))
    return FT.missing_features(manifests, _features(spark, data_dir), backbone)
