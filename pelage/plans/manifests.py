"""Jobs over the folder listing: manifests, census, splits, samples, batches,
class weights."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pelage.operators import labels as L
from pelage.operators import manifest as M
from pelage.operators import sampling as S
from pelage.plans.common import DEFAULT_SEED, table, write_table

log = logging.getLogger(__name__)


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "image_files")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.labelled_manifest(_listing(spark, data_dir))


def unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unlabelled_manifest(_listing(spark, data_dir))


def scan_folder(spark: SparkSession, data_dir: str, folder: str = M.LABELLED_FOLDER) -> DataFrame:
    """Every entry directly inside one folder, before any filtering."""
    return M.scan_folder(_listing(spark, data_dir), folder)


def ingest_labelled_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled manifest of the training folder as a table."""
    return write_table(labelled(spark, data_dir), spark, "labelled_manifest")


def ingest_unlabelled_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unlabelled manifest of the scoring folder as a table."""
    return write_table(unlabelled(spark, data_dir), spark, "unlabelled_manifest")


def class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images per class, from names only (no pixels read)."""
    return M.class_census(labelled(spark, data_dir))


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the labelled and unlabelled manifests."""
    return M.dataset_size(_listing(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the training and validation parts at ratio 0.65."""
    return S.split_sizes(labelled(spark, data_dir))


def split_exact(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact 65/35 split of the labelled manifest, repeatable from the seed."""
    return S.split_exact(labelled(spark, data_dir), seed).select("file_id", "split")


def sample_exact(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                 max_samples: int = S.MAX_SAMPLES) -> DataFrame:
    """Uniform sample of at most 10,000 labelled images."""
    return S.sample_exact(labelled(spark, data_dir), seed, max_samples)


def assign_training_batches(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                            epochs=(0, 1, 2)) -> DataFrame:
    """Batches of 64 over a fresh permutation of the labelled images per epoch."""
    return S.assign_training_batches(labelled(spark, data_dir), seed, epochs)


def assign_scoring_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed batches of 512 unlabelled images in file_id order."""
    return S.assign_ordered_batches(unlabelled(spark, data_dir), S.SCORING_BATCH)


def class_weights_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over the whole labelled manifest."""
    return L.class_weights_balanced(labelled(spark, data_dir))


def class_weights_subsample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                            max_samples: int = S.MAX_SAMPLES) -> DataFrame:
    """Balanced class weights estimated from a sample of at most 10,000 images."""
    return L.class_weights_subsample(labelled(spark, data_dir), seed, max_samples)


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, check that training labels are 0..K-1 with K = 2; warn otherwise."""
    audit = write_table(L.audit_labels(table(spark, data_dir, "scored_rows")), spark,
                        "label_audit")
    L.warn_non_contiguous(audit)
    return audit
