"""Declared schemas of the tables the classifier's data work reads and writes.

Every reader passes its schema explicitly, so scans never infer types, a
missing column fails early, and streaming reads (which require a schema) share
the same definitions as batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _B, _D, _TS = (T.LongType(), T.IntegerType(), T.StringType(),
                           T.BooleanType(), T.DoubleType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    # One row per directory entry of a listing: files and sub-folders.
    "image_files": _schema(
        ("file_id", _L), ("path", _S), ("folder", _S), ("file_name", _S),
        ("is_dir", _B), ("length", _L), ("modified", _TS), ("listed_at", _TS)),
    # The bytes of every non-directory entry.
    "image_blobs": _schema(("file_id", _L), ("content", T.BinaryType())),
    # Backbone outputs; a file may be extracted more than once.
    "image_features": _schema(
        ("file_id", _L), ("backbone", _S), ("features", T.ArrayType(T.FloatType())),
        ("extracted_at", _TS)),
    # Settings of each training run.
    "run_configs": _schema(
        ("run_id", _S), ("created_at", _TS), ("backbone", _S),
        ("head_sizes", T.ArrayType(_I)), ("base_lr", _D), ("eta_min", _D),
        ("t_max", _I), ("max_epochs", _I), ("batch_size", _I), ("train_ratio", _D),
        ("seed", _L), ("weight_mode", _S), ("class_weights", T.ArrayType(_D)),
        ("patience", _I), ("delta", _D), ("notes", _S)),
    # Per-epoch history as logged; resumed runs log epochs again.
    "run_epochs": _schema(
        ("run_id", _S), ("epoch", _I), ("train_loss", _D), ("train_acc", _D),
        ("valid_loss", _D), ("valid_acc", _D), ("lr", _D), ("logged_at", _TS)),
    # Logits of every scored row per run, epoch, phase and batch.
    "scored_rows": _schema(
        ("run_id", _S), ("epoch", _I), ("phase", _S), ("batch_id", _L),
        ("file_id", _L), ("label", _I), ("logits", T.ArrayType(_D)),
        ("scored_at", _TS)),
    # Raw predictions of scoring runs, before export.
    "pred_rows": _schema(
        ("run_id", _S), ("id", _S), ("prediction", _I), ("scored_at", _TS)),
    # Metadata of saved training states.
    "checkpoints": _schema(
        ("run_id", _S), ("epoch", _I), ("best_acc", _D), ("step", _L),
        ("saved_at", _TS), ("has_scheduler", _B), ("path", _S)),
    # Tensors and Adam moments of saved heads, one row per tensor.
    "head_params": _schema(
        ("run_id", _S), ("epoch", _I), ("name", _S), ("shape", T.ArrayType(_I)),
        ("values", T.ArrayType(_D)), ("m", T.ArrayType(_D)), ("v", T.ArrayType(_D))),
    # Camera photos with their bytes, mostly JPEG.
    "photos": _schema(("file_id", _L), ("folder", _S), ("file_name", _S),
                      ("content", T.BinaryType())),
    # Weights of frozen backbones, one row per tensor.
    "backbone_params": _schema(("backbone", _S), ("name", _S), ("shape", T.ArrayType(_I)),
                               ("values", T.ArrayType(_D))),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of parquet files with its declared schema.

    ``source_dir`` is a folder that either holds ``<name>.parquet`` as one file
    or a ``<name>.parquet`` folder that new part files are added to.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(source_dir, name)
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single file: list its folder and keep only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
