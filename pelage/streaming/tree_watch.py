"""A table of all entries of a folder tree, kept current while files arrive."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.jpeg import jpeg_size
from pelage.functions.png import png_size
from pelage.session import ship_library
from pelage.sources import changelog
from pelage.sources.files import file_system
from pelage.sources.tree import stream_tree
from pelage.streaming.common import run_available, stream_dirs

STATE = ["folder", "file_name", "is_dir", "length", "modified", "width", "height"]


def _path() -> Column:
    return F.when(F.col("folder") == "", F.col("file_name")).otherwise(F.concat_ws("/", "folder", "file_name"))


def stored_size(path: Column, root: str) -> Column:
    """Width and height of files below ``root`` that are one whole PNG or JPEG image.

    One file at a time is read; a null path, and a file that is gone, has no size.
    """
    def sizes(paths: pa.Array) -> pa.Array:
        system, base = file_system(root)
        out = []
        for name in paths.to_pylist():
            size = None
            if name is not None:
                try:
                    with system.open_input_stream(f"{base}/{name}", compression=None) as f:
                        data = f.read()
                    size = png_size(data) or jpeg_size(data)
                except FileNotFoundError:
                    pass
            out.append(size and {"width": size[0], "height": size[1]})
        return pa.array(out, pa.struct([("width", pa.int32()), ("height", pa.int32())]))

    return F.arrow_udf(sizes, "width int, height int")(path)


def latest_listings(changes: DataFrame) -> DataFrame:
    """Of every folder, the entries of its last listing."""
    last = changes.groupBy("folder").agg(F.max(changelog.CHANGE_COLUMN).alias(changelog.CHANGE_COLUMN))
    return changes.join(last, ["folder", changelog.CHANGE_COLUMN], "left_semi").select(STATE)


def current_tree(spark: SparkSession, table_path: str) -> DataFrame:
    """All entries as of the last listing, by their path below the root."""
    rows = changelog.current(spark, table_path, latest_listings)
    if rows is None:
        return spark.createDataFrame([], "path string, is_dir boolean, length bigint, width int, height int")
    return rows.where("file_name is not null").select(_path().alias("path"), "is_dir", "length", "width", "height")


def start_tree_watch(spark: SparkSession, root: str, checkpoint: str, table_path: str,
                     compact_every: int = 100) -> None:
    """Bring the table up to date with the tree, then stop.

    Only files that are new, or whose size or time has changed, are opened.
    """
    ship_library(spark)

    def upsert(listings: DataFrame, batch_id: int) -> None:
        known = changelog.current(spark, table_path, latest_listings)
        if known is None:
            known = spark.createDataFrame([], listings.schema).withColumns(
                {c: F.lit(None).cast("int") for c in ("width", "height")})
        same = ["folder", "file_name", "length", "modified"]
        seen = known.where("not is_dir").select(*same, F.struct("width", "height").alias("seen"))
        # A folder is one partition of the listing; opening its files is spread over all tasks.
        rows = listings.join(seen, same, "left").repartition("folder", "file_name")
        fresh = F.when(F.col("seen").isNull() & ~F.col("is_dir"), _path())
        sized = rows.withColumn("size", F.coalesce("seen", stored_size(fresh, root)))
        changelog.append_changes(sized.select(*STATE[:5], "size.width", "size.height"), table_path, batch_id)
        if batch_id and batch_id % compact_every == 0:
            changelog.compact(spark, table_path, latest_listings)

    run_available(stream_tree(spark, root).writeStream.foreachBatch(upsert), checkpoint, "tree_watch")


def watch_image_tree(spark: SparkSession, root: str) -> DataFrame:
    """List what changed below ``root`` since the last call and return all entries.

    One row per file and folder at any depth, with the size of whole PNG and JPEG images.
    """
    checkpoint, table_path = stream_dirs(spark, "tree_watch", root)
    start_tree_watch(spark, root, checkpoint, table_path)
    return current_tree(spark, table_path)
