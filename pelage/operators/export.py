"""Prediction export: label mapping, integer ids, checks, and ``id,label`` CSVs.

Per-run decisions (are all ids integers? is every prediction a known class?)
are partial aggregates joined back to the rows, so a run holding most of the
rows never meets in one task except when it is written as its single file.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pelage.functions.ids import parse_integer_id
from pelage.operators.joins import join_lookup

log = logging.getLogger(__name__)

# Exported class label of each raw prediction: hard labels 0 (cat) and 1 (dog).
LABEL_MAP = {0: 0, 1: 1}
SUBMISSION_COLUMNS = ["id", "label"]


def _label_of(prediction, label_map=None):
    label_map = label_map or LABEL_MAP
    m = F.create_map(*[x for k, v in sorted(label_map.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, prediction).cast("int")


def map_labels(preds: DataFrame, label_map: dict[int, int] | None = None) -> DataFrame:
    """Every row with its exported label; ``known`` is false when there is none."""
    label = _label_of(F.col("prediction"), label_map)
    return preds.select("run_id", "id", "prediction", label.alias("label"),
                        label.isNotNull().alias("known"))


def _run_flags(preds: DataFrame, label_map=None) -> DataFrame:
    return preds.groupBy("run_id").agg(
        F.bool_and(parse_integer_id(F.col("id")).isNotNull()).alias("numeric_ids"),
        F.count_if(F.col("prediction").isNull()).alias("n_null"),
        F.count_if(F.col("prediction").isNotNull()
                   & _label_of(F.col("prediction"), label_map).isNull()).alias("n_unknown"))


def coerce_and_sort_ids(preds: DataFrame) -> DataFrame:
    """Every row with whether its run's ids are all integers, and the integer."""
    flags = _run_flags(preds).select("run_id", "numeric_ids")
    rows = join_lookup(preds, flags, "run_id", "left")
    return rows.select("run_id", "id", "prediction", "numeric_ids",
                       F.when(F.col("numeric_ids"), parse_integer_id(F.col("id")))
                       .alias("id_int"))


def reconcile_counts(preds: DataFrame) -> DataFrame:
    """Per run: rows, non-null ids and non-null predictions, and whether they agree."""
    c = preds.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count("id").alias("n_ids"),
                                    F.count("prediction").alias("n_predictions"))
    return c.withColumn("consistent", (F.col("n_rows") == F.col("n_ids"))
                        & (F.col("n_rows") == F.col("n_predictions")))


def rejected_runs(preds: DataFrame, label_map=None) -> DataFrame:
    """Runs that cannot be exported, with the reason."""
    flags = _run_flags(preds, label_map)
    reason = F.when(F.col("n_null") > 0, F.concat(F.lit("null predictions: "),
                                                  F.col("n_null").cast("string"))) \
        .when(F.col("n_unknown") > 0, F.concat(F.lit("predictions without a label: "),
                                               F.col("n_unknown").cast("string")))
    return flags.select("run_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def submission_rows(preds: DataFrame, label_map=None) -> DataFrame:
    """Rows of every accepted run: ``run_id, id, label, id_int``.

    ``id`` is the integer in plain decimal when all the run's ids are integers
    (``id_int`` then holds it), else the id as given.
    """
    flags = _run_flags(preds, label_map)
    rows = join_lookup(preds, flags, "run_id", "left").filter(
        (F.col("n_null") == 0) & (F.col("n_unknown") == 0))
    id_int = F.when(F.col("numeric_ids"), parse_integer_id(F.col("id")))
    return rows.select(
        "run_id",
        F.when(F.col("numeric_ids"), id_int.cast("string")).otherwise(F.col("id")).alias("id"),
        _label_of(F.col("prediction"), label_map).alias("label"),
        id_int.alias("id_int"))


def audit_submission(rows: DataFrame) -> DataFrame:
    """Per run: rows, null cells, id range and the distinct labels."""
    numeric = F.bool_and(F.col("id_int").isNotNull())
    a = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_if(F.col("id").isNull()) + F.count_if(F.col("label").isNull()))
        .cast("long").alias("null_cells"),
        numeric.alias("numeric"),
        F.min("id_int").alias("min_int"), F.max("id_int").alias("max_int"),
        F.min("id").alias("min_text"), F.max("id").alias("max_text"),
        F.sort_array(F.collect_set("label")).alias("labels"))
    return a.select(
        "run_id", "n_rows", "null_cells",
        F.when(F.col("numeric"), F.col("min_int").cast("string")).otherwise(F.col("min_text"))
        .alias("min_id"),
        F.when(F.col("numeric"), F.col("max_int").cast("string")).otherwise(F.col("max_text"))
        .alias("max_id"),
        "labels")


def preview_submission(rows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each run in file order.

    Catalyst plans a filter on ``row_number`` as a per-partition group limit
    before the shuffle, so each partition sends at most ``n`` rows per run.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("id_int").asc_nulls_last(), "id", "label")
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("run_id", F.col("rank").cast("int").alias("rank"), "id", "label"))


def prediction_distribution(rows: DataFrame) -> DataFrame:
    """Exported rows per run and label."""
    return rows.groupBy("run_id", "label").agg(F.count(F.lit(1)).alias("n"))


def submission_stamp(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%d%H%M")


def _rename_single(fs, Path, part, target_dir: str, name: str):
    target = Path(target_dir, name)
    if fs.exists(target):
        raise FileExistsError(f"{target.toString()} already exists")
    fs.mkdirs(Path(target_dir))
    fs.rename(part, target)
    return target


#: Ids are written as they are: blanks, quotes and line breaks included.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}


def _part_files(fs, Path, folder):
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    return sorted(found, key=lambda p: p.getName())


def _run_folders(fs, Path, folder: str) -> dict:
    return {s.getPath().getName(): s.getPath() for s in fs.listStatus(Path(folder))
            if s.isDirectory() and s.getPath().getName().startswith("run_id=")}


def write_submissions(rows: DataFrame, out_dir: str, stamp: str | None = None,
                      n_parts: int | None = None) -> dict[str, str]:
    """Write one ``id,label`` CSV with a header per run, numeric ids ascending.

    Files land in ``<out_dir>/run_id=<run>/submission_<yyyyMMddHHmm>.csv``.
    All runs are range-partitioned and sorted together, so a run holding most
    of the rows is sorted and written by many tasks; each run's header is a
    row that sorts first. A run that fits one part is renamed into place; runs
    spread over several ordered parts are concatenated where the file system
    supports it, and otherwise written again together, one task for each run's
    file. ``rows`` should be a written table, as it may be read twice. Returns
    the written path per run.
    """
    spark = rows.sparkSession
    stamp = stamp or submission_stamp()
    base = out_dir.rstrip("/")
    staging = f"{base}/_staging_{stamp}_{uuid.uuid4().hex[:12]}"
    name = f"submission_{stamp}.csv"
    order = ["run_id", "__ord", F.col("id_int").asc_nulls_last(), "id", "label"]
    header = rows.select("run_id").distinct().select(
        "run_id", F.lit(0).alias("__ord"), F.lit(None).cast("long").alias("id_int"),
        F.lit("id").alias("id"), F.lit("label").alias("label"))
    body = rows.select("run_id", F.lit(1).alias("__ord"), "id_int", "id",
                       F.col("label").cast("string").alias("label"))
    every = header.unionByName(body)
    ordered = every.repartitionByRange(n_parts, *order) if n_parts else every.repartitionByRange(*order)

    def write(df: DataFrame, folder: str) -> None:
        (df.sortWithinPartitions(*order).select("id", "label", "run_id").write.partitionBy("run_id")
         .options(header="false", **CSV_OPTIONS).csv(folder))

    write(ordered, f"{staging}/parts")
    Path = spark._jvm.org.apache.hadoop.fs.Path
    fs = Path(staging).getFileSystem(spark._jsc.hadoopConfiguration())
    written, again = {}, []
    for folder, at in _run_folders(fs, Path, f"{staging}/parts").items():
        parts = _part_files(fs, Path, at)
        run = None if folder.endswith("__HIVE_DEFAULT_PARTITION__") else unquote(folder[len("run_id="):])
        if len(parts) > 1:
            try:
                fs.concat(parts[0], parts[1:])
            except Exception:
                log.info("file system cannot concatenate: run %s is written again", run)
                again.append((run,))
                continue
        written[run] = _rename_single(fs, Path, parts[0], f"{base}/{folder}", name).toString()
    if again:
        split = spark.createDataFrame(again, "split string")
        whole = every.join(split, every["run_id"].eqNullSafe(split["split"]), "left_semi")
        write(whole.repartition(len(again), "run_id"), f"{staging}/whole")
        for folder, at in _run_folders(fs, Path, f"{staging}/whole").items():
            part, = _part_files(fs, Path, at)
            written[unquote(folder[len("run_id="):])] = _rename_single(
                fs, Path, part, f"{base}/{folder}", name).toString()
    fs.delete(Path(staging), True)
    return written


def read_submissions(spark: SparkSession, out_dir: str, stamp: str | None = None) -> DataFrame:
    """Read written submissions back as ``run_id, id, label``."""
    pattern = f"submission_{stamp}.csv" if stamp else "submission_*.csv"
    df = (spark.read.schema("id string, label int, run_id string")
          .options(header="true", pathGlobFilter=pattern, recursiveFileLookup="false", **CSV_OPTIONS)
          .csv(out_dir))
    return df.select("run_id", "id", "label")
