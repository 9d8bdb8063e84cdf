"""Training-run analysis over logged history, settings and checkpoints.

A run's merged history has one row per epoch, so per-run work is bounded by
the run's epoch count. Replaying early stopping is a fold that is not a
running maximum (the baseline moves only on an improvement above delta), so
it runs as one ``aggregate`` over the run's epochs sorted in an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pelage.functions.schedule import cosine_lr_col
from pelage.operators.joins import join_lookup

DEFAULT_PATIENCE = 7
DEFAULT_DELTA = 1e-4
HISTORY_COLUMNS = ["run_id", "epoch", "train_loss", "train_acc", "valid_loss", "valid_acc",
                   "lr", "logged_at"]
HEAD_TENSORS = ["fc1.bias", "fc1.weight", "fc2.bias", "fc2.weight", "fc3.bias", "fc3.weight"]


def merge_history(epochs: DataFrame) -> DataFrame:
    """One row per (run, epoch): the latest log, then larger valid_acc, then
    larger train_acc (remaining fields break any further tie).

    A max over a struct is associative and idempotent: partial aggregation
    works, and merging the same rows again or in another order changes nothing.
    """
    order = F.struct("logged_at", "valid_acc", "train_acc", "train_loss", "valid_loss", "lr")
    best = epochs.groupBy("run_id", "epoch").agg(F.max(order).alias("b"))
    return best.select("run_id", "epoch", "b.train_loss", "b.train_acc", "b.valid_loss",
                       "b.valid_acc", "b.lr", "b.logged_at")


def upsert_history(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The history after merging ``updates`` into ``current``."""
    rows = updates.select(*HISTORY_COLUMNS)
    if current is not None:
        rows = current.select(*HISTORY_COLUMNS).unionByName(rows)
    return merge_history(rows)


def stopping_settings(run_configs: DataFrame) -> DataFrame:
    return run_configs.select("run_id", "patience", "delta")


def _fold_stop(items: Column, patience: Column, delta: Column, mode: str) -> Column:
    """Replay early stopping over ``items`` (structs of epoch and score sorted by
    epoch) and return the final state."""
    init = F.struct(F.lit(None).cast("double").alias("baseline"), F.lit(0).alias("counter"),
                    F.lit(None).cast("int").alias("stop_epoch"),
                    F.lit(None).cast("int").alias("last_epoch"))

    def step(acc, it):
        score = it["score"]
        if mode == "max":
            better = score > acc["baseline"] + delta
        else:
            better = score < acc["baseline"] - delta
        improves = ~F.isnan(score) & (acc["baseline"].isNull() | better)
        stopped = acc["stop_epoch"].isNotNull()
        counter = F.when(improves, F.lit(0)).otherwise(acc["counter"] + 1)
        new = F.struct(
            F.when(improves, score).otherwise(acc["baseline"]).alias("baseline"),
            counter.alias("counter"),
            F.when(~improves & (counter >= patience), it["epoch"]).alias("stop_epoch"),
            it["epoch"].alias("last_epoch"))
        return F.when(stopped, acc).otherwise(new)

    return F.aggregate(items, init, step)


def stopping_states(spark: SparkSession, runs: list[tuple[list[tuple[int, float]], int, float]],
                    mode: str = "max") -> list:
    """:func:`stopping_state` of several runs, each given as (epoch, score) pairs,
    patience and delta."""
    def state(scores: list[tuple[int, float]], patience: int, delta: float) -> Column:
        epochs, values = (F.lit(list(x)) for x in zip(*sorted(scores)))
        items = F.transform(epochs, lambda epoch, i: F.struct(
            epoch.alias("epoch"), F.get(values, i).alias("score")))
        return _fold_stop(items, F.lit(patience), F.lit(delta), mode)

    # Of literals only, so the planner computes it without a job.
    return list(spark.sql("SELECT * FROM VALUES (0)").select(
        *[state(*run).alias(f"run{i}") for i, run in enumerate(runs)]).first())


def stopping_state(spark: SparkSession, scores: list[tuple[int, float]], patience: int,
                   delta: float, mode: str = "max"):
    """The state after a run's (epoch, score) pairs so far: ``baseline``,
    ``counter``, ``stop_epoch`` (null while it goes on) and ``last_epoch``."""
    return stopping_states(spark, [(scores, patience, delta)], mode)[0]


def early_stop(history: DataFrame, run_configs: DataFrame, metric: str = "valid_acc",
               mode: str = "max") -> DataFrame:
    """Per run: stop epoch (null if never), final baseline and counter, and the
    last epoch considered. Epochs with a null score are skipped."""
    if mode not in ("max", "min"):
        raise ValueError(f"mode must be 'max' or 'min', not {mode!r}")
    rows = history.filter(F.col(metric).isNotNull())
    per_run = rows.groupBy("run_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("epoch").alias("epoch"), F.col(metric).cast("double").alias("score"))))
        .alias("items"))
    per_run = join_lookup(per_run, stopping_settings(run_configs), "run_id", "left")
    patience = F.coalesce(F.col("patience"), F.lit(DEFAULT_PATIENCE))
    delta = F.coalesce(F.col("delta"), F.lit(DEFAULT_DELTA))
    state = _fold_stop(F.col("items"), patience, delta, mode)
    return per_run.select(
        "run_id", state["stop_epoch"].alias("stop_epoch"), state["baseline"].alias("baseline"),
        state["counter"].alias("counter"), state["last_epoch"].alias("last_epoch"))


def best_epochs(history: DataFrame, stops: DataFrame) -> DataFrame:
    """Epochs that would be saved: before the stop epoch, valid_acc strictly
    above the best so far (which starts at 0.0); NaN never counts."""
    rows = history.join(stops.select("run_id", "stop_epoch"), "run_id", "left")
    rows = rows.filter(F.col("stop_epoch").isNull() | (F.col("epoch") < F.col("stop_epoch")))
    acc = F.when(F.isnan("valid_acc"), F.lit(None)).otherwise(F.col("valid_acc"))
    before = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, -1)
    best_before = F.greatest(F.lit(0.0), F.coalesce(F.max(acc).over(before), F.lit(0.0)))
    return (rows.withColumn("__best", best_before)
            .filter(acc.isNotNull() & (acc > F.col("__best")))
            .select("run_id", "epoch", "valid_acc"))


def run_summary(epochs: DataFrame) -> DataFrame:
    """Per run: epochs, best accuracy and where, final rate, re-logged epochs."""
    distinct = epochs.select(*HISTORY_COLUMNS).distinct()
    order = F.struct("logged_at", "valid_acc", "train_acc", "train_loss", "valid_loss", "lr")
    per_epoch = distinct.groupBy("run_id", "epoch").agg(
        F.max(order).alias("b"), F.count(F.lit(1)).alias("versions"))
    acc = F.when(F.isnan("b.valid_acc"), F.lit(None)).otherwise(F.col("b.valid_acc"))
    per_run = per_epoch.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_epochs"),
        F.max("epoch").alias("last_epoch"),
        F.max(acc).alias("best_valid_acc"),
        F.min(F.when(acc.isNotNull(), F.struct((-acc).alias("neg"),
                                               F.col("epoch").alias("epoch")))).alias("best"),
        F.max(F.struct(F.col("epoch").alias("epoch"), F.col("b.lr").alias("lr"))).alias("last"),
        F.count_if(F.col("versions") >= 2).cast("int").alias("n_relogged"))
    return per_run.select(
        "run_id", "n_epochs", "last_epoch", "best_valid_acc",
        F.when(F.col("best_valid_acc").isNotNull(), F.col("best.epoch")).alias("best_epoch"),
        F.col("last.lr").alias("final_lr"), "n_relogged")


def lr_schedule(history: DataFrame, run_configs: DataFrame) -> DataFrame:
    """Logged rate beside the cosine-annealed rate the run's settings give."""
    cfg = run_configs.select("run_id", "base_lr", "eta_min", "t_max")
    rows = join_lookup(history.select("run_id", "epoch", "lr"), cfg, "run_id", "left")
    expected = cosine_lr_col(F.col("epoch"), F.col("base_lr"), F.col("eta_min"), F.col("t_max"))
    matches = F.abs(F.col("lr") - F.col("expected_lr")) <= F.lit(1e-9) + F.lit(1e-6) * F.col(
        "expected_lr")
    return rows.withColumn("expected_lr", expected).select(
        "run_id", "epoch", "lr", "expected_lr", matches.alias("matches"))


def latest_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Per run, the checkpoint saved last (ties: larger step, then path)."""
    order = F.struct("saved_at", "step", "path", "epoch", "best_acc", "has_scheduler")
    return checkpoints.groupBy("run_id").agg(F.max(order).alias("c")).select(
        "run_id", "c.epoch", "c.best_acc", "c.path", "c.has_scheduler")


def resume_point(run_configs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per configured run: the epoch a restart begins at and the best accuracy
    it carries; a run without checkpoints starts at 0 with 0.0."""
    latest = latest_checkpoints(checkpoints)
    rows = run_configs.select("run_id").join(latest, "run_id", "left")
    has = F.col("path").isNotNull()
    start = F.when(has, F.coalesce(F.col("epoch"), F.lit(0)) + 1).otherwise(F.lit(0))
    return rows.select(
        "run_id", start.cast("int").alias("start_epoch"),
        F.when(has, F.coalesce(F.col("best_acc"), F.lit(0.0))).otherwise(F.lit(0.0))
        .alias("best_acc"), "path", "has_scheduler")


def _product(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(1).cast("long"), lambda acc, x: acc * x)


def checkpoint_audit(head_params: DataFrame, checkpoints: DataFrame,
                     run_configs: DataFrame) -> DataFrame:
    """Per saved head: tensor and parameter counts, whether it is complete and
    shaped as the run's layer sizes say, and whether checkpoint metadata exists."""
    sizes = run_configs.select("run_id", "head_sizes")
    rows = join_lookup(head_params, sizes, "run_id", "left")
    layer = F.regexp_extract("name", r"^fc([0-9]+)\.(weight|bias)$", 1)
    kind = F.regexp_extract("name", r"^fc([0-9]+)\.(weight|bias)$", 2)
    k = F.when(layer != "", layer.cast("int"))
    s_in = F.try_element_at(F.col("head_sizes"), k)
    s_out = F.try_element_at(F.col("head_sizes"), k + 1)
    expected_shape = F.when(kind == "weight", F.array(s_out, s_in)).when(
        kind == "bias", F.array(s_out))
    n = _product(F.col("shape"))
    row_ok = (F.coalesce(F.col("shape") == expected_shape, F.lit(False))
              & (F.size("values") == n) & (F.size("m") == n) & (F.size("v") == n)
              & (F.size("head_sizes") == F.lit(4)))
    per_head = rows.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).cast("int").alias("n_tensors"),
        F.sum(F.size("values")).cast("long").alias("n_params"),
        F.sort_array(F.collect_list("name")).alias("names"),
        F.bool_and(F.coalesce(row_ok, F.lit(False))).alias("rows_ok"))
    names_ok = F.col("names") == F.array(*[F.lit(x) for x in HEAD_TENSORS])
    meta = checkpoints.select("run_id", "epoch", F.lit(True).alias("has_meta")).distinct()
    out = per_head.join(meta, ["run_id", "epoch"], "left")
    return out.select("run_id", "epoch", "n_tensors", "n_params",
                      (names_ok & F.col("rows_ok")).alias("valid"),
                      F.coalesce(F.col("has_meta"), F.lit(False)).alias("has_meta"))
