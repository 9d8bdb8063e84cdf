"""Jobs that train several heads: to choose settings, and to test on all labelled rows."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.hashing import seeded_hash
from pelage.functions.logits import argmax_first
from pelage.operators import features as FT
from pelage.operators import head as HD
from pelage.operators import labels as L
from pelage.operators import manifest as M
from pelage.operators import training as TR
from pelage.operators.ranking import rank_by_hash
from pelage.operators.sampling import TRAIN_RATIO, sample_exact
from pelage.operators.trials import ALL, Trial, fit_trials
from pelage.plans.common import DEFAULT_SEED, MAIN_BACKBONE, table, write_table
from pelage.plans.training import training_parts
from pelage.session import work_dir

log = logging.getLogger(__name__)

SETTINGS = ("base_lr", "batch_size", "weight_mode")
FOLDS = 5


def tune_head(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
              checkpoint: str | None = None, cfg: TR.TrainConfig | None = None) -> DataFrame:
    """Train a head with every setting that past runs have used, and choose the best.

    A setting is a starting rate, a batch size and a way to weight classes; all are
    trained on one split, with ``cfg`` for the rest. Settings that cannot be trained are logged and left out.
    The chosen head, of equal ones that of the smallest setting, is saved under
    ``checkpoint``. One row per setting.
    """
    usable = (F.col("weight_mode").isin(*L.WEIGHT_MODES) & (F.col("batch_size") > 0)
              & (F.col("base_lr") > 0) & (F.col("base_lr") < float("inf")))
    found = table(spark, data_dir, "run_configs").select(
        *SETTINGS, F.coalesce(usable, F.lit(False)).alias("usable")).distinct().orderBy(*SETTINGS).collect()
    for r in found:
        if not r.usable:
            log.warning("cannot train with rate %s, batches of %s and weight mode %r", *r[:3])
    settings = [r[:3] for r in found if r.usable]
    results = []
    if settings:
        train, valid = training_parts(spark, data_dir, seed)
        weights = {mode: L.weights_array(L.class_weights(train, mode, seed)) for mode in {s[2] for s in settings}}
        cfg = replace(cfg or TR.TrainConfig(), seed=seed)
        trials = [Trial(replace(cfg, base_lr=lr, batch_size=size), weights[mode])
                  for lr, size, mode in settings]
        fitted = sample_exact(train, seed, cfg.max_fit_rows, columns=("file_id", "label", "features"))
        results = fit_trials(fitted.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(len(trials) - 1)))),
                             valid.withColumn("trial", F.lit(ALL)), trials)
        chosen = max(range(len(results)), key=lambda i: results[i].best_acc)
        best = results[chosen]
        root = checkpoint or work_dir(spark, "checkpoints", "tuned", fresh=True)
        TR.save_checkpoint(spark, root, "tuned", best.best_epoch, best.best_acc, best.state, trials[chosen].cfg)
        log.warning("chose %s: valid_acc %.4f, saved under %s", settings[chosen], best.best_acc, root)
    rows = [(*s, r.n_epochs, r.best_epoch, r.best_acc, i == chosen) for i, (s, r) in enumerate(zip(settings, results))]
    return spark.createDataFrame(rows, "base_lr double, batch_size int, weight_mode string, n_epochs int, "
                                       "best_epoch int, best_valid_acc double, chosen boolean")


def deal_folds(rows: DataFrame, seed: int, folds: int = FOLDS) -> DataFrame:
    """``file_id, fold``: a random fold for every row, all of equal size but for one row."""
    drawn = rows.select("file_id", seeded_hash(seed, "fold", F.col("file_id")).alias("h"))
    return rank_by_hash(drawn, "h", "file_id").select(
        "file_id", F.pmod("rank", F.lit(folds)).cast("int").alias("fold"))


def cross_validate_head(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, folds: int = FOLDS,
                        cfg: TR.TrainConfig | None = None) -> DataFrame:
    """Predict every labelled image with a head that never saw it.

    For each fold a head is trained on the others, which are split once more for its
    early stopping. Logs the accuracy of each fold and of all rows.
    """
    cfg = replace(cfg or TR.TrainConfig(), seed=seed)
    labelled = M.labelled_manifest(table(spark, data_dir, "image_files"))
    store = FT.current_vectors(table(spark, data_dir, "image_features"))
    rows = write_table(FT.training_rows(labelled, store, MAIN_BACKBONE), spark, "training_rows")
    dealt = write_table(rows.join(deal_folds(rows, seed, folds), "file_id").select(
        "file_id", "label", "features", "fold"), spark, "folds")

    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda k: k != F.col("fold"))
    learners = dealt.select("file_id", F.explode(others).alias("trial"))
    ranked = rank_by_hash(learners.withColumn("h", seeded_hash(seed, "split", F.col("trial"), F.col("file_id"))),
                          "h", "file_id", by=["trial"], total_out="n")
    trains = F.col("rank") < F.floor(F.lit(TRAIN_RATIO) * F.col("n"))
    parts = write_table(ranked.select("file_id", "trial", "rank", trains.alias("trains")).join(
        dealt.drop("fold"), "file_id"), spark, "fold_parts")
    train = parts.where("trains")
    trials = [Trial(cfg, L.weights_array(L.class_weights_balanced(train.where(F.col("trial") == k))))
              for k in range(folds)]
    # Ranks follow a hash, so the first ones are a uniform sample.
    results = fit_trials(train.where(F.col("rank") < cfg.max_fit_rows), parts.where("not trains"), trials)

    scored = None
    for k, result in enumerate(results):
        own = HD.score_head(dealt.where(F.col("fold") == k), result.state.head, keys=("file_id", "fold", "label"))
        scored = own if scored is None else scored.union(own)
    found = write_table(scored.select("file_id", "fold", "label", argmax_first(F.col("logits")).cast("int").alias(
        "prediction")), spark, "fold_predictions")
    right = F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("accuracy")
    for r in found.rollup("fold").agg(right).orderBy(F.asc_nulls_last("fold")).collect():
        log.warning("%s: accuracy %.4f", "all rows" if r.fold is None else f"fold {r.fold}", r.accuracy or 0.0)
    return found
