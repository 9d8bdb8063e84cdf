"""Evaluation of logged logits: predictions, losses, batch and epoch metrics.

Scored rows are keyed by run, epoch, phase and batch. Exact copies are removed
first, combined map-side, so a row repeated many times never lands on one
task; a batch then holds at most a fixed number of distinct rows, so the
distinct rows are partitioned by the batch key and a run holding a large
share of the rows is spread over all its batches. The run's loss weights
join only after rows are reduced to (batch, label) sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.functions.logits import any_nan, argmax_first, cross_entropy
from pelage.operators.joins import join_lookup
from pelage.operators.ranking import running_sums

NUM_CLASSES = 2
GROUP = ["run_id", "epoch", "phase"]
BATCH = [*GROUP, "batch_id"]
SCORED_COLUMNS = ["run_id", "epoch", "phase", "batch_id", "file_id", "label", "logits",
                  "scored_at"]


def scored_problem(label=None, logits=None, n_classes: int = NUM_CLASSES):
    """The first problem of a scored row, or null when it is usable."""
    label = F.col("label") if label is None else label
    logits = F.col("logits") if logits is None else logits
    return (F.when(label.isNull(), F.lit("label_missing"))
            .when(~label.between(0, n_classes - 1), F.lit("label_unknown"))
            .when(F.size(logits) != F.lit(n_classes), F.lit("logits_count"))
            .when(any_nan(logits), F.lit("logits_nan")))


def checked_scored_rows(scored: DataFrame) -> DataFrame:
    """Every distinct scored row, all columns, with its copies and problem."""
    distinct = scored.groupBy(*SCORED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.withColumn("problem", scored_problem())


def validate_scored_rows(scored: DataFrame) -> DataFrame:
    """One row per distinct scored row with its number of copies and problem."""
    return checked_scored_rows(scored).drop("label", "logits").select(
        "run_id", "epoch", "phase", "batch_id", "file_id", "scored_at", "copies", "problem")


def predict_scored(scored: DataFrame) -> DataFrame:
    """Hard prediction per row (first class wins ties, null on NaN) and whether
    it equals the label."""
    pred = argmax_first(F.col("logits"))
    return scored.select("run_id", "epoch", "phase", "batch_id", "file_id", "label",
                         pred.alias("prediction"),
                         (pred == F.col("label")).alias("correct"))


def run_loss_weights(run_configs: DataFrame) -> DataFrame:
    return run_configs.select("run_id", "class_weights")


def class_weight(label=None, weights=None):
    """weights[label] (0-based) when the run has weights, else 1.0; null for a
    null label."""
    label = F.col("label") if label is None else label
    weights = F.col("class_weights") if weights is None else weights
    picked = F.when(label >= 0, F.try_element_at(weights, label + 1))
    return (F.when(label.isNull(), F.lit(None).cast("double"))
            .when(weights.isNull(), F.lit(1.0))
            .otherwise(picked))


def row_loss(label=None, logits=None, n_classes: int = NUM_CLASSES):
    label = F.col("label") if label is None else label
    logits = F.col("logits") if logits is None else logits
    return F.when(label.between(0, n_classes - 1), cross_entropy(logits, label))


def row_cross_entropy(scored: DataFrame, run_configs: DataFrame) -> DataFrame:
    """Per row: cross-entropy loss and the run's class weight for its label."""
    rows = join_lookup(scored, run_loss_weights(run_configs), "run_id", "left")
    return rows.select("run_id", "epoch", "phase", "batch_id", "file_id", "label",
                       row_loss().alias("loss"), class_weight().alias("weight"))


def usable_rows(scored: DataFrame) -> DataFrame:
    """Distinct scored rows without a problem, partitioned by batch.

    Duplicates go first: their removal is combined map-side, so even a single
    row repeated a great many times leaves each task once. The distinct rows
    are then partitioned by batch, which serves both batch aggregates.
    """
    return (scored.select(*SCORED_COLUMNS).filter(scored_problem().isNull())
            .dropDuplicates(SCORED_COLUMNS).repartition(*BATCH))


def batch_label_sums(scored: DataFrame) -> DataFrame:
    """Per batch and label: rows, summed loss and correct predictions."""
    rows = usable_rows(scored).select(
        *BATCH, "label", row_loss().alias("l"),
        (argmax_first(F.col("logits")) == F.col("label")).cast("int").alias("ok"))
    return rows.groupBy(*BATCH, "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("l").alias("sum_l"), F.sum("ok").alias("ok"))


def batch_sums(scored: DataFrame, run_configs: DataFrame) -> DataFrame:
    """Per batch: n, Σw, Σw·l and correct count, which add up over parts of it."""
    sums = join_lookup(batch_label_sums(scored), run_loss_weights(run_configs), "run_id")
    w = class_weight()
    return sums.groupBy(*BATCH).agg(
        F.sum("n").alias("n"),
        F.sum(w * F.col("n")).alias("weight_sum"),
        F.sum(w * F.col("sum_l")).alias("loss_sum"),
        F.sum("ok").cast("long").alias("correct"))


def losses_of(sums: DataFrame) -> DataFrame:
    """Per batch: n, Σw, weighted mean loss Σw·l/Σw and correct count."""
    return sums.select(*BATCH, "n", "weight_sum",
                       F.try_divide("loss_sum", "weight_sum").alias("loss"), "correct")


def batch_losses(scored: DataFrame, run_configs: DataFrame) -> DataFrame:
    """:func:`losses_of` every batch of the scored rows."""
    return losses_of(batch_sums(scored, run_configs))


def evaluate_epoch(batches: DataFrame) -> DataFrame:
    """Per run, epoch and phase: loss Σ n_b·L_b / n and accuracy Σ correct / n."""
    agg = batches.groupBy(*GROUP).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("loss")).alias("nl"),
        F.sum("correct").alias("correct"))
    return agg.select(*GROUP, "n", (F.col("nl") / F.col("n")).alias("loss"),
                      (F.col("correct") / F.col("n")).alias("accuracy"))


def running_accuracy(batches: DataFrame) -> DataFrame:
    """After each batch, in batch order: the batch loss and the accuracy so far."""
    sums = running_sums(batches.select(*BATCH, "loss", "n", "correct"), GROUP, "batch_id",
                        ["n", "correct"])
    return sums.select(*BATCH, F.col("loss").alias("batch_loss"), "cum_n", "cum_correct",
                       (F.col("cum_correct") / F.col("cum_n")).alias("running_accuracy"))


def recall_by_weight_mode(scored: DataFrame, run_configs: DataFrame) -> DataFrame:
    """Mean recall of cats and dogs over the runs of each class-weight mode.

    A run counts by its last epoch with usable validation rows, and as much as any
    other run, however many rows it has.
    """
    rows = scored.where("phase = 'valid'").select(*SCORED_COLUMNS).filter(scored_problem().isNull()).dropDuplicates(
        SCORED_COLUMNS)
    correct = (argmax_first(F.col("logits")) == F.col("label")).cast("int")
    counts = rows.groupBy("run_id", "epoch", "label").agg(F.count("*").alias("n"), F.sum(correct).alias("ok"))
    last = counts.groupBy("run_id", "epoch").agg(*[
        F.try_divide(F.sum(F.when(F.col("label") == label, F.col("ok"))), F.sum(F.when(F.col("label") == label, F.col("n"))))
        .alias(name) for label, name in enumerate(("cat", "dog"))]).groupBy("run_id").agg(
        F.max_by(F.struct("cat", "dog"), "epoch").alias("recall"))
    modes = join_lookup(last, run_configs.select("run_id", "weight_mode"), "run_id", "left")
    means = modes.groupBy("weight_mode").agg(F.count("*").alias("n_runs"), F.avg("recall.cat").alias("recall_cat"),
                                             F.avg("recall.dog").alias("recall_dog"))
    return means.withColumn("balanced_accuracy", (F.col("recall_cat") + F.col("recall_dog")) / 2)


def label_errors(labelled: DataFrame, scored: DataFrame) -> DataFrame:
    """How often runs contradict the class in an image's name.

    ``error_rate`` is the mean over runs of the share of the image's validation rows
    that a run predicts as the other class. The logged label plays no part.
    """
    whole = (F.size("logits") == NUM_CLASSES) & ~any_nan(F.col("logits"))
    rows = scored.where(F.col("phase") == "valid").where(whole).select(*SCORED_COLUMNS).dropDuplicates(SCORED_COLUMNS)
    runs = rows.groupBy("file_id", "run_id").agg(F.count("*").alias("n"), F.sum(argmax_first(F.col("logits"))).alias("dogs"))
    wrong = F.when(F.col("label") == 0, F.col("dogs")).otherwise(F.col("n") - F.col("dogs"))
    return labelled.select("file_id", "file_name", "label").join(runs, "file_id").groupBy(
        "file_id", "file_name", "label").agg(F.count("*").alias("n_runs"), F.avg(wrong / F.col("n")).alias("error_rate"))
