"""Jobs that publish saved heads for scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.operators import runs as R
from pelage.plans.common import table, write_table
from pelage.session import work_dir
from pelage.sources import heads as H

log = logging.getLogger(__name__)


def saved_heads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tensors and metadata of all whole saved heads, and the heads that are not.

    A head is whole if its tensors fit the run's layers and it has checkpoint
    metadata; of several rows of that the best accuracy and the last step count.
    """
    params, checkpoints = table(spark, data_dir, "head_params"), table(spark, data_dir, "checkpoints")
    audit = write_table(R.checkpoint_audit(params, checkpoints, table(spark, data_dir, "run_configs")), spark,
                        "head_audit")
    whole = audit.where("valid and has_meta")
    meta = checkpoints.groupBy("run_id", "epoch").agg(
        F.max(H.known_accuracy(F.col("best_acc"))).alias("best_acc"), F.max("step").alias("step"))
    rejected = audit.where("not (valid and has_meta)")
    return (params.join(whole.select("run_id", "epoch"), ["run_id", "epoch"], "left_semi"),
            whole.select("run_id", "epoch", "n_params").join(meta, ["run_id", "epoch"]), rejected)


def publish_saved_heads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish all whole saved heads under ``root`` and return each run's best there.

    Heads that others have published in that folder count too. Heads left out are
    reported in the log.
    """
    root = root or work_dir(spark, "heads", fresh=True)
    params, meta, rejected = saved_heads(spark, data_dir)
    H.publish(meta, H.stage_tensors(params, root))
    for r in rejected.orderBy("run_id", "epoch").limit(100).collect():
        log.warning("run %s, epoch %s: %s", r.run_id, r.epoch,
                    "no checkpoint metadata" if r.valid else "tensors missing or of the wrong shape")
    return published_heads(spark, root)


def published_heads(spark: SparkSession, root: str) -> DataFrame:
    """The best published head of each run."""
    best = H.best_heads(spark, root)
    if best is None:
        raise LookupError(f"no head is published under {root}")
    return best.select("run_id", "epoch", "best_acc", "n_params")
