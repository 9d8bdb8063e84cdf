"""Hard negatives for contrastive training, by exact integer inner products.

Vectors are scaled and floored to integers, so that scores are exact and equal on
every machine. Anchors and candidates are dealt into blocks of bounded size, and
every pair of blocks meets in one task. There the components of several
candidates are biased to be non-negative and packed into separated fields of one
wide number: one multiplication per anchor component then adds to all of their
products at once, and the fields of the sum are the exact scores. Each pair of
blocks passes on only the few best candidates of every anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.session import checkpointed, ship_library

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Percent of the positive's score that a negative's score must lie between.
LOWEST, HIGHEST = 50, 95

#: Scaled components are clamped to this size either way.
LARGEST = 1 << 20
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 16384
#: Scores that a task holds at once.
TILE = 1 << 22
#: Whole numbers up to this many bits are exact in a double.
_EXACT_BITS = 52


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner products of all anchors with all rows, both integer matrices.

    Values too large for a field of a double are multiplied unpacked.
    """
    n, dim = rows.shape
    low, lowest = min(0, int(rows.min(initial=0))), min(0, int(anchors.min(initial=0)))
    a, b = anchors - lowest, rows - low
    bits = max(1, (dim * int(a.max(initial=0)) * int(b.max(initial=0))).bit_length())
    if bits > _EXACT_BITS:
        return anchors @ rows.T
    fields = _EXACT_BITS // bits
    width = math.ceil(n / fields)
    spread = np.zeros((fields * width, dim), np.int64)
    spread[:n] = b
    wide = sum(part << (bits * i) for i, part in enumerate(spread.reshape(fields, width, dim)))
    product = (a.astype(np.float64) @ wide.T.astype(np.float64)).astype(np.int64)
    biased = np.concatenate([product >> (bits * i) & ((1 << bits) - 1) for i in range(fields)], axis=1)[:, :n]
    return biased + low * a.sum(axis=1)[:, None] + lowest * rows.sum(axis=1)


def _matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), dim), np.int64)
    out[np.arange(dim) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of some anchors with all rows of a block, as sortable keys.

    Yields the anchors' places, the keys, the ids of the rows and whether labels
    agree. A key orders by score, then by the smaller id: it is the score times
    the number of rows, plus the number of rows with a larger id.
    """
    rows = rows.sort_by("id")
    dim = max(max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (anchors, rows))
    a, b = _matrix(anchors["vector"], dim), _matrix(rows["vector"], dim)
    label, other = anchors["label"].to_numpy(), rows["label"].to_numpy()
    ids, n = rows["id"].to_numpy(), len(rows)
    step = max(1, TILE // n)
    for at in range(0, len(a), step):
        part = slice(at, at + step)
        keys = packed_scores(a[part], b) * n + np.arange(n)[::-1]
        yield part, keys, ids, label[part, None] == other


_NONE = np.iinfo(np.int64).min


def _nearest(count: int):
    """The best rows of an anchor's own label in one pair of blocks."""
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(rows) and len(anchors):
            own = anchors["id"].to_numpy()
            for part, keys, ids, same in _tiles(anchors, rows):
                n = len(ids)
                keys = np.where(same & (own[part, None] != ids), keys, _NONE)
                best = np.partition(keys, n - min(count, n), axis=1)[:, n - min(count, n):]
                at, place = np.nonzero(best != _NONE)
                chosen = best[at, place]
                found["anchor_id"].append(own[part][at])
                found["positive_id"].append(ids[n - 1 - chosen % n])
                found["positive_score"].append(chosen // n)
        return pa.table({k: np.concatenate(v or [np.zeros(0, np.int64)]) for k, v in found.items()})
    return run


def _hardest(count: int, lowest: int, highest: int):
    """The best rows of other labels below each positive in one pair of blocks."""
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        found = [[] for _ in names]
        if len(rows) and len(anchors):
            own, positives = anchors["id"].to_numpy(), anchors["positives"].to_pylist()
            for part, keys, ids, same in _tiles(anchors, rows):
                n = len(ids)
                keys[same] = _NONE
                keys.sort(axis=1)
                for key, anchor, wanted in zip(keys, own[part].tolist(), positives[part]):
                    for p in wanted:
                        score = p["positive_score"]
                        least, most = -(-lowest * score // 100), highest * score // 100
                        stop = np.searchsorted(key, (most + 1) * n)
                        chosen = key[max(0, stop - count):stop]
                        chosen = chosen[chosen >= max(least * n, _NONE + 1)]
                        for out, value in zip(found, (
                                np.full(len(chosen), anchor), np.full(len(chosen), p["positive_id"]),
                                np.full(len(chosen), score), ids[n - 1 - chosen % n], chosen // n)):
                            out.append(value)
        return pa.table({k: np.concatenate(v or [np.zeros(0, np.int64)]) for k, v in zip(names, found)})
    return run


def _block(n: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")


def _all_blocks(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE,
                   block_rows: int = BLOCK_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Negatives that score nearly as high as a positive, for every anchor.

    ``anchor`` is a condition on ``vectors``. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each, the
    result has the ``negatives`` best rows of other labels whose score is from
    ``lowest`` to ``highest`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller id.

    Components are multiplied by ``scale``, floored, and clamped to
    ``LARGEST``. Rows without an id, label or vector, or with a component that
    is null, infinite or NaN, take no part. Of rows that share an id, the one with
    the smallest label, then vector, counts. Missing components at the end of a
    shorter vector are zero. Other columns are only read by ``anchor``. An
    empty table gives no rows.

    Every anchor meets every row, so the work grows with the product of their
    numbers; a row is sent once for every ``block_anchors`` anchors, an anchor
    once for every ``block_rows`` rows.
    """
    spark = vectors.sparkSession
    ship_library(spark)

    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")

    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))

    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                            F.col(vector_col).alias("x"), F.coalesce(anchor, F.lit(False)).alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("x", finite))
    rows = checkpointed(usable.select("id", F.struct("label", F.transform("x", whole).alias("vector"), "anchor").alias(
        "row")).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    n, chosen = rows.agg(F.count("*"), F.count_if("anchor")).first()
    across, down = max(1, math.ceil(chosen / block_anchors)), max(1, math.ceil(n / block_rows))
    dealt = rows.select("id", "label", "vector", _block(down).alias("rows"), _all_blocks(across).alias("anchors"))
    anchors = rows.where("anchor").select("id", "label", "vector", _block(across).alias("anchors"))

    def meet(own: DataFrame, run, schema: str) -> DataFrame:
        # Named anew, as both sides come from one table.
        everywhere = own.withColumn("rows", _all_blocks(down)).toDF("id", "label", "vector", *own.columns[3:], "rows")
        return dealt.groupBy("rows", "anchors").cogroup(everywhere.groupBy("rows", "anchors")).applyInArrow(run, schema)

    def best(found: DataFrame, by: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    nearest = best(meet(anchors, _nearest(positives), "anchor_id long, positive_id long, positive_score long"),
                   ["anchor_id"], "positive", positives)
    wanted = nearest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(anchors.join(checkpointed(wanted), "id"), _hardest(negatives, lowest, highest),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
