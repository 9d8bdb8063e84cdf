"""Fingerprints of whole texts from closed syncmers.

Of all runs of ``LENGTH`` words, those are anchors whose smallest inner run of
``INNER`` words (by hash) stands first or last. Whether a run is one depends on
nothing around it, so a passage keeps its anchors in every text it is copied to,
and equal anchors tell where two texts have words in common. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 3
INNER = 1

#: Anchors that a fingerprint keeps: those with the smallest hashes.
KEPT = 128


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once a row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column, length: int = LENGTH, inner: int = INNER) -> Column:
    """Position (from 0, in words) and hash of all anchors of a text column.

    Words are separated by white space. A text of fewer than ``length`` words is
    one anchor; texts without words, and null texts, have none.
    """
    def run(hashes: Column, at: Column, size: int) -> Column:
        return F.get(hashes, at) if size == 1 else F.xxhash64(*[F.get(hashes, at + i) for i in range(size)])

    def places(upto: Column) -> Column:
        return F.sequence(F.lit(0), F.greatest(upto, F.lit(0)))

    def found(hashes: Column) -> Column:
        def chosen(smaller: Column) -> Column:
            def closed(at: Column) -> Column:
                first, *between, last = (F.get(smaller, at + i) for i in range(length - inner + 1))
                return F.least(first, *between, last) == F.least(first, last)

            return F.transform(F.filter(places(F.size(hashes) - length), closed), lambda at: F.struct(
                at.alias("position"), run(hashes, at, length).alias("hash")))

        smaller = hashes if inner == 1 else F.transform(
            places(F.size(hashes) - inner), lambda at: run(hashes, at, inner))
        whole = F.struct(F.lit(0).alias("position"), F.xxhash64(hashes).alias("hash"))
        return F.when(F.size(hashes) >= length, _with(smaller, chosen)).when(
            F.size(hashes) > 0, F.array(whole)).otherwise(F.array().cast("array<struct<position: int, hash: bigint>>"))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    return _with(F.transform(words, lambda word: F.xxhash64(word)), found)


def fingerprint(text: Column, length: int = LENGTH, inner: int = INNER, kept: int = KEPT) -> Column:
    """The ``kept`` smallest different anchor hashes of a text, ascending."""
    hashes = F.transform(anchors(text, length, inner), lambda a: a["hash"])
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, kept)


def likeness(a: Column, b: Column, kept: int = KEPT) -> Column:
    """How much two fingerprints have in common, from 0 to 1.

    It is the share of anchors that both texts have, 2·|A∩B| / (|A|+|B|), exact
    for texts of up to ``kept`` anchors together and otherwise estimated from the
    smallest hashes of both. Two texts without anchors are alike.
    """
    def share(least: Column) -> Column:
        both = F.size(F.array_intersect(F.array_intersect(a, b), least))
        jaccard = both / F.size(least)
        return 2 * jaccard / (1 + jaccard)

    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(
        (F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(_with(
            F.slice(F.sort_array(F.array_union(a, b)), 1, kept), share))


def fingerprints(docs: DataFrame, text_col: str = "text", out: str = "fingerprint", length: int = LENGTH,
                 inner: int = INNER, kept: int = KEPT) -> DataFrame:
    """``docs``, all columns, with the fingerprint of every text in ``out``.

    Equal texts have equal fingerprints. Those of null texts and texts without
    words are empty. Repeated rows stay, an existing column ``out`` is replaced.
    """
    return docs.withColumn(out, fingerprint(F.col(text_col), length, inner, kept))


def shared_passages(left: DataFrame, right: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = LENGTH, inner: int = INNER) -> DataFrame:
    """Where texts of ``left`` have anchors in common with those of ``right``.

    Anchors are matched by hash, and matches at the same distance between their
    positions belong to one passage: ``left_id, right_id, shift`` (how many words
    later it stands in ``right``), ``start`` and ``stop`` (words of ``left``, from
    its first to its last anchor) and ``matches``. Anchors that repeat within a
    text count at their first place only. Null ids and texts match nothing. Use it
    on texts that are known to be alike: what is common in many texts matches in all.
    """
    def places(docs: DataFrame, side: str) -> DataFrame:
        found = docs.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias(f"{side}_id"), F.inline(anchors(F.col(text_col), length, inner)))
        return found.groupBy(f"{side}_id", "hash").agg(F.min("position").alias(side))

    matched = places(left, "left").join(places(right, "right"), "hash")
    return matched.groupBy("left_id", "right_id", (F.col("right") - F.col("left")).alias("shift")).agg(
        F.min("left").alias("start"), (F.max("left") + length).alias("stop"), F.count("*").alias("matches"))
