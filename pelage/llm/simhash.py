"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles. Two fingerprints within ``max_bits`` bits share at least
one value within half that distance of both, so every distinct fingerprint is
expanded to all such values and equal values meet in a shuffle. At most one
fingerprint per flipped bit pattern can meet on a value, so no group grows with
the corpus, and linking each to the smallest of its group keeps every
connection.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.llm import words
from pelage.llm.components import connected_components
from pelage.operators.joins import join_lookup
from pelage.session import checkpointed, ship_library

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

#: So many ids to drop are sent to every executor; with more, the documents are shuffled.
BROADCAST_IDS = 1_000_000

#: Row v: the bits of byte v, lowest first.
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    split = hashes.view(np.uint8).reshape(-1, 8)
    if len(split) < 64:
        counts = _BITS[split].sum(axis=0).ravel()
    else:
        counts = np.concatenate([np.bincount(split[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long; 0 for texts without words.

    A-Z is lower-cased, words are separated by ASCII white space, and a shingle
    is ``shingle_words`` words joined by one space, hashed with XXH64. A text
    with fewer words is one shingle.
    """
    def batch(texts: pa.Array) -> pa.Array:
        digest, out = xxhash.xxh64_intdigest, []
        for chunk in words.chunks(texts, words.SPACED, lower=True):
            raw = chunk.data.tobytes()
            for a, b in zip(chunk.text_start, chunk.text_start[1:]):
                found = raw[a:b].split()
                if not found:
                    out.append(0)
                    continue
                joined = b" ".join(found)
                size = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
                k = min(shingle_words, len(found))
                starts = np.concatenate([[0], size[:len(found) - k]]).tolist()
                stops = (size[k - 1:] - 1).tolist()
                out.append(_majority(np.array(
                    [digest(joined[i:j], SEED) for i, j in zip(starts, stops)], np.uint64)))
        return pa.array(out, pa.int64())

    return F.arrow_udf(batch, "long")(text)


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has one column of distinct longs. ``max_bits`` must be even, so
    that all values that meet are close to each other.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << i for i in flips) for n in range(max_bits // 2 + 1)
             for flips in combinations(range(64), n)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])
    ball = prints.toDF("a").withColumn("flip", F.explode(signed)).select(
        "a", F.col("a").bitwiseXOR(F.col("flip")).alias("value"))
    met = ball.withColumn("b", F.min("a").over(Window.partitionBy("value"))).where("a != b")
    return met.select("a", "b").distinct().where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Fingerprints link at ``max_bits`` or fewer differing bits, and a component
    holds all documents that links reach; ``component_id`` is its smallest id.
    Null and empty texts have fingerprint 0 and link like any other. A repeated
    row is returned as often as it occurs; null ids are never a component's
    smallest unless it has no other. Other columns are not read.
    """
    ship_library(docs.sparkSession)
    marked = checkpointed(docs.select(F.col(id_col).alias("id"),
                                      fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    groups = checkpointed(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = connected_components(close_pairs(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    component = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents of ``docs``, all columns, without near duplicates.

    Of each component the document with the smallest id stays, and of rows that
    share an id one. Rows with a null id cannot be told apart and all stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    ids = checkpointed(found.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(
        F.bool_or(F.col(id_col) == F.col("component_id")).alias("stays"), F.count("*").alias("rows")).where(
        "not stays or rows > 1"))
    # Only ids to drop are joined: where they are few, no text is shuffled.
    same = docs[id_col] == F.col("__id")
    single = join_lookup(docs, ids.select("__id"), same, "left_anti", BROADCAST_IDS)
    repeated = ids.where("stays").select("__id")
    if repeated.isEmpty():
        return single
    return single.union(join_lookup(docs, repeated, same, "left_semi", BROADCAST_IDS).dropDuplicates([id_col]))
