"""Exact duplicate groups without moving texts.

Every partition sorts the 64-bit fingerprints of its texts and sends each range
of them, Golomb-Rice coded, to the range's owner. The owner answers with one
bit per fingerprint: whether another partition, or the same one more than once,
holds it. Documents with a clear bit are unique. The others, the suspects, are
shuffled and grouped by the bytes of their SHA-256 digest and their length, so
texts are read once and stay where they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.session import checkpointed, ship_library

_CODED = "sender int, owner int, n int, bits int, quotients binary, remainders binary, repeated binary"


def rice_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of ascending distinct 64-bit numbers.

    Gaps are split at a power of two near their mean. Quotients are unary, each
    closed by a one bit; remainders take the returned number of bits.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    bits = max(0, int(math.log2(max(1.0, float(values[-1]) / len(values)))))
    ends = np.cumsum((gaps >> np.uint64(bits)).astype(np.int64) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    wide = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return bits, np.packbits(unary).tobytes(), np.packbits(wide[:, 64 - bits:]).tobytes()


def rice_decode(n: int, bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(bits)
    wide = np.zeros((n, 64), np.uint8)
    packed = np.unpackbits(np.frombuffer(remainders, np.uint8))[:n * bits]
    wide[:, 64 - bits:] = packed.reshape(n, bits)
    low = np.packbits(wide, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum(high + low, dtype=np.uint64)


def _unsigned(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64) if isinstance(column, pa.Array) \
        else column.to_numpy().view(np.uint64)


def _ranges(distinct: np.ndarray, owners: int) -> Iterator[tuple[int, slice]]:
    """The slice of sorted fingerprints that each owner is sent."""
    edges = np.array([(i << 64) // owners for i in range(1, owners)], np.uint64)
    cuts = [0, *np.searchsorted(distinct, edges).tolist(), len(distinct)]
    for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield owner, slice(a, b)


def _send(owners: int):
    def send(key: tuple, rows: pa.Table) -> pa.Table:
        distinct, counts = np.unique(_unsigned(rows["fingerprint"]), return_counts=True)
        out = []
        for owner, part in _ranges(distinct, owners):
            own = distinct[part] - np.uint64((owner << 64) // owners)
            out.append((key[0].as_py(), owner, len(own), *rice_encode(own),
                        np.packbits(counts[part] > 1).tobytes()))
        names = ("sender", "owner", "n", "bits", "quotients", "remainders", "repeated")
        kinds = (pa.int32(),) * 4 + (pa.binary(),) * 3
        return pa.table({name: pa.array(values, kind) for name, kind, values in
                         zip(names, kinds, zip(*out))})
    return send


def _answer(messages: pa.Table) -> pa.Table:
    """One bit for each fingerprint a sender listed: is it held more than once?"""
    rows = messages.to_pylist()
    lists = [rice_decode(r["n"], r["bits"], r["quotients"], r["remainders"]) for r in rows]
    every = np.concatenate(lists)
    again = np.concatenate([np.unpackbits(np.frombuffer(r["repeated"], np.uint8))[:r["n"]]
                            for r in rows]).astype(bool)
    order = np.argsort(every, kind="stable")
    same = np.flatnonzero(every[order][1:] == every[order][:-1])
    again[order[same]] = again[order[same + 1]] = True
    parts = np.split(again, np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({"sender": messages["sender"], "owner": messages["owner"],
                     "again": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary())})


def _mark(owners: int):
    def mark(rows: pa.Table, answers: pa.Table) -> pa.Table:
        distinct, place = np.unique(_unsigned(rows["fingerprint"]), return_inverse=True)
        bitmaps = {a["owner"]: a["again"] for a in answers.to_pylist()}
        again = np.zeros(len(distinct), np.uint8)
        for owner, part in _ranges(distinct, owners):
            bits = np.unpackbits(np.frombuffer(bitmaps[owner], np.uint8))
            again[part] = bits[:part.stop - part.start]
        return rows.select(["id", "digest", "length"]).append_column(
            "suspect", pa.array(again[place].astype(bool)))
    return mark


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     owners: int | None = None) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Columns: the id, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when all bytes are; a null
    text counts as empty. Only documents whose id is ``keep_id`` are kept, so a
    repeated row is kept or dropped with its twin, and null ids are kept only in
    groups without other ids. Other columns are not read. ``owners`` is the
    number of hash ranges, by default Spark's number of shuffle partitions.
    """
    spark = docs.sparkSession
    ship_library(spark)
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    prints = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("fingerprint"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("length"),
        F.spark_partition_id().alias("sender")))
    senders = prints.groupBy("sender")
    answers = senders.applyInArrow(_send(owners), _CODED).groupBy("owner").applyInArrow(
        _answer, "sender int, owner int, again binary")
    kind = prints.schema["id"].dataType.simpleString()
    marked = checkpointed(senders.cogroup(answers.groupBy("sender")).applyInArrow(
        _mark(owners), f"id {kind}, digest binary, length int, suspect boolean"))
    suspects = marked.where("suspect")
    groups = suspects.groupBy("digest", "length").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    unique = marked.where("not suspect").select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    grouped = suspects.join(groups, ["digest", "length"]).select(
        "id", "digest", "keep_id", "group_size")
    return unique.union(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
