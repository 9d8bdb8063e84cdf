"""Best-fit packing of documents into fixed-length token sequences.

The plan is made on the histogram of piece lengths, not on pieces: lengths are
placed from the longest down, each into the open sequences with the least room
that still holds it, all sequences with equal room at once. The plan has a few
rows per length however many documents there are. Every piece gets its rank
among the pieces of its length and takes the slot the plan has for that rank.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.session import checkpointed, ship_library

SEQUENCE_TOKENS = 1024
END_TOKEN = 2

#: How byte-level BPE cuts a text before merging.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
         r"|\s++$|\s+(?!\S)|\s")

#: Pieces that one task ranks at a time, on average.
RANK_ROWS = 100_000

#: Texts are encoded in steps of about this many bytes, which bounds memory.
STEP_BYTES = 1 << 22

#: Bytes after a space that surely begin no white space: U+0085, U+00A0, U+1680,
#: U+2000 to U+205F and U+3000 begin with the four bytes left out.
_BEGINS_WORD = np.arange(256) > 32
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class Encoder:
    """Turns texts into ids by a byte-level BPE rank file.

    Added tokens, such as ``<|endoftext|>``, get their own id wherever they stand.
    They are read from the tokenizer's JSON file, which has the same name as the
    rank file and lies beside it.
    """

    def __init__(self, ranks_file: str) -> None:
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as f:
            self.added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.added)
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, text: str) -> list[int]:
        if any(token in text for token in self.added):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)  # the same ids, faster

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, null being empty; words that recur are merged once.

        No token reaches across the start of a space that a word follows, so texts
        are cut there. What comes before the first cut, and a text with added
        tokens, is encoded by itself.
        """
        texts = texts.fill_null("")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(sizes, dtype=np.int64))
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        codes = np.frombuffer(data, np.uint8)
        cut = np.zeros(len(codes) + 1, bool)
        spaces = np.flatnonzero(codes[:-1] == 32)
        cut[spaces] = _BEGINS_WORD[codes[spaces + 1]]
        for token in self.added:
            for i in np.flatnonzero(pc.match_substring(texts, token)):
                cut[bounds[i]:bounds[i + 1]] = False
        cut[bounds] = True
        starts = np.flatnonzero(cut)
        head = np.searchsorted(starts, bounds)
        is_word = np.ones(len(starts) - 1, bool)
        is_word[head[:-1][sizes > 0]] = False
        words = pa.LargeStringArray.from_buffers(len(is_word), pa.py_buffer(starts), pa.py_buffer(data)).filter(
            pa.array(is_word)).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        # Where the words of each text begin among all ids.
        own = ids.offsets.to_numpy()[head - np.append(0, np.cumsum(sizes > 0))]
        ids = ids.flatten().to_numpy()
        for i, size in enumerate(sizes):
            first = self(data[bounds[i]:starts[head[i] + 1]].decode()) if size else []
            yield np.concatenate((np.array(first, np.uint32), ids[own[i]:own[i + 1]]))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of words that begin with a space: encoded as one text, then told apart by their bytes."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("", words.type))[0].as_py()
        ids = self.encoding.encode_to_numpy(joined, disallowed_special=())
        ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False))
        offsets = np.append(0, np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right"))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))


@cache
def encoder(ranks_file: str) -> Encoder:
    """The encoder of a rank file, loaded once per process."""
    return Encoder(ranks_file)


def _cuts(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of n tokens; only the first may be short."""
    first = n % size or size
    return [(0, min(first, n)), *((i, size) for i in range(first, n, size))]


def token_pieces(text: Column, ranks_file: str, size: int = SEQUENCE_TOKENS,
                 end_token: int = END_TOKEN, with_ids: bool = False) -> Column:
    """The pieces of a text column: an array of (piece, start, length, ids_crc32).

    ``with_ids`` adds the ids themselves. A null text is empty and still gives
    the closing token.
    """
    kinds = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
             ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids

    def batch(texts: pa.Array) -> pa.Array:
        columns, offsets = [[] for _ in kinds], [0]
        many = max(1, len(texts) * STEP_BYTES // max(1, texts.nbytes))
        steps = (texts.slice(i, many) for i in range(0, len(texts), many))
        for ids in chain.from_iterable(map(encoder(ranks_file).encode_all, steps)):
            ids = np.append(ids, np.uint32(end_token))
            for piece, (a, n) in enumerate(_cuts(len(ids), size)):
                own = ids[a:a + n]
                for column, value in zip(columns, (piece, a, n, zlib.crc32(own.astype("<u4")), own)):
                    column.append(value)
            offsets.append(len(columns[0]))
        rows = pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)],
                                          fields=[pa.field(*k) for k in kinds])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return F.arrow_udf(batch, "array<struct<piece: int, start: long, length: long, ids_crc32: long"
                       + ", ids: array<int>" * with_ids + ">>")(text)


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, ...]]:
    """Place all pieces of a length histogram, best fit, longest first.

    A row (length, first_rank, last_rank, each, sequence, offset) says: the
    pieces of that length with these ranks go into consecutive sequences from
    ``sequence`` on, ``each`` in every one, from ``offset`` on. A step either
    uses up a length or all sequences with the same room, so there are at most
    a few rows per possible length.
    """
    open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    plan, made = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r, groups in open_by_room.items() if groups and r >= length),
                       default=size)
            groups = open_by_room[room]
            if groups:
                first, n = groups.pop()
            else:
                first, n = made, -(-left // (size // length))
                made += n
            each = min(room // length, left)
            used = min(n, left // each)
            plan.append((length, rank, rank + used * each - 1, each, first, size - room))
            open_by_room[room - each * length].append((first, used))
            if used < n:
                groups.append((first + used, n - used))
            rank, left = rank + used * each, left - used * each
    return plan


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0.

    Pieces of a length are spread over hash buckets and numbered there; the
    buckets' counts give their offsets.
    """
    buckets = max(1, total // RANK_ROWS)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(buckets)))
    counts = pieces.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("id", "piece", "ids_crc32")
    return pieces.withColumn("own", F.row_number().over(within) - 1).join(
        offsets, ["length", "bucket"]).withColumn("rank", F.col("own") + F.col("before"))


def pack_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Assign every document to sequences of at most ``size`` tokens.

    Returns one row per piece: the id, ``piece``, ``start`` and ``length`` in the
    document's tokens, ``ids_crc32``, and its place: ``sequence_id`` and
    ``offset``. Documents longer than a sequence are cut into full pieces; what
    is left over is the first piece. A null or empty text is the closing token
    alone. Repeated rows are packed as often as they occur. Other columns are
    not read. ``ranks_file`` and its JSON file must be readable on every executor.
    """
    spark = docs.sparkSession
    ship_library(spark)
    cut = docs.select(F.col(id_col).alias("id"), token_pieces(
        F.col(text_col), ranks_file, size, end_token).alias("p"))
    pieces = checkpointed(cut.select("id", F.inline("p")))
    # One row per length: at most ``size`` rows.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_slots(counts, size), "length long, first_rank long, "
                                 "last_rank long, each long, sequence long, place long")
    ranked = _ranked(pieces, sum(counts.values())).alias("r")
    # The plan's size is bounded by the number of lengths, not by the data.
    slots = F.broadcast(plan).alias("s")
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(slots, (F.col("r.length") == F.col("s.length"))
                       & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        F.col("id").alias(id_col), "piece", "start", "r.length", "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("each") * F.col("r.length")).alias("offset"))


def packed_sequences(docs: DataFrame, placed: DataFrame, ranks_file: str, id_col: str = "doc_id",
                     text_col: str = "text", size: int = SEQUENCE_TOKENS,
                     end_token: int = END_TOKEN) -> DataFrame:
    """The token ids of every sequence that ``pack_documents`` planned.

    Ids must be unique. Columns: ``sequence_id``, ``ids``, and ``starts``, where
    each piece begins.
    """
    ship_library(docs.sparkSession)
    cut = docs.select(F.col(id_col).alias("id"), F.inline(token_pieces(
        F.col(text_col), ranks_file, size, end_token, with_ids=True))).select("id", "piece", "ids")
    rows = placed.join(cut, (placed[id_col] == cut["id"]) & (placed["piece"] == cut["piece"]))
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return rows.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))
