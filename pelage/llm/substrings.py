"""Removal of passages that an earlier document already contains.

Every window of ``window`` consecutive words is hashed with a Rabin-Karp hash.
Documents are cut into blocks by ascending id. A block sends its distinct
window hashes, sorted and packed, to the owners of the hash ranges; an owner
sees all blocks in id order and answers each with the hashes that an earlier
block holds. A block then marks those windows, and the ones repeated inside it,
and merges them into maximal removal intervals. One copy per block and hash is
sent, so a passage that fills the corpus costs no more than any other.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.llm import words
from pelage.session import ship_library

WINDOW = 50
BLOCK_BYTES = 4 << 20

RESULT = ("id {id}, n_words long, n_removed long, "
          "removed array<struct<start: long, stop: long>>, text string")


def _blocks_by_id(docs: DataFrame, block_bytes: int) -> tuple[Column, int]:
    """Block numbers that ascend with ``id``, each of about ``block_bytes``.

    Boundaries are quantiles of the ids, weighted by text length. Only they
    reach the driver: one number per block.
    """
    unit = max(1, block_bytes // 256)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    total = docs.agg(F.sum(size)).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    key = F.col("id").cast("double")
    if n == 1:
        return F.lit(0), 1
    weighted = docs.select(key.alias("key"), F.explode(F.sequence(
        F.lit(0), (size / unit).cast("int"))).alias("part"))
    bounds = weighted.approxQuantile("key", [i / n for i in range(1, n)], 1 / (8 * n))
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds))])
    above = F.size(F.filter(edges, lambda b: b < key))
    return F.when(key.isNull(), 0).otherwise(above), n


def _hashed(texts: pa.Array, window: int):
    """Each chunk with its window hashes and the texts they start in."""
    for chunk in words.chunks(texts, words.SPACED):
        hashes = words.window_hashes(words.word_hashes(chunk), window)
        owner = chunk.text_of_word()
        whole = owner[:len(hashes)] == owner[len(owner) - len(hashes):]
        yield chunk, hashes, whole


def _send(window: int, n_ranges: int):
    def send(key: tuple, docs: pa.Table) -> pa.Table:
        found = [hashes[whole] for _, hashes, whole in
                 _hashed(docs["text"].combine_chunks(), window)]
        own = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        edges = [(i << 64) // n_ranges for i in range(1, n_ranges)]
        parts = np.split(own, np.searchsorted(own, np.array(edges, np.uint64)))
        rows = [(key[0].as_py(), i, p.tobytes()) for i, p in enumerate(parts) if len(p)]
        block, owner, packed = zip(*rows) if rows else ((), (), ())
        return pa.table({"block": pa.array(block, pa.int32()), "owner": pa.array(owner, pa.int32()),
                         "hashes": pa.array(packed, pa.binary())})
    return send


def _answer(sent: pa.Table) -> pa.Table:
    """For each block, its hashes that a block with smaller ids sent too."""
    sent = sent.sort_by("block")
    lists = [np.frombuffer(x.as_buffer(), np.uint64) for x in sent["hashes"]]
    every = np.concatenate(lists)
    order = np.argsort(every, kind="stable")
    ranked = every[order]
    later = np.zeros(len(every), bool)
    later[order[1:]] = ranked[1:] == ranked[:-1]
    cuts = np.cumsum([len(x) for x in lists])[:-1]
    again = [x[m].tobytes() for x, m in zip(lists, np.split(later, cuts))]
    answer = pa.table({"block": sent["block"], "hashes": pa.array(again, pa.binary())})
    return answer.filter(pa.array([len(x) > 0 for x in again], pa.bool_()))


def _repeats_inside(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows start in a text with a larger id than another of their kind.

    ``ids`` ascends, so the first of equal hashes has the smallest id.
    """
    order = np.argsort(hashes, kind="stable")
    ranked, ranked_ids = hashes[order], ids[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    smallest = ranked_ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.zeros(len(hashes), bool)
    out[order] = ranked_ids > smallest
    return out


def _remove(window: int):
    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = docs.sort_by([("id", "ascending")])
        nulls = docs["id"].null_count  # sorted last, but smallest
        if nulls:
            docs = pa.concat_tables([docs.slice(len(docs) - nulls), docs.slice(0, len(docs) - nulls)])
        new_id = np.concatenate([[False], np.array(
            [a != b for a, b in zip(docs["id"].to_pylist(), docs["id"].to_pylist()[1:])], bool)])
        rank = np.cumsum(new_id[:len(docs)])
        parts = list(_hashed(docs["text"].combine_chunks(), window))
        before = np.sort(np.concatenate(
            [np.frombuffer(x.as_buffer(), np.uint64) for x in answers["hashes"]]
            or [np.zeros(0, np.uint64)]))
        hashes = np.concatenate([h[w] for _, h, w in parts] or [np.zeros(0, np.uint64)])
        ids = np.concatenate([rank[c.first + c.text_of_word()[:len(h)][w]] for c, h, w in parts]
                             or [np.zeros(0, int)])
        bad = _repeats_inside(hashes, ids) if len(hashes) else np.zeros(0, bool)
        if len(before):
            at = np.minimum(np.searchsorted(before, hashes), len(before) - 1)
            bad |= before[at] == hashes
        n_words, n_removed, spans, texts, done = [], [], [], [], 0
        for chunk, h, whole in parts:
            steps = np.zeros(len(chunk.starts) + 1, np.int32)
            hit = np.flatnonzero(whole)[bad[done:done + whole.sum()]]
            done += int(whole.sum())
            steps[hit] += 1
            steps[hit + window] -= 1
            gone = np.cumsum(steps)[:-1] > 0
            raw = chunk.data.tobytes()
            for i in range(len(chunk)):
                a, b = chunk.word_start[i], chunk.word_start[i + 1]
                kept = raw[chunk.text_start[i]:chunk.text_start[i + 1]].split()
                mask = gone[a:b]
                n_words.append(b - a)
                n_removed.append(int(mask.sum()))
                spans.append([])
                if n_removed[-1]:
                    kept = compress(kept, ~mask)
                    spans[-1] = [{"start": x, "stop": y} for x, y in zip(*words.intervals(mask))]
                texts.append(b" ".join(kept))
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.table({"id": docs["id"], "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()),
                         "removed": pa.array(spans, span),
                         "text": pa.array(texts, pa.binary()).cast(pa.string())})
    return remove


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every word covered by a window that a smaller id also has.

    Words are separated by ASCII white space. Returns one row per document
    under the names ``id_col``, ``n_words``, ``n_removed``, ``removed`` (maximal
    intervals of word positions) and ``text_col`` (the kept words joined by one
    space). All windows are judged on the input.

    Ids are numbers. A null id counts as smaller than any other; rows that
    share an id never remove each other's words, so a repeated row keeps its
    text. A null or empty text has no words. Other columns are not read.
    ``block_bytes`` of text are held by one task at a time; raise it for large
    corpora, as blocks and hash ranges exchange one message per pair.
    """
    ship_library(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    block, n = _blocks_by_id(docs, block_bytes)
    blocked = docs.withColumn("block", block.cast("int")).groupBy("block")
    answers = (blocked.applyInArrow(_send(window, n), "block int, owner int, hashes binary")
               .groupBy("owner").applyInArrow(_answer, "block int, hashes binary"))
    kind = docs.schema["id"].dataType.simpleString()
    out = blocked.cogroup(answers.groupBy("block")).applyInArrow(
        _remove(window), RESULT.format(id=kind))
    return out.withColumnsRenamed({"id": id_col, "text": text_col})
