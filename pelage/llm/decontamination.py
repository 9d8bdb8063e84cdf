"""Overlap of training texts with benchmark items.

The words of all items form a generalised suffix automaton. Training texts are
streamed through it, tracking at every word the length of the longest run of
words, ending there, that some item contains. Runs of at least a window's
length are benchmark text. Only stretches whose neighbouring word pairs all
occur in items are walked, which a hash lookup on whole batches finds; all
others cannot hold a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.llm import words
from pelage.session import ship_library

WINDOW = 13
MIN_COVERAGE = 0.05

#: Words of benchmark text that one automaton holds on an executor.
MAX_WORDS = 2_000_000

OVERLAP = ("struct<n_words: long, n_hit: long, items: array<string>, "
           "spans: array<struct<start: long, stop: long>>>")


class SuffixAutomaton:
    """All runs of tokens that occur in any of the added sequences."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, p: int, token: int) -> int:
        """The state for p's longest run followed by ``token``, which must exist."""
        q = self.next[p][token]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(token) == q:
            self.next[p][token] = clone
            p = self.link[p]
        return clone

    def add(self, tokens: list[int]) -> None:
        last = 0
        for token in tokens:
            if token in self.next[last]:
                last = self._split(last, token)
                continue
            new, p = self._state(self.length[last] + 1, {}, 0), last
            while p >= 0 and token not in self.next[p]:
                self.next[p][token] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, token)
            last = new

    def matches(self, tokens: list[int]) -> Iterator[int]:
        """The longest matching length that ends at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
            yield length


@dataclass
class ItemIndex:
    """Benchmark items as an automaton, with the items of every window."""

    window: int
    vocabulary: np.ndarray                  # sorted hashes of the items' words
    pairs: np.ndarray                       # sorted keys of neighbouring words
    automaton: SuffixAutomaton = field(default_factory=SuffixAutomaton)
    owners: dict[tuple[int, ...], set[str]] = field(default_factory=dict)
    lengths: list[int] = field(default_factory=list)

    @classmethod
    def build(cls, ids: list, texts: list[str | None], window: int) -> ItemIndex:
        hashes, bounds = [], [0]
        for chunk in words.chunks(pa.array(texts, pa.string()), words.ALPHANUMERIC, lower=True):
            hashes.append(words.word_hashes(chunk))
            bounds += (bounds[-1] + chunk.word_start[1:]).tolist()
        every = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        vocabulary, tokens = np.unique(every, return_inverse=True)
        index = cls(window, vocabulary, np.zeros(0, np.int64))
        pairs = []
        for item, a, b in zip(ids, bounds, bounds[1:]):
            own = tokens[a:b]
            width = min(window, b - a)
            if not width:
                continue
            pairs.append(own[:-1] * len(vocabulary) + own[1:])
            own = own.tolist()
            index.automaton.add(own)
            for i in range(len(own) - width + 1):
                owner = index.owners.setdefault(tuple(own[i:i + width]), set())
                if item is not None:
                    owner.add(str(item))
        index.pairs = np.unique(np.concatenate(pairs or [index.pairs]))
        index.lengths = sorted({len(w) for w in index.owners})
        return index

    def _stretches(self, hashes: np.ndarray, edge: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Runs of words long enough for a window whose pairs all occur in items."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        joined = known[1:] & known[:-1]
        joined[edge[(edge > 0) & (edge < len(known))] - 1] = False
        both = np.flatnonzero(joined)
        if len(self.pairs):
            key = at[both] * len(self.vocabulary) + at[both + 1]
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined[both[self.pairs[place] != key]] = False
        else:
            joined[:] = False
        starts, stops = words.intervals(joined)
        if self.lengths[0] == 1:  # single words need no pair
            alone = known.copy()
            alone[1:] &= ~joined
            alone[:-1] &= ~joined
            single = np.flatnonzero(alone)
            starts, stops = np.concatenate([starts, single]), np.concatenate([stops, single])
        enough = stops - starts + 1 >= self.lengths[0]
        for a, b in zip(starts[enough].tolist(), stops[enough].tolist()):
            yield a, at[a:b + 1].tolist()

    def hits(self, hashes: np.ndarray, edge: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every window that occurs in the words.

        ``edge`` has the positions where a new text begins.
        """
        if not self.lengths or not len(hashes):
            return
        for start, tokens in self._stretches(hashes, edge):
            for i, length in enumerate(self.automaton.matches(tokens), 1):
                for width in self.lengths:
                    if width > length:
                        break
                    owners = self.owners.get(tuple(tokens[i - width:i]))
                    if owners is not None:
                        yield start + i - width, start + i, owners


def _scan(parts: list, texts: pa.Array) -> pa.Array:
    rows = []
    for chunk in words.chunks(texts, words.ALPHANUMERIC, lower=True):
        covered = np.zeros(len(chunk.starts), bool)
        items: dict[int, set[str]] = {}
        hashes = words.word_hashes(chunk)
        for part in parts:
            for a, b, owners in part.value.hits(hashes, chunk.word_start):
                covered[a:b] = True
                text = int(np.searchsorted(chunk.word_start, a, "right")) - 1
                items.setdefault(text, set()).update(owners)
        for i, (a, b) in enumerate(zip(chunk.word_start, chunk.word_start[1:])):
            hit = covered[a:b]
            spans = [{"start": x, "stop": y} for x, y in zip(*words.intervals(hit))] if i in items else []
            rows.append({"n_words": b - a, "n_hit": int(hit.sum()),
                         "items": sorted(items.get(i, ())), "spans": spans})
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                     ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))


def item_indexes(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window: int = WINDOW, max_words: int = MAX_WORDS) -> list:
    """Broadcast automata over all items, each of about ``max_words`` words.

    Items arrive one partition at a time, so neither the driver nor a broadcast
    holds more than ``max_words`` words and one item.
    """
    sc = benchmark.sparkSession.sparkContext
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts, ids, texts, size = [], [], [], 0
    for row in rows.toLocalIterator():
        ids.append(row.id)
        texts.append(row.text)
        size += len((row.text or "").split())
        if size >= max_words:
            parts.append(sc.broadcast(ItemIndex.build(ids, texts, window)))
            ids, texts, size = [], [], 0
    if ids:
        parts.append(sc.broadcast(ItemIndex.build(ids, texts, window)))
    return parts


def overlap(text: Column, indexes: list) -> Column:
    """How a text column overlaps the indexed items, as a struct.

    ``n_words`` words, ``n_hit`` of them inside benchmark windows, the ``items``
    with such windows (ids as sorted strings), and ``spans`` of hit words. Null
    and empty texts have no words.
    """
    return F.arrow_udf(lambda texts: _scan(indexes, texts), OVERLAP)(text)


def contaminated(found: Column, min_coverage: float = MIN_COVERAGE) -> Column:
    """Whether benchmark text covers at least ``min_coverage`` of the words."""
    return (found["n_hit"] > 0) & (found["n_hit"] >= F.lit(min_coverage) * found["n_words"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", window: int = WINDOW,
                      min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    A window is ``window`` consecutive words of an item, or the whole item if it
    is shorter. Words are lower-cased runs of ASCII letters and digits and
    non-ASCII characters. Columns: the id, ``n_words``, ``n_hit``, ``items``,
    ``spans`` and ``contaminated``. An item without an id still counts as a hit;
    items that share an id are listed once. Other columns are not read.
    """
    ship_library(docs.sparkSession)
    indexes = item_indexes(benchmark, window=window)
    found = docs.select(F.col(id_col).alias("id"), overlap(F.col(text_col), indexes).alias("o"))
    return found.select(F.col("id").alias(id_col), "o.*",
                        contaminated(F.col("o"), min_coverage).alias("contaminated"))


_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _without_spans(text: str, spans: list[dict]) -> str:
    at = [m.span() for m in re.finditer(_WORD, text)]
    kept, done = [], 0
    for s in spans:
        kept.append(text[done:at[s["start"]][0]])
        done = at[s["stop"] - 1][1]
    return "".join([*kept, text[done:]])


def _shortened(indexes: list, texts: pa.Array, max_span: int | None) -> pa.Array:
    """The hits of every text, and the text itself where spans had to be cut out."""
    out = []
    for text, found in zip(texts, _scan(indexes, texts)):
        n_hit = found["n_hit"].as_py()
        spans = [s for s in found["spans"].as_py() if s["stop"] - s["start"] > max_span] if (
            n_hit and max_span is not None) else []
        out.append({"n_words": found["n_words"].as_py(), "n_hit": n_hit,
                    "text": _without_spans(text.as_py(), spans) if spans else None})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("text", pa.string())]))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  window: int = WINDOW, min_coverage: float = MIN_COVERAGE,
                  max_span: int | None = None) -> DataFrame:
    """``docs``, all columns, without contaminated text.

    Documents that benchmark text covers to ``min_coverage`` or more are dropped.
    In the others, spans of more than ``max_span`` hit words are cut out of the
    text; without that limit their text stays as it is. Texts without words stay.
    """
    ship_library(docs.sparkSession)
    indexes = item_indexes(benchmark, window=window)
    # Hits and shortened texts come from one function, so a task needs one worker.
    found = docs.withColumn("__found", F.arrow_udf(
        lambda texts: _shortened(indexes, texts, max_span), "n_words long, n_hit long, text string")(F.col(text_col)))
    kept = found.where(~contaminated(F.col("__found"), min_coverage))
    return kept.withColumn(text_col, F.coalesce("__found.text", text_col)).drop("__found")
