"""Phrases whose words occur together far more often than by chance.

A first pass over the texts finds which phrases may be frequent. In the second, every
word counts for the longest such phrase that starts there, since that holds the shorter
ones. Every task counts them in a trie of word ids whose leaves are hash tables: a table
that grows too large bursts into one for each next word, and when the trie is full, its
largest subtrees leave as sorted runs. Runs are dealt out by the phrases' first two words
and merged there, so that every phrase is written once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.llm import words
from pelage.operators.joins import join_lookup
from pelage.session import checkpointed, ship_library

UNKNOWN = "und"
MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000

#: Bytes that end a piece of text; phrases never cross them.
ENDS = np.zeros(256, dtype=bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~ENDS
_WORD[[0x20, 0x09]] = False

#: Phrases are dealt into so many parts, which are merged one at a time.
PART_BITS = 12
#: A phrase may be frequent if its bit is set in a table of this size: 8 MB.
FILTER_BITS = 26
KEYS_AT_ONCE = 1 << 20
PHRASES_AT_ONCE = 1 << 19

_Container = dict[tuple[int, ...], int]


class _Node:
    """A word with a subtree for every word that follows it."""
    __slots__ = ("count", "next")

    def __init__(self) -> None:
        self.count = 0
        self.next: dict[int, _Node | _Container] = {}


class PhraseTrie:
    """Counts of sequences of word ids, in hash tables below a shallow trie."""

    def __init__(self, burst: int = 4096, full: int = 1 << 17) -> None:
        self.root, self.burst, self.full, self.size = _Node(), burst, full, 0

    def add(self, ids: tuple[int, ...], count: int) -> None:
        node = self.root
        for depth, word in enumerate(ids, 1):
            below = node.next.get(word)
            if below is None:
                below = node.next[word] = {}
            if isinstance(below, dict):
                rest = ids[depth:]
                if rest not in below:
                    self.size += 1
                below[rest] = below.get(rest, 0) + count
                if len(below) > self.burst:
                    node.next[word] = self._burst(below)
                return
            node = below
        self.size += not node.count
        node.count += count

    @staticmethod
    def _burst(table: _Container) -> _Node:
        node = _Node()
        node.count = table.pop((), 0)
        for ids, count in table.items():
            node.next.setdefault(ids[0], {})[ids[1:]] = count
        return node

    def _run(self, node: _Node | _Container, path: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int]]:
        if isinstance(node, dict):
            yield from ((path + ids, node[ids]) for ids in sorted(node))
            return
        if node.count:
            yield path, node.count
        for word in sorted(node.next):
            yield from self._run(node.next[word], path + (word,))

    def spill(self, keep: int = 0) -> Iterator[list[tuple[tuple[int, ...], int]]]:
        """Take out whole subtrees, largest first, until at most ``keep`` counts are left."""
        runs = [] if self.size <= keep else sorted(
            (sum(1 for _ in self._run(node, ())), word) for word, node in self.root.next.items())
        while self.size > keep:
            size, word = runs.pop()
            self.size -= size
            yield list(self._run(self.root.next.pop(word), (word,)))


def _lang_hashes(lang: pa.Array) -> np.ndarray:
    coded = lang.dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()] or [0], np.uint64)
    return known[coded.indices.to_numpy(zero_copy_only=False)]


def _pieces(lang: pa.Array, texts: pa.Array) -> Iterator[tuple[words.Chunk, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks with the row, hash and piece of every word. The hash depends on the language."""
    seeds = _lang_hashes(lang)
    for chunk in words.chunks(texts, _WORD, lower=True):
        row = chunk.text_of_word() + chunk.first
        hashes = words.word_hashes(chunk) ^ seeds[row]
        yield chunk, row, hashes, np.cumsum(ENDS[chunk.data], dtype=np.int64)[chunk.starts]


def _keys(hashes: np.ndarray, n: int) -> np.ndarray:
    """A key for the phrase of ``n`` words that starts at each word."""
    return hashes if n == 1 else words.window_hashes(hashes, n)


def _count_keys(max_words: int, min_count: int):
    """Counts of the keys of all phrases, one row for every part of the keys' range.

    A part is known by the first bits of its keys; of the others, 32 are kept.
    Counts above ``min_count`` are as good as that, so they fit into small numbers.
    """
    enough = np.asarray(max(min_count, 1), np.min_scalar_type(max(min_count, 1)))
    bounds = np.arange(1 << PART_BITS, dtype=np.uint64) << np.uint64(64 - PART_BITS)

    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        keys, count = np.unique(np.concatenate(waiting), return_counts=True)
        at = np.append(np.searchsorted(keys, bounds), len(keys))
        rest = (keys >> np.uint64(32 - PART_BITS)).astype(np.uint32)
        count = np.minimum(count, enough).astype(enough.dtype)
        parts = np.flatnonzero(np.diff(at))
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32())] + [pa.array([column[at[i]:at[i + 1]].tobytes() for i in parts], pa.binary())
                                             for column in (rest, count)], names=["part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, _, hashes, piece in _pieces(batch.column(0), batch.column(1)):
                for n in range(1, max_words + 1):
                    keys = _keys(hashes, n)
                    waiting.append(keys[piece[n - 1:] == piece[:len(keys)]])
                    size += len(waiting[-1])
                    if size >= KEYS_AT_ONCE:
                        yield counted(waiting)
                        waiting, size = [], 0
        if size:
            yield counted(waiting)
    return run


def _mark_frequent(min_count: int):
    """The bits of one part of the table."""
    def run(part: pa.Table) -> pa.Table:
        keys, count = (np.frombuffer(b"".join(part[name].to_pylist()), kind).astype(np.uint64) for name, kind in (
            ("keys", np.uint32), ("counts", np.min_scalar_type(max(min_count, 1)))))
        both = np.sort(keys << np.uint64(32) | count)
        keys = both >> np.uint64(32)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        often = np.add.reduceat(both & np.uint64(0xFFFFFFFF), first) >= min_count
        bits = np.zeros(1 << (FILTER_BITS - PART_BITS), bool)
        bits[keys[first[often]] >> np.uint64(32 + PART_BITS - FILTER_BITS)] = True
        return pa.table({"part": part["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})
    return run


def _frequent(texts: DataFrame, min_count: int, max_words: int) -> np.ndarray:
    """A bit for every phrase that occurs ``min_count`` times, as bytes.

    Keys that share a bit only let more through. The table has a fixed size.
    """
    found = texts.mapInArrow(_count_keys(max_words, min_count), "part int, keys binary, counts binary").groupBy(
        "part").applyInArrow(_mark_frequent(min_count), "part int, bits binary").toArrow()
    table = np.zeros((1 << PART_BITS, 1 << (FILTER_BITS - PART_BITS - 3)), np.uint8)
    for part, bits in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        table[part] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def _marked(often: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return (often[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _longest(hashes: np.ndarray, piece: np.ndarray, often: np.ndarray, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Length and key of the longest phrase at each word that may be frequent; length 0 if there is none."""
    length, longest = np.zeros(len(hashes), np.int64), hashes.copy()
    for n in range(1, max_words + 1):
        keys = _keys(hashes, n)
        # A phrase is no more frequent than what it begins and ends with.
        whole = piece == piece if n == 1 else whole[:-1] & whole[1:] & (piece[n - 1:] == piece[:len(keys)])
        at = np.flatnonzero(whole)
        at = at[_marked(often, keys[at])]
        whole = np.zeros(len(keys), bool)
        whole[at] = True
        length[at], longest[at] = n, keys[at]
    return length, longest


_COUNT = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _count_phrases(shared, max_words: int):
    """Runs of phrase counts, one row for every part; an empty phrase counts all words of its language.

    A phrase of two or more words counts only where no longer one starts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, trie, name = shared.value, PhraseTrie(), {}
        waiting, size = [], 0

        def written(runs: Iterator[list]) -> pa.RecordBatch:
            parts = {}
            for ids, count in chain.from_iterable(runs):
                langs, phrases, counts = parts.setdefault(sum(ids[:2]) % (1 << PART_BITS), ([], [], []))
                langs.append(name[ids[0]][0])
                phrases.append(" ".join([name[i][1] for i in ids]))
                counts.append(count)
            columns = [pa.array(column, pa.list_(kind)) for column, kind in zip(zip(*parts.values()), _COUNT.types)]
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *columns], names=["part", *_COUNT.names])

        def merged() -> tuple[np.ndarray, ...]:
            keys, count, length, ids = map(np.concatenate, zip(*waiting))
            keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
            return keys, np.bincount(which, count).astype(np.int64), length[first], ids[first]

        def add(count: np.ndarray, length: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(count), trie.full // 2):
                some = slice(at, at + trie.full // 2)
                for phrase, n, times in zip(ids[some].tolist(), length[some].tolist(), count[some].tolist()):
                    trie.add(tuple(phrase[:n]), times)
                if trie.size > trie.full:
                    yield written(trie.spill(trie.full // 2))

        for batch in batches:
            lang = batch.column(0)
            seeds, langs = _lang_hashes(lang), lang.to_pylist()
            for chunk, row, hashes, piece in _pieces(lang, batch.column(1)):
                per_row = np.bincount(row, minlength=len(langs))
                for i in np.flatnonzero(per_row):
                    name[int(seeds[i])] = langs[i], ""
                    trie.add((int(seeds[i]),), int(per_row[i]))
                length, longest = _longest(hashes, piece, often, max_words)
                one, more = np.flatnonzero(length), np.flatnonzero(length > 1)
                keys, first, count = np.unique(np.concatenate([hashes[one], longest[more]]), return_index=True,
                                               return_counts=True)
                at, single = np.concatenate([one, more])[first], first < len(one)
                for word, i in zip(keys[single].tolist(), at[single].tolist()):
                    if word not in name:
                        name[word] = langs[row[i]], chunk.data[chunk.starts[i]:chunk.ends[i]].tobytes().decode()
                ids = np.stack([hashes[np.minimum(at + i, len(hashes) - 1)] for i in range(max_words)], axis=1)
                waiting.append((keys, count, np.where(single, 1, length[at]), ids))
                size += len(keys)
                if size >= PHRASES_AT_ONCE:
                    waiting = [merged()]
                    size = len(waiting[0][0])
                    if size > PHRASES_AT_ONCE // 2:
                        yield from add(*waiting.pop()[1:])
                        size = 0
        if waiting:
            yield from add(*merged()[1:])
        if trie.size:
            yield written(trie.spill())
    return run


def _merge_runs(min_count: int):
    """Frequent phrases of one part, each with what longer ones that begin with it add to its count."""
    def run(part: pa.Table) -> pa.Table:
        total = Counter()
        for lang, phrase, n in zip(*(part[name].combine_chunks().flatten().to_pylist() for name in _COUNT.names)):
            total[lang, phrase] += n
            end = phrase.rfind(" ")
            while phrase.find(" ", 0, end) >= 0:
                phrase = phrase[:end]
                total[lang, phrase] += n
                end = phrase.rfind(" ")
        return pa.Table.from_pylist([{"lang": lang, "phrase": phrase, "n": n} for (lang, phrase), n in total.items()
                                     if n >= min_count or not phrase], _COUNT)
    return run


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                  max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, phrase, n`` of every phrase of up to ``max_words`` words that
    occurs ``min_count`` times, and an empty phrase with each language's words.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    often = spark.sparkContext.broadcast(_frequent(texts, min_count, max_words))
    runs = texts.mapInArrow(_count_phrases(often, max_words),
                            "part int, lang array<string>, phrase array<string>, n array<long>")
    return runs.groupBy("part").applyInArrow(_merge_runs(min_count), "lang string, phrase string, n long")


def _part(phrase: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(phrase, start, size), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP, covered: int = 100) -> DataFrame:
    """The ``top`` phrases of every language by how much more often than by
    chance their words stand together.

    Words are lower-cased (A-Z) and separated by blanks and tabs; phrases have two
    to ``max_words`` words, occur ``min_count`` times, and cross no punctuation
    mark or line end. Cut in two, a phrase with count a whose parts have counts l
    and r, among n words of its language, scores floor(1000·a·n / (l·r)); its
    lowest-scoring cut counts, of equal ones the first. A phrase inside a longer
    one with at least ``covered`` percent of its count is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ties go to the larger count,
    then the smaller phrase. Null languages are ``und``, null texts are empty,
    repeated rows count each time, and an empty table gives no rows. Other columns
    are not read.
    """
    counts = checkpointed(phrase_counts(docs, text_col, lang_col, min_count, max_words))
    words_of = F.split("phrase", " ", -1)
    candidates = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", words_of.alias("words"),
                                                                     F.col("n").alias("a"))
    size = F.size("words")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        _part(F.col("words"), F.col("k") + 1, size).alias("right"))

    def count_of(part: str, name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    known = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    known = join_lookup(known, totals, ["lang"], "inner")
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(total as decimal(19))) div "
                   "(cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = known.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = candidates.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias(
        "length")).select("lang", "a", "words", "length", F.explode(
            F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    longer = inside.groupBy("lang", _part(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(
        F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
