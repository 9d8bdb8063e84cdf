"""Duplicate removal against brute force, on small made-up corpora."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from pelage.llm import exact, lines, simhash, substrings
from pelage.llm.components import connected_components

SCHEMA = "doc_id long, text string, block string, id string, fingerprint string"


def corpus(seed: int = 5, n: int = 60, size: int = 40) -> list[tuple]:
    """Made-up texts with copies, shared passages, nulls, blanks and ties."""
    rng = random.Random(seed)
    word = [f"w{i}" for i in range(30)] + ["É", "x y", "THE"]
    passage = " ".join(rng.choices(word, k=12))
    texts = [None, "", " \n\t", "w1", "w1", passage, passage.upper()]
    while len(texts) < n:
        own = " ".join(rng.choices(word, k=rng.randint(1, size))).replace(" w2 ", "\n")
        texts.append(rng.choice([own, own, texts[-1], f"{own}  {passage} {own}", f"{passage}\n{passage}"]))
    ids = rng.sample(range(-50, 1000), n)
    return [(i, t, "clash", "clash", None) for i, t in zip(ids, texts)]


def test_passages_match_brute_force(spark):
    rows, width = corpus(), 8
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    first = {}
    for i in sorted(split):
        for j in range(len(split[i]) - width + 1):
            first.setdefault(tuple(split[i][j:j + width]), i)
    found = substrings.remove_repeated_passages(
        spark.createDataFrame(rows, SCHEMA), window=width, block_bytes=400).collect()
    assert len(found) == len(rows) and sum(r.n_removed for r in found) > 50
    for r in found:
        own = split[r.doc_id]
        gone = {k for j in range(len(own) - width + 1) if first[tuple(own[j:j + width])] < r.doc_id
                for k in range(j, j + width)}
        assert r.text == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert {k for s in r.removed for k in range(s.start, s.stop)} == gone
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert all(a.stop < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_passages_with_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(10))
    rows = [(None, text), (3, text), (3, text), (4, "short")]
    found = substrings.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), window=5).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (3, 10), (3, 10), (4, 0)]


def test_lines_match_brute_force(spark):
    rng, run, texts = random.Random(2), 3, []
    shared = [f"shared {i}" for i in range(9)]
    for _ in range(40):
        own = [rng.choice(["a", "b", f"own {rng.random()}"]) for _ in range(rng.randint(0, 9))]
        at, a = rng.randint(0, len(own)), rng.randint(0, 6)
        texts.append("\n".join(own[:at] + shared[a:a + rng.randint(1, 6)] + own[at:]))
    texts += [None, "", texts[0], texts[1]]
    rows = [(i * 3 % 47, t, "clash", "clash", None) for i, t in enumerate(texts)]
    first = {}
    for i, t, *_ in sorted(r for r in rows if r[1] is not None):
        own = t.split("\n")
        for j in range(len(own) - run + 1):
            first.setdefault(tuple(own[j:j + run]), (i, j))
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), run=run, least_words=0)
    assert found.columns == ["doc_id", "text", "block", "id", "fingerprint", "lines_removed"]
    texts, removed = {i: t for i, t, *_ in rows}, 0
    for r in found.collect():
        if texts[r.doc_id] is None:
            assert r.text is None and r.lines_removed == 0
            continue
        own = texts[r.doc_id].split("\n")
        gone = {k for j in range(len(own) - run + 1)
                if first[tuple(own[j:j + run])] < (r.doc_id, j) for k in range(j, j + run)}
        assert r.text == "\n".join(x for k, x in enumerate(own) if k not in gone)
        assert r.lines_removed == len(gone)
        removed += len(gone)
    assert removed > 40


def test_long_lines_match_brute_force(spark):
    rng, run, run_words = random.Random(6), 3, 8
    shared = [" ".join(f"s{i}" for i in range(k, k + n)) for k, n in enumerate([1, 4, 5, 8, 9, 12, 3, 6])]
    texts = []
    for _ in range(60):
        a = rng.randrange(len(shared))
        own = [f"own {rng.random()}" for _ in range(rng.randint(0, 2))]
        texts.append("\n".join(own + shared[a:a + rng.randint(1, 3)] + own[:1]))
    split = {i * 7 % 61: t.split("\n") for i, t in enumerate(texts)}
    windows = [(i, j, tuple(own[j:j + n])) for i, own in sorted(split.items())
               for j in range(len(own)) for n in range(1, run + 1) if j + n <= len(own)
               and (n == run or sum(len(x.split()) for x in own[j:j + n]) > run_words)]
    first = {}
    for i, j, window in windows:
        first.setdefault(window, (i, j))
    gone = {(i, k) for i, j, window in windows if first[window] < (i, j) for k in range(j, j + len(window))}
    found = lines.remove_repeated_lines(spark.createDataFrame(
        [(i, "\n".join(own)) for i, own in split.items()], "doc_id long, text string"), run=run, run_words=run_words, least_words=0)
    assert {r.doc_id: r.text for r in found.collect()} == {
        i: "\n".join(x for k, x in enumerate(own) if (i, k) not in gone) for i, own in split.items()}
    assert any(len(own) < run and (i, 0) in gone for i, own in split.items())


def test_runs_with_blank_lines_match_brute_force(spark):
    rng, run, least = random.Random(8), 3, 5
    shared = ["one two", "}", "", "three", "four five six", " ", "}", "seven eight", "}", "}", "}"]
    split = {}
    for i in rng.sample(range(200), 80):
        a = rng.randrange(8)
        split[i] = [f"own {rng.random()}", "", *shared[a:a + rng.randint(2, 9)], *rng.choices(["", "}", "x"], k=3)]
    first, gone, windows = {}, set(), []
    for i, own in sorted(split.items()):
        filled = [k for k, line in enumerate(own) if line.strip()]
        for at in range(len(filled) - run + 1):
            places = filled[at:at + run]
            window = tuple(own[k] for k in places)
            if sum(len(line.split()) for line in window) >= least:
                windows.append((i, places[0], places[-1], window))
                first.setdefault(window, (i, places[0]))
    for i, a, z, window in windows:
        if first[window] < (i, a):
            gone |= {(i, k) for k in range(a, z + 1)}
    found = lines.remove_repeated_lines(spark.createDataFrame(
        [(i, "\n".join(own)) for i, own in split.items()], "doc_id long, text string"), run=run, least_words=least)
    assert len(gone) > 100 and {r.doc_id: r.text for r in found.collect()} == {
        i: "\n".join(x for k, x in enumerate(own) if (i, k) not in gone) for i, own in split.items()}


def test_braces_and_blank_lines_stay(spark):
    end = "\n      }\n    }\n  }\n}"
    texts = ["int a() {\n  if (x) {\n    for (;;) {\n      while (y) {" + end,
             "int b() {\n  if (z) {\n    do {\n      switch (w) {" + end, "Body\n\n\n\nBody one", "Other\n\n\n\nBody two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()} == dict(enumerate(texts))


def test_one_of_each_group_of_near_duplicates_stays(spark):
    rows = [(5, "a b c", 1), (3, "a b c", 2), (3, "a b c", 3), (9, "other words here", 4), (None, "a b c", 5),
            (None, None, 6), (7, "", 7), (8, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = simhash.drop_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in found.collect()) == [0, 0, 3, 7, 9]
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []


def test_later_copy_of_one_long_line_goes(spark):
    long, short = (" ".join(f"w{i}" for i in range(n)) for n in (51, 50))
    docs = spark.createDataFrame([(1, long), (2, f"Title\n{long}"), (3, short), (4, short)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert found == {1: long, 2: "Title", 3: short, 4: short}


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = corpus(9, 80, 8)
    prints = {}
    for i, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(own[j:j + 3]) for j in range(len(own) - 2)] or [" ".join(own)] * bool(own)
        h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    for r in found:
        same = [i for i, p in prints.items() if p == prints[r.doc_id]]
        assert r.component_id <= min(same)


def test_every_close_pair_is_connected(spark):
    rng = random.Random(4)
    prints = {0, 2**63 - 1, -2**63}
    while len(prints) < 150:
        near = rng.choice(sorted(prints)) % 2**64
        for _ in range(rng.randint(1, 3)):
            near ^= 1 << rng.randrange(64)
        prints.add(near - 2**64 if near >> 63 else near)
    table = spark.createDataFrame([(p,) for p in prints], "f long")
    roots = {r.node: r.root for r in connected_components(simhash.close_pairs(table)).collect()}
    parent = {p: p for p in prints}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if ((a ^ b) % 2**64).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    assert {p: roots.get(p, p) for p in prints} == {p: top(p) for p in prints}
    with pytest.raises(ValueError):
        simhash.close_pairs(table, 3)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d", 1), (2, "A b c d", 2), (9, "other text here", 3),
                                  (4, None, 4), (7, "", 5), (None, "lonely words of mine", 6)],
                                 "doc_id long, text string, component_id int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 4, 6]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 100), (None, 3), (200, 150)]
    found = {r.node: r.root for r in connected_components(
        spark.createDataFrame(chain, "x long, y long")).collect()}
    assert {found[i] for i in range(1, 61)} == {0} and found[200] == 150 and 100 not in found


@pytest.mark.parametrize("values", [[0], [2**64 - 1], [0, 1, 2, 3], [5, 2**40, 2**63, 2**64 - 1],
                                    sorted(random.Random(1).sample(range(2**50), 500))])
def test_rice_code_round_trip(values):
    values = np.array(values, np.uint64)
    bits, quotients, remainders = exact.rice_encode(values)
    assert (exact.rice_decode(len(values), bits, quotients, remainders) == values).all()
    assert len(quotients) + len(remainders) <= 8 * len(values) + 8


def test_exact_groups_match_brute_force(spark):
    rows = corpus(3, 90, 3)
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    found = exact.exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(7), owners=5).collect()
    expected = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                 hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows}
    assert len(found) == len(rows) and set(map(tuple, found)) == expected


@pytest.mark.parametrize("operator", [
    substrings.remove_repeated_passages, lines.remove_repeated_lines, simhash.near_duplicates,
    simhash.drop_near_duplicates, exact.exact_duplicates])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
