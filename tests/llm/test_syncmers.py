"""Anchors and fingerprints against plain Python, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from pelage.llm.syncmers import anchors, fingerprints, likeness, shared_passages


def closed(words, value, length, inner):
    """Positions of the runs whose smallest inner run stands at an edge."""
    out = []
    for at in range(len(words) - length + 1):
        own = [value[tuple(words[i:i + inner])] for i in range(at, at + length - inner + 1)]
        if min(own) in (own[0], own[-1]):
            out.append(at)
    return out


@pytest.mark.parametrize("length,inner", [(3, 1), (6, 2)])
def test_anchors_are_closed_syncmers(spark, length, inner):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("a b é c d e 猫 f".split(), k=rng.randint(length, 50))) for _ in range(40)]
    runs = sorted({tuple(t.split()[i:i + inner]) for t in texts for i in range(len(t.split()) - inner + 1)})
    table = spark.createDataFrame(runs, [f"w{i}" for i in range(inner)])
    hashes = [F.xxhash64(f"w{i}") for i in range(inner)]
    found = table.select(*table.columns, (F.xxhash64(*hashes) if inner > 1 else hashes[0]).alias("h")).collect()
    value = {tuple(r)[:-1]: r.h for r in found}
    for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
            "text", anchors(F.col("text"), length, inner).alias("found")).collect():
        assert [a.position for a in r.found] == closed(r.text.split(), value, length, inner)


def test_fingerprints_of_odd_texts(spark):
    long = " ".join(f"w{i * i % 9973}" for i in range(300_000))
    texts = [None, "", " \n\t", "one", "one ", "one two", "one two three", "one two three", long, long + " end"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    found = {r.doc_id: r.fingerprint for r in docs.collect()}
    assert found[0] == found[1] == found[2] == [] and found[3] == found[4] != found[5]
    assert found[6] == found[7] and len(found[8]) == 128 and found[8] == sorted(set(found[8]))
    other = docs.select(F.col("doc_id").alias("b"), F.col("fingerprint").alias("f"))
    pairs = docs.crossJoin(other).select("doc_id", "b", likeness(F.col("fingerprint"), F.col("f")).alias("x"))
    like = {(r.doc_id, r.b): r.x for r in pairs.collect()}
    assert like[0, 1] == like[6, 7] == like[8, 8] == 1 and like[0, 3] == like[3, 5] == 0 and like[8, 9] > 0.9
    assert all(0 <= x <= 1 and x == like[b, a] for (a, b), x in like.items())
    assert fingerprints(spark.createDataFrame([], "text string")).collect() == []


def test_a_copied_passage_is_found_at_its_place(spark):
    rng = random.Random(9)
    own, other, passage = ([f"{kind}{rng.random()}" for _ in range(200)] for kind in "abc")
    schema = "doc_id long, text string"
    left = spark.createDataFrame([(1, " ".join(own[:50] + passage + own[50:])), (None, "x y z"), (3, None)], schema)
    right = spark.createDataFrame([(2, " ".join(other[:90] + passage + other[90:])), (4, "x y z")], schema)
    (found,) = shared_passages(left, right).collect()
    assert (found.left_id, found.right_id, found.shift) == (1, 2, 40)
    assert 50 <= found.start <= 53 and 247 <= found.stop <= 250 and found.matches > 100
