"""Hard negatives against brute force, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pelage.llm.negatives import hard_negatives, packed_scores

SCHEMA = "vec_id long, label int, embedding array<double>, id string, rank int"


@pytest.mark.parametrize("size", [0, 1, 100, 2**20])
def test_packed_scores_are_inner_products(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size + 1, (n, 24)) for n in (7, 33))
    assert (packed_scores(a, b) == a @ b.T).all()
    assert packed_scores(a, b[:0]).shape == (7, 0)


def expected(rows, is_anchor, positives, negatives):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}

    def ranked(anchor, same):
        own, v = whole[anchor]
        found = [(-sum(a * b for a, b in zip(v, w)), i) for i, (label, w) in whole.items()
                 if i != anchor and (label == own) == same]
        return [(i, -s) for s, i in sorted(found)]

    out = set()
    for anchor in filter(is_anchor, whole):
        for p, ps in ranked(anchor, True)[:positives]:
            hard = [(i, s) for i, s in ranked(anchor, False) if 50 * ps <= 100 * s <= 95 * ps]
            out |= {(anchor, p, k, i, ps, s) for k, (i, s) in enumerate(hard[:negatives], 1)}
    return out


def test_hard_negatives_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in rng.sample(range(-100, 1000), 240):
        v = [rng.choice([-0.4, 0.1, 0.3, 0.5]) + rng.random() / 50 for _ in range(6)]
        rows.append((i, rng.choice([0, 0, 0, 1, 2]), rng.choice([v, v, rows[-1][2] if rows else v]), "clash", 1))
    odd = [(2000, None, [1.0], "", 1), (2005, 1, None, "", 1), (2010, 1, [0.1, None], "", 1),
           (2015, 0, [float("nan")], "", 1), (2020, 0, [float("inf")], "", 1), (None, 0, [1.0] * 6, "", 1),
           (2025, 0, [], "", 1), (2030, 0, [0.5], "", 1)]
    table = spark.createDataFrame(rows + odd + rows[:30], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, block_rows=50, block_anchors=20).collect()
    wanted = expected(rows + odd, lambda i: i % 5 == 0, 5, 3)
    assert len(wanted) > 100 and {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
