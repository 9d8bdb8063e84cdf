"""Change-log tables: idempotent change sets and compaction."""

import os


def test_upserting_the_same_rows_twice_changes_nothing(spark, sf001, scratch):
    from pelage.plans.features import upsert_store
    from pelage.plans.runs import upsert_history_table
    from pelage.sources.tables import read_table
    epochs = read_table(spark, sf001, "run_epochs")
    once = sorted(tuple(r) for r in upsert_history_table(spark, f"{scratch}/h", epochs).collect())
    twice = sorted(tuple(r) for r in upsert_history_table(spark, f"{scratch}/h", epochs).collect())
    assert once == twice
    feats = read_table(spark, sf001, "image_features")
    first_half, second_half = feats.randomSplit([0.5, 0.5], seed=1)
    upsert_store(spark, f"{scratch}/f", second_half)
    split = upsert_store(spark, f"{scratch}/f", first_half)
    whole = upsert_store(spark, f"{scratch}/g", feats)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert split.count() == split.select("file_id", "backbone").distinct().count()
