"""Operators on small hand-made rows with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pelage.functions.ids import parse_integer_id
from pelage.operators import export as E
from pelage.operators import manifest as M
from pelage.operators import metrics as X
from pelage.operators import runs as R
from pelage.sources.tables import TABLE_SCHEMAS

T0 = dt.datetime(2026, 1, 5)


def listing(spark, names, folder="train"):
    rows = [(i, f"/data/{folder}/{n}", folder, n, False, 10, T0, T0) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["image_files"])


def test_manifest_names_labels_and_ids(spark):
    names = ["cat.0.jpg", "CAT.1.jpeg", "dog.2.png", "catalog.png", "bird 3.jpg", "10.jpg",
             "cat.4.JPG", "notes.txt", " cat.1.jpg", "ÇAT.2.png", "noext", ".hidden.png"]
    got = {r.file_name: (r.id, r.label) for r in M.labelled_manifest(listing(spark, names)).collect()}
    assert got == {"cat.0.jpg": ("cat.0", 0), "CAT.1.jpeg": ("CAT.1", 0), "dog.2.png": ("dog.2", 1),
                   "catalog.png": ("catalog", 0), "bird 3.jpg": ("bird 3", 1), "10.jpg": ("10", 1),
                   " cat.1.jpg": (" cat.1", 1), "ÇAT.2.png": ("ÇAT.2", 1),
                   ".hidden.png": (".hidden", 1)}


def test_subfolders_and_directories_are_not_in_the_manifest(spark):
    rows = [(1, "/d/train/a.jpg", "train", "a.jpg", False, 1, T0, T0),
            (2, "/d/train/extra/b.jpg", "train/extra", "b.jpg", False, 1, T0, T0),
            (3, "/d/train/c.jpg", "train", "c.jpg", True, None, T0, T0)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["image_files"])
    assert [r.file_id for r in M.labelled_manifest(df).collect()] == [1]
    assert sorted(r.file_id for r in M.scan_folder(df, "train").collect()) == [1, 3]
    sizes = {r.dataset: r.n for r in M.dataset_size(df).collect()}
    assert sizes == {"labelled": 1, "unlabelled": 0}


def labels_frame(spark, labels):
    return spark.createDataFrame([(i, l) for i, l in enumerate(labels)], "file_id long, label int")


def scored(spark, rows):
    full = [("r", 0, "valid", b, k, y, z, T0) for k, b, y, z in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["scored_rows"])


def configs(spark, weights):
    row = ("r", T0, "bb", [64, 32, 8, 2], 3e-3, 1e-6, 100, 100, 64, 0.65, 1, "balanced", weights,
           7, 1e-4, None)
    return spark.createDataFrame([row], TABLE_SCHEMAS["run_configs"])


def test_losses_depend_on_batches(spark):
    df = scored(spark, [(1, 0, 0, [2.0, 0.0]), (2, 0, 1, [0.0, 0.0]), (3, 1, 1, [0.0, 1.0]),
                        # a repeated row, a null label and a NaN logit are left out
                        (3, 1, 1, [0.0, 1.0]), (4, 1, None, [1.0, 0.0]),
                        (5, 1, 0, [float("nan"), 0.0])])
    cfg = configs(spark, [1.0, 3.0])
    rows = {r.file_id: r.loss for r in X.row_cross_entropy(df, cfg).collect() if r.loss is not None}
    assert rows[1] == pytest.approx(0.126928, abs=1e-6)
    assert rows[2] == pytest.approx(0.693147, abs=1e-6)
    batches = {r.batch_id: r for r in X.batch_losses(df, cfg).collect()}
    assert batches[0].loss == pytest.approx(0.551592, abs=1e-6)
    assert batches[0].n == 2 and batches[0].correct == 1 and batches[1].n == 1
    epoch = X.evaluate_epoch(X.batch_losses(df, cfg)).first()
    assert epoch.loss == pytest.approx(0.472149, abs=1e-6)
    assert epoch.accuracy == pytest.approx(2 / 3)
    run = [r.running_accuracy for r in
           X.running_accuracy(X.batch_losses(df, cfg)).orderBy("batch_id").collect()]
    assert run == pytest.approx([0.5, 2 / 3])
    preds = {r.file_id: r.prediction for r in X.predict_scored(df).collect()}
    assert preds[2] == 0 and preds[5] is None


def history(spark, accs, patience=2, delta=0.01):
    rows = [("run", e, 0.5, 0.5, 0.5, a, 1e-3, T0 + dt.timedelta(hours=e)) for e, a in enumerate(accs)]
    h = spark.createDataFrame(rows, TABLE_SCHEMAS["run_epochs"])
    cfg = configs(spark, None).withColumn("run_id", F.lit("run")) \
        .withColumn("patience", F.lit(patience)).withColumn("delta", F.lit(delta))
    return h, cfg


def test_early_stop_is_not_a_running_maximum(spark):
    h, cfg = history(spark, [0.800, 0.806, 0.812, 0.815, 0.818, 0.900])
    stop = R.early_stop(R.merge_history(h), cfg).first()
    assert (stop.stop_epoch, stop.counter, stop.last_epoch) == (4, 2, 4)
    assert stop.baseline == pytest.approx(0.812)
    best = R.best_epochs(R.merge_history(h), R.early_stop(R.merge_history(h), cfg)).collect()
    assert sorted(r.epoch for r in best) == [0, 1, 2, 3]


def test_nan_never_improves(spark):
    h, cfg = history(spark, [float("nan"), 0.5, float("nan"), float("nan")], patience=2)
    stop = R.early_stop(R.merge_history(h), cfg).first()
    assert stop.baseline == 0.5 and stop.stop_epoch == 3


def test_relogged_epoch_latest_wins(spark):
    rows = [("r", 0, 1.0, 0.5, 1.0, 0.6, 1e-3, T0), ("r", 0, 1.0, 0.5, 1.0, 0.7, 1e-3, T0),
            ("r", 0, 1.0, 0.5, 1.0, 0.1, 1e-3, T0 + dt.timedelta(hours=1)),
            ("r", 0, 1.0, 0.5, 1.0, 0.1, 1e-3, T0 + dt.timedelta(hours=1))]
    h = spark.createDataFrame(rows, TABLE_SCHEMAS["run_epochs"])
    merged = R.merge_history(h).collect()
    assert len(merged) == 1 and merged[0].valid_acc == 0.1
    again = R.upsert_history(R.merge_history(h), h).collect()
    assert again == merged
    assert R.run_summary(h).first().n_relogged == 1


def preds(spark, rows):
    return spark.createDataFrame([("run", i, p, T0) for i, p in rows], TABLE_SCHEMAS["pred_rows"])


def test_numeric_ids_sorted_as_integers(spark, scratch):
    df = preds(spark, [("10", 1), ("2", 0), ("007", 1), (" 7 ", 0)])
    rows = E.submission_rows(df)
    written = E.write_submissions(rows, scratch, "202601050000")
    with open(written["run"].replace("file:", "")) as f:
        assert f.read().splitlines()[0] == "id,label"
    back = E.read_submissions(spark, scratch).collect()
    assert sorted((r.id, r.label) for r in back) == sorted([("2", 0), ("7", 1), ("7", 0), ("10", 1)])
    with open(written["run"].replace("file:", "")) as f:
        ids = [line.split(",")[0] for line in f.read().splitlines()[1:]]
    assert ids == ["2", "7", "7", "10"]


def test_text_ids_stay_text_and_bad_runs_are_rejected(spark):
    df = preds(spark, [("10", 1), ("a", 0)])
    assert sorted(r.id for r in E.submission_rows(df).collect()) == ["10", "a"]
    flags = E.coerce_and_sort_ids(df).collect()
    assert all(not r.numeric_ids and r.id_int is None for r in flags)
    bad = preds(spark, [("1", 2)])
    assert E.submission_rows(bad).count() == 0
    assert E.rejected_runs(bad).first().reason.startswith("predictions without a label")
    ints = E.coerce_and_sort_ids(preds(spark, [("1.0", 0), ("1_0", 1), ("99999999999999999999", 1)]))
    assert all(r.id_int is None for r in ints.collect())


def test_repeated_ids_are_kept(spark):
    rows = E.submission_rows(preds(spark, [("1", 0), ("1", 1)])).collect()
    assert sorted((r.id, r.label) for r in rows) == [("1", 0), ("1", 1)]
    top = E.preview_submission(E.submission_rows(preds(spark, [(str(i), i % 2) for i in range(30)])))
    assert [r.id for r in top.orderBy("rank").collect()] == [str(i) for i in range(10)]


def test_map_labels_flags_unknown(spark):
    rows = {r.id: (r.label, r.known) for r in E.map_labels(preds(spark, [("a", 0), ("b", 2), ("c", None)])).collect()}
    assert rows == {"a": (0, True), "b": (None, False), "c": (None, False)}


def test_checkpoint_audit_parameter_count(spark):
    import numpy as np
    sizes = [64, 32, 8, 2]
    rows = []
    for k in range(3):
        for kind, shape in (("weight", [sizes[k + 1], sizes[k]]), ("bias", [sizes[k + 1]])):
            n = int(np.prod(shape))
            rows.append(("run", 1, f"fc{k + 1}.{kind}", shape, [0.0] * n, [0.0] * n, [0.0] * n))
    hp = spark.createDataFrame(rows, TABLE_SCHEMAS["head_params"])
    ck = spark.createDataFrame([], TABLE_SCHEMAS["checkpoints"])
    cfg = configs(spark, None).withColumn("run_id", F.lit("run"))
    got = R.checkpoint_audit(hp, ck, cfg).first()
    assert got.n_params == 2362 and got.valid and not got.has_meta
    broken = R.checkpoint_audit(hp.filter(F.col("name") != "fc2.bias"), ck, cfg).first()
    assert not broken.valid
    assert not math.isnan(got.n_params)


def test_large_run_spread_over_parts_is_written_whole_and_sorted(spark, scratch):
    ids = [(str(i), i % 2) for i in range(0, 3000, 7)] + [("5", 1)]
    rows = E.submission_rows(preds(spark, ids))
    written = E.write_submissions(rows, scratch, "202601050001", n_parts=6)
    with open(written["run"].replace("file:", "")) as f:
        lines = f.read().splitlines()
    assert lines[0] == "id,label" and lines.count("id,label") == 1
    got = [int(line.split(",")[0]) for line in lines[1:]]
    assert got == sorted(got) and len(got) == len(ids)
    back = E.read_submissions(spark, scratch, "202601050001")
    assert back.count() == len(ids)


@pytest.mark.parametrize("n_parts", [None, 6])
def test_submissions_hold_ids_and_run_names_exactly(spark, scratch, n_parts):
    """The ids are deliberately awkward: blanks, quotes, backslashes, line breaks."""
    odd = [" cat.1", "dog 2 ", 'say "hi"', "back\\slash\\", "two\nlines", "a,b", "12\n", "'"]
    runs = ["2026-01-05 10:00", "100%", "a/b=c", "plain"]
    rows = spark.createDataFrame([(r, i + str(k), k % 2) for r in runs for k in range(20) for i in odd],
                                 "run_id string, id string, label int").selectExpr("*", "cast(null as long) as id_int")
    written = E.write_submissions(rows, scratch, "202601050004", n_parts=n_parts)
    assert sorted(written) == sorted(runs)
    back = E.read_submissions(spark, scratch, "202601050004")
    assert sorted(map(tuple, back.collect())) == sorted((r.run_id, r.id, r.label) for r in rows.collect())


def test_export_with_every_run_rejected_writes_nothing(spark, scratch):
    rows = E.submission_rows(preds(spark, [("1", 2), ("2", None)]))
    assert E.write_submissions(rows, scratch, "202601050003") == {}
    assert E.read_submissions(spark, scratch, "202601050003").count() == 0


def test_integer_ids_end_with_the_text(spark):
    ids = spark.createDataFrame([("12",), (" +7 ",), ("12\n",), ("1 2",)], "id string")
    assert [r[0] for r in ids.select(parse_integer_id(F.col("id"))).collect()] == [12, 7, None, None]
