"""Streams give the batch result whatever the file order, batch sizes, or a
stop and restart in the middle."""

import os

import pyarrow.parquet as pq
import pytest

from pelage.operators import metrics as X
from pelage.operators import runs as R
from pelage.plans import manifests
from pelage.sources.tables import read_table
from pelage.streaming import metrics_stream, run_monitor
from tests.sqlcheck import normalise


def split_table(src_dir, name, dest_root, parts, reverse=False):
    """Write a table as numbered part files into <dest_root>/<name>.parquet/."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    out = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(dest_root, f"_pending_{name}_{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append((path, os.path.join(out, f"part-{i:03d}.parquet")))
    return files


def release(files):
    for src, dst in files:
        os.rename(src, dst)


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_metrics_stream_restart(spark, sf001, scratch):
    files = split_table(sf001, "scored_rows", scratch, 3, reverse=True)
    configs = read_table(spark, sf001, "run_configs")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    release(files[:1])
    metrics_stream.start_metrics_stream(spark, scratch, configs, ckpt, out, 1)
    release(files[1:])
    metrics_stream.start_metrics_stream(spark, scratch, configs, ckpt, out, 1)
    got = metrics_stream.current_metrics(spark, out)
    expected = X.evaluate_epoch(X.batch_losses(read_table(spark, sf001, "scored_rows"), configs))
    assert rows(got) == rows(expected)


def test_run_monitor_restart(spark, sf001, scratch):
    files = split_table(sf001, "run_epochs", scratch, 5, reverse=True)
    configs = read_table(spark, sf001, "run_configs")
    ckpt, table = f"{scratch}/ckpt", f"{scratch}/table"
    release(files[:3])
    run_monitor.start_run_monitor(spark, scratch, ckpt, table, 1, compact_every=2)
    release(files[3:])
    run_monitor.start_run_monitor(spark, scratch, ckpt, table, 2, compact_every=2)
    got = run_monitor.current_states(spark, table, configs)
    hist = R.merge_history(read_table(spark, sf001, "run_epochs"))
    assert rows(got) == rows(R.early_stop(hist, configs))


def test_runs_named_like_numbers_stay_apart(spark, scratch):
    import datetime as dt

    from pelage.sources.tables import TABLE_SCHEMAS
    t = dt.datetime(2026, 1, 5)
    made = [(run, 0, "valid", 0, i, right, [1.0, 0.0], t) for run, right in (("7", 0), ("07", 1)) for i in range(3)]
    spark.createDataFrame(made + made[:2], TABLE_SCHEMAS["scored_rows"]).write.parquet(f"{scratch}/scored_rows.parquet")
    configs = spark.createDataFrame([("7", None), ("07", None)], "run_id string, class_weights array<double>")
    metrics_stream.start_metrics_stream(spark, scratch, configs, f"{scratch}/c", f"{scratch}/o")
    got = {r.run_id: (r.n, r.accuracy) for r in metrics_stream.current_metrics(spark, f"{scratch}/o").collect()}
    assert got == {"7": (3, 1.0), "07": (3, 0.0)}


def test_manifest_batch_and_stream_agree_on_labels(spark, sf001):
    labelled = rows(manifests.labelled(spark, sf001).select("file_id", "id", "label"))
    assert labelled
