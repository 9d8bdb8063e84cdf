"""Run one job from the command line.

    python -m pelage list
    python -m pelage <job> <data_dir> [--show N] [--out PATH] [--master URL]

The job's result is shown (first N rows) or written as parquet to PATH.
"""

from __future__ import annotations

import argparse
import sys

from pelage.plans import (evaluation, export, features, images, manifests, runs, scoring,
                          selection, training)
from pelage.streaming import manifest_stream, metrics_stream, run_monitor, score_stream

MODULES = (manifests, evaluation, runs, features, scoring, export, images, training, selection,
           manifest_stream, metrics_stream, run_monitor, score_stream)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan and stream modules."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == module.__name__ and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                    and str(fn.__annotations__.get("return")) == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pelage")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as parquet here instead")
    parser.add_argument("--master", help="Spark master (default: the session's own)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    from pyspark.sql import SparkSession

    from pelage.session import ensure_checkpoint_dir, local_session
    if args.master and args.master.startswith("local"):
        spark = local_session()
    else:
        builder = SparkSession.builder.appName(f"pelage-{args.job}")
        if args.master:
            builder = builder.master(args.master)
        spark = builder.getOrCreate()
        ensure_checkpoint_dir(spark)
    df = available[args.job](spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
