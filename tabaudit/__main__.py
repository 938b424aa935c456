"""Run one job from the command line or from ``spark-submit``.

    python -m tabaudit list
    python -m tabaudit <job> <data_dir> [--output PATH] [--show N]

``data_dir`` is a folder of ``<table>.parquet`` tables.  With ``--output``
the job's result is written there as parquet (replacing an earlier result);
otherwise its first rows are printed.  The session comes from the launcher
(``spark-submit`` settings) or is created with Spark's defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the form ``job(spark, data_dir) -> DataFrame``, by name."""
    from tabaudit.plans import air, exports, orders, players, rules
    from tabaudit.streaming import air as air_streams
    from tabaudit.streaming import players as player_streams

    jobs = {}
    for module in (air, exports, orders, players, rules, air_streams, player_streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tabaudit", description="Run a tabaudit job.")
    parser.add_argument("job", help="job name, or 'list' to list the jobs")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet tables")
    parser.add_argument("--output", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; run 'python -m tabaudit list'")
    if not args.data_dir:
        parser.error("data_dir is required")
    session = spark or SparkSession.builder.appName(f"tabaudit-{args.job}").getOrCreate()
    result = jobs[args.job](session, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
