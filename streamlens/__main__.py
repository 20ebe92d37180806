"""Command line: run one batch job over a folder of tables and write its result.

    python -m streamlens list
    python -m streamlens run word_totals /data/tables /out/word_totals

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are whatever ``spark-submit`` or the defaults provide.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamlens.plans import activity, ages, arrivals, cases, numbers, tags, txns, words

MODULES = (words, tags, numbers, txns, cases, activity, ages, arrivals)


def batch_jobs() -> dict[str, object]:
    """Every public plan function that runs from ``(spark, tables_dir)`` alone (its other
    parameters have defaults), by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "tables_dir"]:
                continue
            rest = params[2:]
            if all(p.default is not inspect.Parameter.empty for p in rest):
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--mode", default="errorifexists", help="write mode for the output folder")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see: python -m streamlens list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"streamlens {args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
