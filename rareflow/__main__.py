"""Run one report from the command line.

    python -m rareflow <report> <source folder> [--show N] [--out folder]

`<report>` is any function of `rareflow.plans.queries` (``python -m rareflow --list``
lists them). The result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rareflow.plans import queries


def reports() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rareflow", description="Run one rareflow report.")
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("source", nargs="?", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        for name, fn in sorted(available.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.report not in available or not args.source:
        parser.error(f"unknown report {args.report!r} or missing source folder")
    spark = SparkSession.builder.appName(f"rareflow {args.report}").getOrCreate()
    result = available[args.report](spark, args.source)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
