"""Command line: run one named query or job over a folder of raw tables.

    python -m cropscope top10_crops_by_yield /data/crops --show 20
    python -m cropscope run_all /data/crops
    python -m cropscope panel_table /data/crops --out /data/out/panel --format parquet
    python -m cropscope --list

Under spark-submit the cluster's master and settings apply; locally a
``local[*]`` session with the recommended settings is started.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from cropscope.plans import queries


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cropscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?", help="query or job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the available queries")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--out", help="write the result to this folder instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: as submitted")
    args = parser.parse_args(argv)

    names = available()
    if args.list or not args.query:
        print("\n".join(sorted(names)))
        return 0
    if args.query not in names or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data_dir")

    from pyspark.sql import SparkSession

    from cropscope.session import build_session
    active = SparkSession.getActiveSession()
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ  # set by spark-submit
    spark = active or build_session(master=args.master or (None if submitted else "local[*]"))
    result = names[args.query](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
