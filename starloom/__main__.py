"""Command line: run the two jobs or any query.

    python -m starloom star-build --landed /data/landed --warehouse /data/warehouse
    python -m starloom star-build --csv /data/exports --warehouse /data/warehouse
    python -m starloom marts-build --warehouse /data/warehouse
    python -m starloom query top_products --landed /data/landed [--out /data/out/top_products]

With spark-submit, pass this file as the application and the package with
--py-files; the session then comes from the cluster configuration. Without
it, a local session is created.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if "PYSPARK_GATEWAY_PORT" in os.environ:  # started by spark-submit, which sets the master
        return SparkSession.builder.appName("starloom").getOrCreate()
    from starloom.session import local_session

    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    star = sub.add_parser("star-build", help="landed records or CSV exports -> raw table and star schema")
    source = star.add_mutually_exclusive_group(required=True)
    source.add_argument("--landed", help="folder of landed tables")
    source.add_argument("--csv", help="folder of CSV files, at any depth")
    star.add_argument("--warehouse", required=True)
    marts = sub.add_parser("marts-build", help="stored star -> six report marts")
    marts.add_argument("--warehouse", required=True)
    query = sub.add_parser("query", help="run one query and show or store its result")
    query.add_argument("name")
    query.add_argument("--landed", required=True)
    query.add_argument("--out")
    args = parser.parse_args(argv)

    spark = _session()
    from starloom import warehouse
    from starloom.plans import jobs
    from starloom.sources.tables import read_table

    if args.command == "star-build" and args.csv:
        jobs.row_counts(jobs.csv_star_build(spark, args.csv, args.warehouse)).show(truncate=False)
    elif args.command == "star-build":
        stored = jobs.star_build(
            read_table(spark, args.landed, "sale_records"), read_table(spark, args.landed, "landing_files"), args.warehouse
        )
        jobs.row_counts(stored).show(truncate=False)
    elif args.command == "marts-build":
        jobs.row_counts(jobs.marts_build(spark, args.warehouse)).show(truncate=False)
    else:
        fn = getattr(warehouse, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name}")
        result = fn(spark, args.landed)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(20, truncate=False)


if __name__ == "__main__":
    main()
