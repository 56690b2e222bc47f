"""Command line: ``spark-submit -m surveystar`` style entry for the batch and incremental loads.

    python -m surveystar load --exports DIR --rates JSON --labels PARQUET --target DIR
    python -m surveystar load ... --jdbc-url URL [--jdbc-driver CLASS]   (tables in a database)
    python -m surveystar incremental --exports DIR --rates JSON --labels PARQUET --target DIR --checkpoint DIR
    python -m surveystar seed --labels PARQUET --target DIR

``--rates`` is a stored rate document ``{"base": "USD", "rates": {...}}`` (or a Parquet table of
rate snapshots); ``--labels`` holds the dimension seed lists ``(dimension, seed_order, name)``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from surveystar.operators.dimensions import dimension_seed, seed_dimensions
from surveystar.operators.star import DATABASE_TABLES, LoadTables, load_star_schema
from surveystar.sources.csv import read_published_csv
from surveystar.sources.rates import rates_scan, read_rates_json
from surveystar.sources.sinks import JdbcSink, ParquetSink
from surveystar.streaming.incremental import incremental_load


def _rates(spark: SparkSession, path: str) -> DataFrame:
    snapshots = read_rates_json(spark, path) if path.endswith(".json") else spark.read.parquet(path)
    return rates_scan(snapshots)


def _sink(args):
    if args.jdbc_url:
        options = {"driver": args.jdbc_driver} if args.jdbc_driver else {}
        return JdbcSink(args.jdbc_url, options), DATABASE_TABLES
    return ParquetSink(args.target), LoadTables()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="surveystar")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "incremental", "seed"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--labels", required=True)
        cmd.add_argument("--target")
        cmd.add_argument("--jdbc-url")
        cmd.add_argument("--jdbc-driver")
        if name != "seed":
            cmd.add_argument("--exports", required=True)
            cmd.add_argument("--rates", required=True)
        if name == "load":
            cmd.add_argument("--load-id", help="partition of this load, replaced when it is run again (Parquet targets)")
        if name == "incremental":
            cmd.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)
    if args.command == "incremental" and (args.jdbc_url or not args.target):
        parser.error("incremental loads write to Parquet: give --target, not --jdbc-url")
    if args.command == "load" and args.jdbc_url and args.load_id:
        parser.error("--load-id works with --target only")
    spark = SparkSession.builder.appName(f"surveystar-{args.command}").getOrCreate()
    labels = spark.read.parquet(args.labels)
    if args.command == "seed":
        seed_dimensions(labels, _sink(args)[0])
    elif args.command == "load":
        sink, tables = _sink(args)
        load_star_schema(read_published_csv(spark, args.exports), _rates(spark, args.rates), dimension_seed(labels),
                         sink, tables=tables, load_id=args.load_id)
    else:
        incremental_load(spark, args.exports, args.target, args.checkpoint, _rates(spark, args.rates),
                         dimension_seed(labels))


if __name__ == "__main__":
    main()
