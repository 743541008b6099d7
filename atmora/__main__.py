"""Command line: run a named analysis, a backfill or a streaming refresh.

    python -m atmora run wind_effect --tables /data/forecasts --out /lake/reports/wind
    python -m atmora backfill --tables /data/forecasts --store /lake/atmora --first 2026-03-01 --last 2026-03-07
    python -m atmora refresh --incoming /landing/responses --tables /data/forecasts --store /lake/atmora --every "1 hour"

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from atmora.errors import RunFailed
from atmora.feeds import load_feed_specs
from atmora.plans import jobs, pipeline
from atmora.sources import tables
from atmora.streaming import refresh


def _analyses():
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="atmora")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one named analysis and write its result")
    run.add_argument("analysis", choices=sorted(_analyses()))
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    back = sub.add_parser("backfill", help="rebuild bronze, silver and reports for a date range")
    back.add_argument("--tables", required=True)
    back.add_argument("--store", required=True)
    back.add_argument("--first", required=True)
    back.add_argument("--last", required=True)
    ref = sub.add_parser("refresh", help="keep the layers current from a folder of landed responses")
    ref.add_argument("--incoming", required=True)
    ref.add_argument("--tables", required=True, help="folder with the feeds table")
    ref.add_argument("--store", required=True)
    ref.add_argument("--checkpoint")
    ref.add_argument("--every", help='processing-time trigger such as "1 hour"; default: process what is there and stop')
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"atmora-{args.command}").getOrCreate()
    if args.command == "run":
        analysis, failure = _analyses()[args.analysis], None
        try:
            df = getattr(analysis, "job", analysis)(spark, args.tables)
        except RunFailed as failed:
            df, failure = failed.result, failed
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
        if failure:
            raise failure
    elif args.command == "backfill":
        specs = load_feed_specs(tables.feeds(spark, args.tables))
        pipeline.backfill(tables.fetches(spark, args.tables), specs, args.store, args.first, args.last)
    else:
        specs = load_feed_specs(tables.feeds(spark, args.tables))
        stream = refresh.response_stream(spark, args.incoming)
        checkpoint = args.checkpoint or f"{args.store}/_checkpoints/refresh"
        if args.every:
            query = refresh.start(stream, refresh.refresh_handler(specs, args.store), checkpoint, "atmora_refresh", processingTime=args.every)
            query.awaitTermination()
        else:
            refresh.refresh(stream, specs, args.store, checkpoint)


if __name__ == "__main__":
    main()
