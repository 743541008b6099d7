"""Keeping the layers current as responses land.

Responses arrive as a file stream (the landing folder an upstream fetcher
appends to).  Each micro-batch is handled in ``foreachBatch`` with ordinary
batch operators, and every batch handler is idempotent: replaying a batch after
a failure or a restart leaves the same tables behind.  Spark's checkpoint
records which files were consumed, so a restart resumes without gaps.

* ``refresh``: land the batch, then rebuild bronze, silver and the reports of
  every run date the batch touched, from *all* landed responses of those dates,
  so the latest document wins whatever the arrival order and feeds arriving in
  different batches meet once both are there.
* ``snapshot``: merge the batch into a table of the latest successful response
  per run date, feed and place, as a new version of the touched run dates.
* ``failures``: count failed and total responses per feed and fetch hour; late
  rows land in their own hour, and counts are exact distinct fetch ids.

No watermark is used: forecast and fetch times are not arrival times, and
nothing may be dropped for lateness.  State lives in tables, partitioned so a
batch reads only the dates it touches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from atmora.columns import SILVER_COLUMNS, SILVER_SCHEMA
from atmora.functions.timestamps import wall_clock_hour
from atmora.feeds import FeedSpec
from atmora.operators.snapshot import latest_documents, successful
from atmora.plans import pipeline
from atmora.plans.layers import read_written
from atmora.sources.landing import _exists, incoming_dates, land, read_landing

FETCH_SCHEMA = (
    "fetch_id bigint, feed string, location_id bigint, city_name string, run_date date, "
    "scheduled_at timestamp_ntz, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "status_code int, request_url string, body string"
)
SNAPSHOT_COLUMNS = ("run_date", "feed", "city_name", "fetch_id", "location_id", "fetched_at", "body")
SNAPSHOT_SCHEMA = (
    "feed string, city_name string, fetch_id bigint, location_id bigint, fetched_at timestamp_ntz, body string, run_date date"
)
SEEN_SCHEMA = "feed string, hour timestamp_ntz, fetch_id bigint, failed boolean, day date"
FAILURES_SCHEMA = "feed string, hour timestamp_ntz, failures bigint, responses bigint, day date"


def response_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """A stream of responses from the Parquet files in ``folder`` whose names match ``pattern``.

    A micro-batch takes all files that have arrived since the last one.  Each
    batch rebuilds the run dates that it touches, so a backlog of many files
    costs one rebuild of each date, not one per file.  With ``files_per_batch``,
    files are consumed oldest first, so many at a time.
    """
    reader = spark.readStream.schema(FETCH_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(stream: DataFrame, handler, checkpoint: str, name: str, **trigger) -> StreamingQuery:
    """Start ``handler`` over ``stream``; ``trigger`` as in ``DataStreamWriter.trigger``.

    For a long-running refresh pass e.g. ``processingTime="1 hour"`` and keep
    the returned query; the default consumes what is available and stops.
    """
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = start(stream, handler, checkpoint, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Incremental refresh ------------------------------------------------------------------


def refresh_handler(specs: Mapping[str, FeedSpec], root: str):
    landing_path = f"{root}/landing"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        land(batch, landing_path)
        touched = incoming_dates(batch)
        responses = read_landing(batch.sparkSession, landing_path, touched)
        pipeline.rebuild(responses, specs, root)

    return handle


def refresh(stream: DataFrame, specs: Mapping[str, FeedSpec], root: str, checkpoint: str | None = None) -> DataFrame:
    """Run the refresh over everything available in ``stream``; return all silver rows."""
    _run(stream, refresh_handler(specs, root), checkpoint or f"{root}/_checkpoints/refresh", "atmora_refresh")
    return read_written(stream.sparkSession, f"{root}/silver", SILVER_SCHEMA).select("run_date", *SILVER_COLUMNS)


def refresh_from_table(spark: SparkSession, folder: str, pattern: str, specs: Mapping[str, FeedSpec], root: str) -> DataFrame:
    return refresh(response_stream(spark, folder, pattern), specs, root)


# Latest snapshot, upserted ---------------------------------------------------------------


def _committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of a snapshot that were written to the end, which Spark marks with a file of its own."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found or [])


def read_snapshot(spark: SparkSession, table: str, dates=None) -> DataFrame:
    """The snapshot as the last complete merge left it, optionally of some run dates only.

    A version holds the run dates that its batch touched, so each date is read
    from the newest version that has it.
    """
    paths = [f"{table}/version={v}" for v in _committed_versions(spark, table)]
    if not paths:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)
    rows = spark.read.schema(f"{SNAPSHOT_SCHEMA}, version int").option("basePath", table).parquet(*paths)
    if dates is not None:
        rows = rows.where(F.col("run_date").isin(list(dates)))
    newest = rows.groupBy("run_date").agg(F.max("version").alias("version"))
    return rows.join(newest, ["run_date", "version"], "left_semi").select(*SNAPSHOT_COLUMNS)


def snapshot_handler(table: str):
    """Merges a batch into a new version of the dates that it touches.

    Earlier versions stay as they are, so a stop at any moment loses nothing:
    an unfinished version is never read, and its number is used again.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        stored = read_snapshot(spark, table, incoming_dates(batch))
        candidates = successful(batch).select(*SNAPSHOT_COLUMNS).unionByName(stored)
        merged = latest_documents(candidates.withColumn("status_code", F.lit(200))).select(*SNAPSHOT_COLUMNS)
        version = max(_committed_versions(spark, table), default=0) + 1
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run_date").parquet(f"{table}/version={version}")

    return handle


def snapshot(stream: DataFrame, root: str, checkpoint: str | None = None) -> DataFrame:
    """Maintain the latest successful response per run date, feed and place."""
    table = f"{root}/snapshot"
    _run(stream, snapshot_handler(table), checkpoint or f"{root}/_checkpoints/snapshot", "atmora_snapshot")
    return read_snapshot(stream.sparkSession, table)


def snapshot_from_table(spark: SparkSession, folder: str, pattern: str, root: str) -> DataFrame:
    return snapshot(response_stream(spark, folder, pattern), root)


# Failed responses per fetch hour -----------------------------------------------------------


def failures_handler(root: str):
    seen_path = f"{root}/seen"
    counts_path = f"{root}/failures"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        seen = batch.select(
            "feed",
            wall_clock_hour("fetched_at").alias("hour"),
            "fetch_id",
            (F.col("status_code") != 200).alias("failed"),
        ).withColumn("day", F.to_date("hour")).distinct()
        seen.write.mode("append").partitionBy("day").parquet(seen_path)
        touched = sorted(r[0] for r in seen.select("day").distinct().collect())
        counts = (
            read_written(spark, seen_path, SEEN_SCHEMA)
            .where(F.col("day").isin(touched))
            .groupBy("day", "feed", "hour")
            .agg(
                F.count_distinct(F.when(F.col("failed"), F.col("fetch_id"))).alias("failures"),
                F.count_distinct("fetch_id").alias("responses"),
            )
            .checkpoint(eager=True)
        )
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(counts_path)

    return handle


def failures(stream: DataFrame, root: str, checkpoint: str | None = None) -> DataFrame:
    """Failed and total responses per feed and hour of fetch time, hours with failures only."""
    _run(stream, failures_handler(root), checkpoint or f"{root}/_checkpoints/failures", "atmora_failures")
    return (
        read_written(stream.sparkSession, f"{root}/failures", FAILURES_SCHEMA)
        .where(F.col("failures") > 0)
        .select("feed", F.col("hour").cast("timestamp_ntz").alias("hour"), "failures", "responses")
    )


def failures_from_table(spark: SparkSession, folder: str, pattern: str, root: str) -> DataFrame:
    return failures(response_stream(spark, folder, pattern), root)
