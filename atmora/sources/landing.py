"""The append-only landing store of raw responses.

Status-200 responses are stored unchanged, partitioned by feed and run date.
A response already stored (same ``fetch_id``) is never added again, so landing
the same input twice, or retrying a failed landing job, changes nothing.  The
anti join on (feed, run_date, fetch_id) lets Spark prune the stored partitions
to those of the incoming dates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from atmora.errors import RunFailed
from atmora.operators.requests import rejected_counts

LANDING_COLUMNS = ("fetch_id", "feed", "run_date", "location_id", "city_name", "fetched_at", "body")
LANDING_SCHEMA = (
    "fetch_id bigint, location_id bigint, city_name string, fetched_at timestamp_ntz, body string, "
    "feed string, run_date date"
)


class RejectedResponses(RunFailed):
    """Raised after landing when some responses had a status other than 200.

    ``landed`` holds the landed rows and ``rejected`` the rejected counts per
    run date, feed and status; both stay usable after the failure.
    """

    def __init__(self, message: str, landed: DataFrame, rejected: DataFrame):
        super().__init__(message, landed)
        self.landed = landed
        self.rejected = rejected


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def incoming_dates(df: DataFrame) -> list:
    """Distinct run dates of ``df``: one small row per date, used to prune partitions."""
    return sorted(r[0] for r in df.select("run_date").distinct().collect())


def read_landing(spark: SparkSession, path: str, dates=None) -> DataFrame:
    """The landing store in its column order, optionally pruned to ``dates``.

    Empty when nothing has landed yet.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], LANDING_SCHEMA).select(*LANDING_COLUMNS)
    df = spark.read.schema(LANDING_SCHEMA).parquet(path)
    if dates is not None:
        df = df.where(F.col("run_date").isin(list(dates)))
    return df.select(*LANDING_COLUMNS)


def land(fetches: DataFrame, path: str) -> DataFrame:
    """Append the new status-200 responses of ``fetches``; return the rows of this input.

    Returns the stored rows whose fetch_id occurs in ``fetches`` (read back
    from the store, so the result reflects what was written).
    """
    spark = fetches.sparkSession
    ok = (
        fetches.where(F.col("status_code") == 200)
        .select(
            "fetch_id",
            "location_id",
            "city_name",
            F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
            "body",
            "feed",
            "run_date",
        )
        .dropDuplicates(["fetch_id"])
    )
    if _exists(spark, path):
        dates = incoming_dates(ok)
        stored = (
            spark.read.schema(LANDING_SCHEMA)
            .parquet(path)
            .where(F.col("run_date").isin(dates))
            .select("feed", "run_date", "fetch_id")
        )
        ok = ok.join(stored, ["feed", "run_date", "fetch_id"], "left_anti")
    ok.write.mode("append").partitionBy("feed", "run_date").parquet(path)
    ids = fetches.where(F.col("status_code") == 200).select("feed", "run_date", "fetch_id").distinct()
    return read_landing(spark, path).join(ids, ["feed", "run_date", "fetch_id"], "left_semi").select(*LANDING_COLUMNS)


def land_or_fail(fetches: DataFrame, path: str) -> DataFrame:
    """Land ``fetches``, then fail if any response was rejected, as a scheduled run does.

    Rejections are counted by an ``Observation`` on the landing pass itself,
    so detecting them costs no extra scan; the per-status counts carried by
    the error are computed only when asked for.
    """
    seen = Observation(f"landing-{uuid.uuid4().hex[:8]}")
    observed = fetches.observe(seen, F.count_if(F.col("status_code") != 200).alias("rejected"))
    landed = land(observed, path)
    if seen.get["rejected"]:
        raise RejectedResponses("some responses had a status other than 200", landed, rejected_counts(fetches))
    return landed
