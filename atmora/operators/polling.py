"""How the polling itself behaves: delays and how often each place is asked.

Both analyses read the raw responses.  Repeated copies of a response count
once (responses are de-duplicated by ``fetch_id`` first), and durations are
computed from wall-clock fields with no time-zone conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmora.functions.stats import wall_clock_micros


def _seconds(start: str, end: str):
    return (wall_clock_micros(end) - wall_clock_micros(start)) / F.lit(1_000_000.0)


def poll_latency(fetches: DataFrame) -> DataFrame:
    """Per run date and feed: how late responses were fetched and landed.

    fetch delay = fetched_at - scheduled_at; landing delay = landed_at -
    fetched_at, in seconds; landed_next_day counts responses stored on a
    later calendar day than they were fetched.
    """
    once = fetches.select("fetch_id", "run_date", "feed", "scheduled_at", "fetched_at", "landed_at").dropDuplicates(
        ["fetch_id"]
    )
    timed = once.select(
        "run_date",
        "feed",
        "fetch_id",
        _seconds("scheduled_at", "fetched_at").alias("fetch_delay"),
        _seconds("fetched_at", "landed_at").alias("landing_delay"),
        (F.to_date("landed_at") > F.to_date("fetched_at")).alias("next_day"),
    )
    return timed.groupBy("run_date", "feed").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("fetch_delay").alias("mean_fetch_delay_s"),
        F.max("fetch_delay").alias("max_fetch_delay_s"),
        F.avg("landing_delay").alias("mean_landing_delay_s"),
        F.max("landing_delay").alias("max_landing_delay_s"),
        F.count_if("next_day").alias("landed_next_day"),
    )


def fetch_frequency(fetches: DataFrame) -> DataFrame:
    """Per run date, feed and place: responses, successes, first and last fetch.

    ``share`` is the place's fraction of all responses of its run date and
    feed, which shows places polled far more often than the others.  The
    share uses a window over the per-place counts (one row per place), not
    over the responses.
    """
    once = fetches.select("fetch_id", "run_date", "feed", "city_name", "fetched_at", "status_code").dropDuplicates(
        ["fetch_id"]
    )
    per_place = once.groupBy("run_date", "feed", "city_name").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status_code") == 200).alias("succeeded"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    total = F.sum("responses").over(Window.partitionBy("run_date", "feed"))
    return per_place.withColumn("share", F.col("responses") / total)
