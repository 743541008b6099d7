"""Forecasts across run dates, and checks on the flattened feeds.

The same place and hour is forecast again by every later run date.  These
operators either keep the newest value per hour, measure how much the value
moved, or find fetches and time values that need attention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmora.columns import AIR_MEASURES, WEATHER_MEASURES
from atmora.functions.timestamps import is_hour_stamp

MEASURES = [n for n, _ in WEATHER_MEASURES] + [n for n, _ in AIR_MEASURES]


def latest_forecast_series(silver: DataFrame) -> DataFrame:
    """Per place and hour, the silver row of the greatest run date, copied whole.

    ``max_by`` picks the whole row in a partial aggregate keyed by place and
    hour, so an older run date never fills a null of a newer one.
    """
    picked = silver.groupBy("city_name", "time").agg(
        F.max_by(F.struct("run_date", *MEASURES), F.col("run_date")).alias("r")
    )
    return picked.select("city_name", "time", *[F.col(f"r.{c}").alias(c) for c in ["run_date", *MEASURES]])


def forecast_revision_spread(silver: DataFrame) -> DataFrame:
    """Spread of temperature and PM2.5 over the run dates that forecast an hour."""
    spread = silver.groupBy("city_name", "time").agg(
        F.count_distinct("run_date").alias("runs"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.min("temperature_2m").alias("temperature_min"),
        F.max("temperature_2m").alias("temperature_max"),
        F.min("pm2_5").alias("pm2_5_min"),
        F.max("pm2_5").alias("pm2_5_max"),
    )
    return spread.where(F.col("runs") >= 2)


def forecast_lead_error(silver: DataFrame, measures=("temperature_2m", "pm2_5")) -> DataFrame:
    """How far earlier forecasts were from the newest one, by lead time.

    Each silver row of an older run date is compared with the newest run
    date's value for the same place and hour.  ``lead_days`` = calendar days
    from the older run date to the forecast hour's date.  Per measure and
    lead: pairs (both values non-null), mean and max absolute difference.
    The newest series is a per (place, hour) aggregate, so the join reuses its
    partitioning on (city_name, time).
    """
    newest = latest_forecast_series(silver).select(
        "city_name", "time", F.col("run_date").alias("newest_run"), *[F.col(m).alias(f"ref_{m}") for m in measures]
    )
    older = silver.join(newest, ["city_name", "time"]).where(F.col("run_date") < F.col("newest_run"))
    cells = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.abs(F.col(m) - F.col(f"ref_{m}")).alias("diff"))
            for m in measures
        ]
    )
    long = older.select(
        F.date_diff(F.to_date("time"), F.col("run_date")).cast("int").alias("lead_days"), F.inline(cells)
    )
    return long.groupBy("measure", "lead_days").agg(
        F.count("diff").alias("pairs"),
        F.avg("diff").alias("mean_abs_revision"),
        F.max("diff").alias("max_abs_revision"),
    )


def late_reruns(weather_rows: DataFrame, air_rows: DataFrame) -> DataFrame:
    """Fetches made on a later calendar day than their run date.

    The day filter runs before the aggregate, so only late fetches shuffle.
    """

    def late(rows: DataFrame, feed: str) -> DataFrame:
        picked = rows.select("fetch_id", "run_date", "city_name", "fetched_at", "time").where(
            F.to_date("fetched_at") > F.col("run_date")
        )
        return (
            picked.groupBy("fetch_id", "run_date", "city_name", "fetched_at")
            .agg(F.count_distinct("time").alias("hours"), F.min("time").alias("first_time"))
            .select(
                F.lit(feed).alias("feed"),
                "fetch_id",
                "run_date",
                "city_name",
                F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                F.date_diff(F.to_date("fetched_at"), F.col("run_date")).cast("int").alias("days_late"),
                "hours",
                "first_time",
            )
        )

    return late(weather_rows, "weather_data").unionByName(late(air_rows, "air_quality_data"))


def time_format_check(weather_rows: DataFrame, air_rows: DataFrame) -> DataFrame:
    """Time values that are not well-formed hour stamps, with row and fetch counts."""

    def bad(rows: DataFrame, source: str) -> DataFrame:
        return (
            rows.select("time", "fetch_id")
            .where(~is_hour_stamp("time"))
            .groupBy("time")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("fetch_id").alias("fetches"))
            .select(F.lit(source).alias("source"), "time", "rows", "fetches")
        )

    return bad(weather_rows, "weather_rows").unionByName(bad(air_rows, "air_rows"))
