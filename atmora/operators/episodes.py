"""Stretches of time in a city's forecast series, and the days its people live by.

A series has one row per city and hour (see ``latest_forecast_series``), so the
windows below hold a city's hours and grow with time, not with the number of
fetches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: WHO 2021 guideline for the 24-hour mean of PM2.5, in μg/m³.
PM25_GUIDELINE = 15.0


def _hour_number(time: str) -> Column:
    """Hours since 1970 by the wall clock, whatever the session's time zone."""
    return F.datediff(F.to_date(time), F.lit(dt.date(1970, 1, 1))) * 24 + F.hour(time)


def pollution_episodes(series: DataFrame, guideline: float = PM25_GUIDELINE, hours: int = 24, least_values: int = 18) -> DataFrame:
    """Unbroken stretches of hours whose trailing mean of PM2.5 is above the guideline, per city.

    The mean covers the ``hours`` that end with an hour and is undefined with
    fewer than ``least_values`` known values.  A missing hour and an undefined
    mean end an episode; days and run dates don't.  Rows at times other than
    full hours are left out, and a mean that equals the guideline but for
    rounding is not above it.
    """
    full = (F.minute("time") == 0) & (F.date_format("time", "ss.SSSSSS") == "00.000000")
    rows = series.where(full).select("city_name", "time", "pm2_5", _hour_number("time").alias("hour"))
    trailing = Window.partitionBy("city_name").orderBy("hour").rangeBetween(1 - hours, 0)
    mean = F.when(F.count("pm2_5").over(trailing) >= least_values, F.avg("pm2_5").over(trailing))
    bad = rows.withColumn("mean", mean).where(F.col("mean") > guideline * (1 + 1e-9))
    # Consecutive hours are all as far ahead of their place in the list of bad hours.
    stretch = F.col("hour") - F.row_number().over(Window.partitionBy("city_name").orderBy("hour"))
    episodes = bad.withColumn("stretch", stretch).groupBy("city_name", "stretch")
    return episodes.agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("hours"), F.max("mean").alias("peak_mean")
    ).drop("stretch")


def local_daily_summary(series: DataFrame, locations: DataFrame) -> DataFrame:
    """Weather and PM2.5 per city and local calendar day.

    Hours move by the fixed offset in the place's timezone (``UTC+02:00``); of
    places that share a name the one with the smallest location_id counts.
    Cities without a place or with a timezone of another form have no rows.
    Nulls are skipped, and days with few hours stay in.
    """
    zones = locations.groupBy("city_name").agg(F.min_by("timezone", "location_id").alias("zone"))
    sign = F.when(F.substring("zone", 4, 1) == "-", -1).otherwise(1)
    minutes = sign * (F.substring("zone", 5, 2).cast("int") * 60 + F.substring("zone", 8, 2).cast("int"))
    zones = zones.where(F.col("zone").rlike(r"^UTC[+-]\d\d:\d\d$")).select("city_name", F.make_dt_interval(mins=minutes).alias("offset"))
    temperature = F.col("temperature_2m")
    return (
        series.join(zones, "city_name")
        .groupBy("city_name", F.to_date(F.col("time") + F.col("offset")).alias("local_date"))
        .agg(
            F.count("*").alias("hours"),
            F.min(temperature).alias("temperature_min"),
            F.max(temperature).alias("temperature_max"),
            F.avg(temperature).alias("temperature_mean"),
            F.sum("precipitation").alias("precipitation_sum"),
            F.count_if(temperature < 0).alias("freezing_hours"),
            F.avg("pm2_5").alias("pm2_5_mean"),
        )
    )
