"""Joining the feeds of one place and hour into silver rows.

Feeds are joined on run date, place and hour while the hour is still the
string the feed wrote, so ``T05:00`` never meets ``T05:00:00``.  Only matched
hours are kept.  The hour is then read as a ``timestamp_ntz``; a matched hour in
any other form fails the job.  Nulls are kept as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmora.columns import AIR_MEASURES, SILVER_COLUMNS, WEATHER_MEASURES
from atmora.functions.timestamps import strict_hour_stamp
from atmora.operators.snapshot import latest_fetch_rows

JOIN_KEYS = ("run_date", "city_name", "time")


def join_feeds(frames: Sequence[DataFrame], keys: Sequence[str] = JOIN_KEYS, suffix: str = "_right") -> DataFrame:
    """Inner-join any number of feeds left to right on ``keys``.

    A non-key column that already exists on the left gets ``suffix`` (then
    ``suffix`` twice, and so on), so several feeds can carry the same indicator.
    One feed passes through; an empty list is an error.
    """
    if not frames:
        raise ValueError("join_feeds needs at least one feed")
    keys = list(keys)

    def step(left: DataFrame, right: DataFrame) -> DataFrame:
        taken = set(left.columns)
        renamed = []
        for c in right.columns:
            if c in keys:
                renamed.append(F.col(c))
                continue
            name = c
            while name in taken:
                name = name + suffix
            taken.add(name)
            renamed.append(F.col(c).alias(name))
        return left.join(right.select(*renamed), keys, "inner")

    return reduce(step, frames)


def current_weather(weather_rows: DataFrame) -> DataFrame:
    cols = ["run_date", "city_name", "time"] + [n for n, _ in WEATHER_MEASURES]
    return latest_fetch_rows(weather_rows.select(*cols, "fetch_id", "fetched_at")).select(*cols)


def current_air(air_rows: DataFrame) -> DataFrame:
    cols = ["run_date", "city_name", "time"] + [n for n, _ in AIR_MEASURES]
    return latest_fetch_rows(air_rows.select(*cols, "fetch_id", "fetched_at")).select(*cols)


def to_silver(joined: DataFrame) -> DataFrame:
    """Order the joined columns as silver and read ``time`` as a time stamp.

    Columns beyond the two forecast feeds' own follow in the order of the join.

    Only matched hours may be cast: an unmatched malformed hour must not fail
    the job.  The cast therefore leaves through a one-row ``inline``, which
    filters on ``time`` (such as the not-null filters Spark infers for a
    later join on it) cannot cross; filters on the other columns still reach
    the scans.
    """
    others = [c for c in SILVER_COLUMNS if c != "time" and c in joined.columns]
    others += [c for c in joined.columns if c not in ("run_date", *SILVER_COLUMNS)]
    cast = F.inline(F.array(F.struct(strict_hour_stamp("time").alias("time"))))
    return joined.select("run_date", *others, cast).select("run_date", "time", *others)


def merge_feeds(frames: Sequence[DataFrame]) -> DataFrame:
    """Silver rows of any list of feeds (run_date, city_name, time and indicators), with all their indicators.

    An hour that one of the feeds lacks is left out, and an indicator that an
    earlier feed has gets the suffix ``_right``.
    """
    return to_silver(join_feeds(frames))


def silver_from_rows(weather_rows: DataFrame, air_rows: DataFrame) -> DataFrame:
    """Silver rows from flattened feeds: latest fetch per side, joined, cast."""
    return merge_feeds([current_weather(weather_rows), current_air(air_rows)])


def unmatched_rows(weather_rows: DataFrame, air_rows: DataFrame) -> DataFrame:
    """Current rows of either feed that have no partner hour in the other.

    One full outer join on the silver key finds both sides' orphans in a
    single pass; each side is built once.
    """
    keys = list(JOIN_KEYS)
    w = latest_fetch_rows(weather_rows.select(*keys, "fetch_id", "fetched_at")).select(
        *keys, F.col("fetch_id").alias("w_fetch")
    )
    a = latest_fetch_rows(air_rows.select(*keys, "fetch_id", "fetched_at")).select(
        *keys, F.col("fetch_id").alias("a_fetch")
    )
    both = w.join(a, keys, "full_outer").where(F.col("w_fetch").isNull() | F.col("a_fetch").isNull())
    return both.select(
        F.when(F.col("a_fetch").isNull(), F.lit("weather_data")).otherwise(F.lit("air_quality_data")).alias("side"),
        *keys,
        F.coalesce("w_fetch", "a_fetch").alias("fetch_id"),
    )
