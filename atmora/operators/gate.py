"""Which places' forecasts are fit to report on.

Each place of a run date is judged by its silver rows as a whole: do they cover
the run date, does every measure have values, and can all values occur?  One
partial aggregate answers all three, so a place with many rows costs one row
per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmora.columns import AIR_MEASURES, WEATHER_MEASURES

MEASURES = tuple(name for name, _ in (*WEATHER_MEASURES, *AIR_MEASURES))

#: The least and greatest value that a measure can have; None leaves a side open.
POSSIBLE = {
    "relative_humidity_2m": (0, 100),
    "wind_direction_10m": (0, 360),
    "precipitation": (0, None),
    "wind_speed_10m": (0, None),
    **{name: (0, None) for name, _ in AIR_MEASURES},
}


def impossible(measure: str) -> Column:
    """True for a value that ``measure`` cannot have, NaN included; never true for a null."""
    value = F.col(measure)
    low, high = POSSIBLE.get(measure, (None, None))
    tests = [F.isnan(value.cast("double"))]
    if low is not None:
        tests.append(value < low)
    if high is not None:
        tests.append(value > high)
    return reduce(Column.__or__, tests)


def judge(silver: DataFrame, by: Sequence[str] = ("run_date", "city_name")) -> DataFrame:
    """One row per ``by`` with the findings and ``passed``.

    run_day_hours counts the different hours of day on the run date itself,
    empty_measures the measures that are null in every row, and
    impossible_values the cells whose value cannot occur.  A group passes with
    all 24 hours and neither of the others.
    """
    # A bit per hour of day, so that counting different hours needs no second shuffle.
    hour = F.when(F.to_date("time") == F.col("run_date"), F.expr("shiftleft(1, hour(time))"))
    empty = reduce(add, [(F.count(m) == 0).cast("int") for m in MEASURES])
    wrong = reduce(add, [F.count_if(impossible(m)) for m in MEASURES])
    found = silver.groupBy(*by).agg(
        F.coalesce(F.bit_count(F.bit_or(hour)), F.lit(0)).cast("int").alias("run_day_hours"),
        empty.alias("empty_measures"),
        wrong.alias("impossible_values"),
    )
    passed = (F.col("run_day_hours") == 24) & (F.col("empty_measures") == 0) & (F.col("impossible_values") == 0)
    return found.withColumn("passed", passed)
