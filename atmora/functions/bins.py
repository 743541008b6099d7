"""Category columns of the reports.

Binning is a chain of ``CASE WHEN`` tests evaluated in order.  A null input fails
every test and falls into the last label, which is how the reports have always
grouped missing wind speeds and temperatures; ``null_label`` opts out of that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wind classes by wind_speed_10m (km/h); each bound is closed on the right.
WIND_BINS = (
    (3, "Light (0-3 km/h)"),
    (7, "Gentle (3-7 km/h)"),
    (12, "Moderate (7-12 km/h)"),
)
WIND_TOP = "Strong (>12 km/h)"

# Temperature bands by temperature_2m (°C); each bound is open on the right.
TEMPERATURE_BINS = (
    (0, "Below 0°C"),
    (10, "0-10°C"),
    (20, "10-20°C"),
    (30, "20-30°C"),
)
TEMPERATURE_TOP = "Above 30°C"


def bin_label(
    value: Column,
    bins: Sequence[tuple[float, str]],
    top: str,
    *,
    closed_right: bool,
    null_label: str | None = None,
) -> Column:
    """Label ``value`` by the first bound it does not exceed (or stays below)."""
    expr = None
    if null_label is not None:
        expr = F.when(value.isNull(), F.lit(null_label))
    for bound, label in bins:
        test = value <= bound if closed_right else value < bound
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(top))


def wind_category(col: str = "wind_speed_10m", null_label: str | None = None) -> Column:
    return bin_label(F.col(col), WIND_BINS, WIND_TOP, closed_right=True, null_label=null_label)


def temp_category(col: str = "temperature_2m", null_label: str | None = None) -> Column:
    return bin_label(
        F.col(col), TEMPERATURE_BINS, TEMPERATURE_TOP, closed_right=False, null_label=null_label
    )


def has_precipitation(col: str = "precipitation") -> Column:
    """True for wet hours, false for dry ones, null when precipitation is unknown."""
    return F.col(col) > 0


def hour_of_day(col: str = "time") -> Column:
    """Hour 0-23 of a wall-clock time stamp, without any zone conversion."""
    return F.hour(F.col(col)).cast("int")
