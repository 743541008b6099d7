"""Hour stamps as written by the forecast feeds.

A stamp is ``YYYY-MM-DDTHH:MM`` or ``YYYY-MM-DDTHH:MM:SS`` with ASCII digits,
an upper-case ``T`` and a real calendar date from year 0001 on.  The silver
join compares stamps as strings and only then reads them as time stamps; a
matched stamp in any other form stops the job rather than being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss]"
HOUR_STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


def parse_hour_stamp(col: str | Column) -> Column:
    """The stamp as ``timestamp_ntz``, or null when it is not well formed."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(is_hour_stamp(col), F.to_timestamp_ntz(col, F.lit(STAMP_FORMAT)))


def is_hour_stamp(col: str | Column) -> Column:
    """True when ``col`` is a well-formed hour stamp (false for null)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        col.rlike(HOUR_STAMP_PATTERN)
        & F.try_to_timestamp(col, F.lit(STAMP_FORMAT)).isNotNull()
        & (F.substring(col, 1, 4) != "0000"),
        F.lit(False),
    )


def strict_hour_stamp(col: str | Column, what: str = "time") -> Column:
    """Read a stamp as ``timestamp_ntz``; any other form fails the query."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(
        is_hour_stamp(col),
        F.to_timestamp_ntz(col, F.lit(STAMP_FORMAT)),
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an hour stamp: '"), F.coalesce(col, F.lit("NULL")), F.lit("'")))
    ).cast("timestamp_ntz")


def wall_clock_hour(col: str | Column) -> Column:
    """The time stamp truncated to its hour, as ``timestamp_ntz``.

    Built from the wall-clock fields, so no session time zone is involved.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))
