"""Statistics expressed as Spark aggregate expressions.

Everything here is an ordinary aggregate, so Spark combines partial results on
the map side before any shuffle: a hot city or date only adds partial states.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson's r over the rows where both inputs are non-null.

    Null when fewer than two such rows exist or either side is constant.  The
    co-moment form never divides by zero, so it is safe under ANSI mode, where
    ``corr`` of a constant column raises.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, sxy / denom)


def pair_count(x: str, y: str) -> Column:
    """Rows where both ``x`` and ``y`` are non-null."""
    return F.regr_count(F.col(y), F.col(x))


def null_count(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is zero or null."""
    return F.when(den != 0, num / den)


def relative_improvement(base: Column, other: Column) -> Column:
    """How much lower ``other`` is than ``base``, in percent of ``base``."""
    return safe_ratio(base - other, base) * 100


_ID_OFFSET = 2**63
_ID_SPAN = 10**20
_MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, with no zone.

    Built from the calendar date and the clock fields, so the session time
    zone never shifts or reorders values.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(_MICROS_PER_DAY)
    clock = (F.hour(ts).cast("bigint") * 3600 + F.minute(ts).cast("bigint") * 60) * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return day + clock + seconds


def recency_key(ts: str, tie: str) -> Column:
    """One orderable ``decimal(38,0)`` for "latest ``ts``, then greatest ``tie``".

    Wall-clock microseconds times 10^20, plus the tie-breaker shifted to be
    non-negative.  A single fixed-width key keeps ``max_by`` on Spark's hash
    aggregate; a struct key would force a sort of every input row.
    """
    micros = wall_clock_micros(F.col(ts))
    shifted = F.col(tie).cast("decimal(20,0)") + F.expr(f"CAST('{_ID_OFFSET}' AS DECIMAL(20,0))")
    span = F.expr(f"CAST('{_ID_SPAN}' AS DECIMAL(38,0))")
    return (micros.cast("decimal(38,0)") * span + shifted).cast("decimal(38,0)")
