"""Data-quality profile of the silver table.

Per group (run date, optionally city) and measure: counts, nulls, mean,
sample standard deviation, extremes and quartiles, plus table shape, date range
and completeness.

Exact quartiles use the *nearest* rule: the sorted non-null value at zero-based
index ``floor((n - 1) * q + 0.5)``.  They are computed without ranking rows:
values are counted first (a partial aggregate, so repeated readings collapse on
the map side); bucket counts then locate the bucket holding each rank, and only
that bucket's distinct values are ranked.  No window partition holds more than
the buckets of one group or the values of one bucket, and the other statistics
come from the same counts, so the input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmora.columns import PROFILE_MEASURES, SILVER_COLUMNS
from atmora.functions.stats import null_count

QUARTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))

#: Buckets that the distinct values of a measure fall into.
BUCKETS = 256


def measures_long(silver: DataFrame, by: Sequence[str], measures: Sequence[str] = PROFILE_MEASURES) -> DataFrame:
    """One row per input row and measure: ``by``, measure, value (double)."""
    cells = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    )
    return silver.select(*by, F.inline(cells))


def value_counts(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per ``keys`` and value (null values included): a partial aggregate."""
    return long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))


def bucket_bounds(buckets: int) -> Column:
    """Ascending bounds that cut a group's distinct values into about equally many per bucket.

    They come from a quantile sketch, so single extreme values do not crowd the
    others into one bucket.
    """
    if buckets < 2:
        return F.first(F.array().cast("array<double>"))
    return F.sort_array(F.percentile_approx("value", [i / buckets for i in range(1, buckets)]))


def bucket_of(buckets: int) -> Column:
    """The bucket of ``value``: how many of its group's ``bounds`` are not above it, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(buckets.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get("bounds", at + step - 1) <= F.col("value"), at + step).otherwise(at),
    )


def nearest_rank_quartiles(present: DataFrame, groups: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Exact nearest-rank quartiles from value counts, with bounded windows.

    ``present`` holds (keys, value, cnt) for non-null values; ``groups`` holds
    (keys, count, bounds), see ``bucket_bounds``.  Selection runs in two steps so
    that no window partition holds more than a share of the values:

    1. the bounds cut each group's values into buckets; a running sum over the
       bucket counts (one row per bucket) finds the one that holds each
       quartile's rank;
    2. only the values of that bucket are ranked, offset by the count of all
       values below it.

    The result is exact whatever the bounds are.
    """
    keys = list(keys)
    targets = groups.where(F.col("count") > 0).select(
        *keys,
        "bounds",
        F.array(
            *[
                F.struct(F.lit(name).alias("q"), F.floor((F.col("count") - 1) * F.lit(p) + F.lit(0.5)).alias("k"))
                for name, p in QUARTILES
            ]
        ).alias("ranks"),
    )
    tagged = present.join(targets.select(*keys, "bounds"), keys).select(
        *keys, "value", "cnt", bucket_of(buckets).alias("bucket")
    )
    per_bucket = tagged.groupBy(*keys, "bucket").agg(F.sum("cnt").alias("bcnt"))
    upto = F.sum("bcnt").over(
        Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = per_bucket.select(*keys, "bucket", "bcnt", upto.alias("upto"))
    chosen = (
        cum.join(targets.select(*keys, F.explode("ranks").alias("r")), keys)
        .where((F.col("upto") - F.col("bcnt") <= F.col("r.k")) & (F.col("r.k") < F.col("upto")))
        .select(*keys, "bucket", F.col("r.q").alias("q"), F.col("r.k").alias("k"), (F.col("upto") - F.col("bcnt")).alias("below"))
    )
    within = Window.partitionBy(*keys, "q").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tagged.join(chosen, [*keys, "bucket"]).select(
        *keys, "q", "k", "value", (F.col("below") + F.sum("cnt").over(within)).alias("cum")
    )
    picked = ranked.where(F.col("cum") > F.col("k")).groupBy(*keys, "q").agg(F.min("value").alias("v"))
    return picked.groupBy(*keys).agg(
        *[F.min(F.when(F.col("q") == F.lit(name), F.col("v"))).alias(name) for name, _ in QUARTILES]
    )


def summary_from_counts(counts: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """count, null_count, mean, std, min, quartiles and max from value counts.

    Every statistic comes from the table of distinct values and their
    counts, so the data behind it is read once.  Per-group totals are plain
    aggregates; the variance is summed around the mean in a second
    aggregate (the numerically stable two-pass form); quartiles come from
    ``nearest_rank_quartiles``.
    """
    keys = list(keys)
    # The counts feed four aggregates and joins; materialize them once (they
    # are one row per distinct value, far smaller than the data behind them).
    counts = counts.checkpoint(eager=True)
    present_value = F.col("value").isNotNull()
    groups = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(present_value, F.col("cnt"))), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.sum(F.when(~present_value, F.col("cnt"))), F.lit(0)).cast("bigint").alias("null_count"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum(F.when(present_value, F.col("cnt")))).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        bucket_bounds(buckets).alias("bounds"),
    )
    present = counts.where(present_value)
    deviation = F.col("value") - F.col("mean")
    spread = (
        present.join(groups.select(*keys, "mean"), keys)
        .groupBy(*keys)
        .agg(F.sum(F.col("cnt") * deviation * deviation).alias("_ss"))
    )
    quartiles = nearest_rank_quartiles(present, groups, keys, buckets)
    return (
        groups.join(spread, keys, "left")
        .join(quartiles, keys, "left")
        .select(
            *keys,
            "count",
            "null_count",
            F.when(F.col("count") > 0, F.col("mean")).alias("mean"),
            F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"),
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def summary_statistics(
    silver: DataFrame,
    by: Sequence[str] = ("run_date",),
    measures: Sequence[str] = PROFILE_MEASURES,
    buckets: int = BUCKETS,
) -> DataFrame:
    """count, null_count, mean, std, min, q25, q50, q75, max per ``by`` and measure."""
    keys = [*by, "measure"]
    return summary_from_counts(value_counts(measures_long(silver, by, measures), keys), keys, buckets)


def approx_quartiles(
    silver: DataFrame,
    by: Sequence[str] = ("run_date",),
    measures: Sequence[str] = PROFILE_MEASURES,
    accuracy: int = 10000,
) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch, with an exact count.

    The rank error is about ``count / accuracy``; the sketch is a fixed-size
    aggregate buffer per group, so it suits measures with many distinct values.
    """
    keys = [*by, "measure"]
    long = measures_long(silver, by, measures)
    q = long.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", [p for _, p in QUARTILES], accuracy).alias("qs"),
    )
    return q.select(
        *keys,
        "count",
        *[F.col("qs")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)],
    )


def _shape_aggs(columns: Sequence[str]):
    nulls = [null_count(c) for c in columns]
    total = nulls[0]
    for n in nulls[1:]:
        total = total + n
    return total


def table_shape(silver: DataFrame, by: Sequence[str] = ("run_date",)) -> DataFrame:
    """Rows and columns (the silver columns other than the run date)."""
    return silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"), F.lit(len(SILVER_COLUMNS)).cast("int").alias("columns")
    )


def whole_days(first, last):
    """Whole 24-hour periods from ``first`` to ``last``, rounded down."""
    return F.timestamp_diff("DAY", first, last).cast("bigint")


def date_range_days(silver: DataFrame, by: Sequence[str] = ("run_date",)) -> DataFrame:
    return (
        silver.groupBy(*by)
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .withColumn("days", whole_days(F.col("first_time"), F.col("last_time")))
    )


def null_counts(silver: DataFrame, by: Sequence[str] = ("run_date",), columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Nulls per column (NaN is a value, not a null), one row per column."""
    wide = silver.groupBy(*by).agg(*[null_count(c).alias(f"n{i}") for i, c in enumerate(columns)])
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"))
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(*by, F.inline(cells))


def _completeness_cols(records, total_nulls, columns: int):
    cells = records * F.lit(columns)
    pct = (F.lit(1.0) - total_nulls / cells) * 100
    return cells, pct


def completeness(silver: DataFrame, by: Sequence[str] = ("run_date",), columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Null cells and the percentage of filled cells over ``columns``."""
    agg = silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"), _shape_aggs(columns).cast("bigint").alias("total_nulls")
    )
    cells, pct = _completeness_cols(F.col("records"), F.col("total_nulls"), len(columns))
    return agg.select(*by, "records", "total_nulls", cells.cast("bigint").alias("cells"), pct.alias("completeness_pct"))


def data_profile(silver: DataFrame, by: Sequence[str] = ("run_date",)) -> DataFrame:
    """Shape, date range and completeness per run date, in one pass over silver."""
    agg = silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        _shape_aggs(SILVER_COLUMNS).cast("bigint").alias("total_nulls"),
    )
    _, pct = _completeness_cols(F.col("records"), F.col("total_nulls"), len(SILVER_COLUMNS))
    return agg.select(
        *by,
        "records",
        F.lit(len(SILVER_COLUMNS)).cast("int").alias("columns"),
        whole_days(F.col("first_time"), F.col("last_time")).alias("days"),
        "total_nulls",
        pct.alias("completeness_pct"),
    )
