"""The weather/air-quality reports and the findings drawn from them.

Each report derives one category column, groups by it (plus ``by``, which the
pipeline sets to ``run_date`` and the per-city variants to
``run_date, city_name``) and takes means that skip nulls, with a row count that
includes rows with null measures.  Groups are tiny (2 to 24 keys per date), and
every aggregate is partial, so a hot city or date never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmora.columns import TEMP_HUMIDITY_CORRELATIONS, WIND_CORRELATIONS, PROFILE_MEASURES
from atmora.functions.bins import has_precipitation, hour_of_day, temp_category, wind_category
from atmora.functions.stats import pair_count, pearson, relative_improvement

RUN = ("run_date",)
RUN_CITY = ("run_date", "city_name")


def grouped_means(
    silver: DataFrame,
    by: Sequence[str],
    key: tuple[str, Column],
    means: Sequence[tuple[str, str]],
) -> DataFrame:
    """Means of ``means`` (output name, column) and a row count per ``by + key``."""
    key_name, key_expr = key
    return (
        silver.select(*by, key_expr.alias(key_name), *[F.col(c) for c in {c for _, c in means}])
        .groupBy(*by, key_name)
        .agg(*[F.avg(c).cast("double").alias(out) for out, c in means], F.count(F.lit(1)).alias("count"))
    )


PRECIPITATION_MEANS = (
    ("avg_pm2_5", "pm2_5"),
    ("avg_pm10", "pm10"),
    ("avg_ozone", "ozone"),
    ("avg_carbon_monoxide", "carbon_monoxide"),
)
WIND_MEANS = (
    ("avg_pm2_5", "pm2_5"),
    ("avg_pm10", "pm10"),
    ("avg_ozone", "ozone"),
    ("avg_wind_speed", "wind_speed_10m"),
)
HOURLY_MEANS = (
    ("avg_pm2_5", "pm2_5"),
    ("avg_temperature_2m", "temperature_2m"),
    ("avg_wind_speed_10m", "wind_speed_10m"),
    ("avg_relative_humidity_2m", "relative_humidity_2m"),
)
TEMPERATURE_MEANS = (
    ("avg_pm2_5", "pm2_5"),
    ("avg_ozone", "ozone"),
    ("avg_temperature", "temperature_2m"),
)


def precipitation_effect(silver: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Air quality in wet, dry and unknown-precipitation hours."""
    return grouped_means(silver, by, ("has_precipitation", has_precipitation()), PRECIPITATION_MEANS)


def wind_effect(silver: DataFrame, by: Sequence[str] = RUN, null_label: str | None = None) -> DataFrame:
    """Air quality per wind class (closed-right bins at 3, 7 and 12 km/h)."""
    return grouped_means(silver, by, ("wind_category", wind_category(null_label=null_label)), WIND_MEANS)


def hourly_patterns(silver: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """The daily cycle: means per hour of day of the forecast hour."""
    return grouped_means(silver, by, ("hour", hour_of_day()), HOURLY_MEANS)


def temperature_effect(silver: DataFrame, by: Sequence[str] = RUN, null_label: str | None = None) -> DataFrame:
    """Air quality per temperature band (open-right bins at 0, 10, 20 and 30 °C)."""
    return grouped_means(silver, by, ("temp_category", temp_category(null_label=null_label)), TEMPERATURE_MEANS)


REPORT_KEYS = {
    "precipitation": ("has_precipitation", PRECIPITATION_MEANS),
    "wind": ("wind_category", WIND_MEANS),
    "hourly_patterns": ("hour", HOURLY_MEANS),
    "humidity_df": ("temp_category", TEMPERATURE_MEANS),
}


def report_suite(silver: DataFrame, by: Sequence[str] = RUN, materialize=None) -> dict[str, DataFrame]:
    """The four reports from one aggregation pass over silver.

    ``GROUPING SETS`` computes the groups of all four category keys in a
    single partial aggregation; each report is then a filter and projection
    of that (small) result, picked by ``grouping()``.  ``materialize``, when
    given, is applied to the combined result once (e.g. a checkpoint) so that
    using several reports does not repeat the pass.  Returns report name ->
    DataFrame with the same rows and columns as the single-report functions.
    """
    keys = {
        "has_precipitation": has_precipitation(),
        "wind_category": wind_category(),
        "hour": hour_of_day(),
        "temp_category": temp_category(),
    }
    measures = sorted({c for _, means in REPORT_KEYS.values() for _, c in means})
    keyed = silver.select(*by, *[expr.alias(name) for name, expr in keys.items()], *measures)
    sets = [[*by, name] for name in keys]
    combined = keyed.groupingSets(sets, *by, *keys).agg(
        *[F.avg(c).cast("double").alias(f"avg__{c}") for c in measures],
        F.count(F.lit(1)).alias("count"),
        *[F.grouping(name).alias(f"g__{name}") for name in keys],
    )
    if materialize is not None:
        combined = materialize(combined)
    out = {}
    for report, (key, means) in REPORT_KEYS.items():
        out[report] = combined.where(F.col(f"g__{key}") == 0).select(
            *by, key, *[F.col(f"avg__{c}").alias(name) for name, c in means], "count"
        )
    return out


def changed_categories(report: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """The categories of a report whose row count differs between two versions of it.

    run_date, report, category, then count and mean PM2.5 in both; the values
    of a version that lacks the category are null.
    """
    key = REPORT_KEYS[report][0]

    def version(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            "run_date", F.col(key).cast("string").alias("category"), F.col("count").alias(f"{name}_count"), F.col("avg_pm2_5").alias(f"{name}_avg_pm2_5")
        )

    both = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("run_date", "category")]
    return (
        version(old, "old").alias("a").join(version(new, "new").alias("b"), both, "full")
        .where(~F.col("old_count").eqNullSafe(F.col("new_count")))
        .select(
            F.coalesce("a.run_date", "b.run_date").alias("run_date"),
            F.lit(report).alias("report"),
            F.coalesce("a.category", "b.category").alias("category"),
            "old_count",
            "new_count",
            "old_avg_pm2_5",
            "new_avg_pm2_5",
        )
    )


# Particulate threshold levels in μg/m³ (WHO 2021 air-quality guideline, 24-hour means).
PM25_LEVEL = 15.0
PM10_LEVEL = 45.0


def exceedance_hours(
    silver: DataFrame, by: Sequence[str] = RUN_CITY, pm25_level: float = PM25_LEVEL, pm10_level: float = PM10_LEVEL
) -> DataFrame:
    """Forecast hours with particulates above threshold levels, per group.

    hours = rows; pm2_5_hours / pm10_hours = hours strictly above the level;
    pm2_5_share = pm2_5_hours over hours with a known PM2.5 (null if none).
    The levels are compared with hourly values, which flags hours to watch
    rather than measuring compliance with a daily-mean guideline.
    """
    agg = silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("pm2_5") > pm25_level).alias("pm2_5_hours"),
        F.count_if(F.col("pm10") > pm10_level).alias("pm10_hours"),
        F.count("pm2_5").alias("_known"),
    )
    return agg.select(
        *by,
        "hours",
        "pm2_5_hours",
        "pm10_hours",
        F.when(F.col("_known") > 0, F.col("pm2_5_hours") / F.col("_known")).alias("pm2_5_share"),
    )


def rain_improvement(silver: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """How much lower mean PM2.5 is in wet hours than in dry hours, in percent.

    One row per ``by`` group that has both dry and wet hours; the improvement
    is null when the dry mean is zero or either mean is null.
    """
    flag = has_precipitation()
    return (
        silver.select(*by, flag.alias("wet"), "pm2_5")
        .where(F.col("wet").isNotNull())
        .groupBy(*by)
        .agg(
            F.count_if(~F.col("wet")).alias("dry_rows"),
            F.count_if(F.col("wet")).alias("wet_rows"),
            F.avg(F.when(~F.col("wet"), F.col("pm2_5"))).alias("no_rain_pm25"),
            F.avg(F.when(F.col("wet"), F.col("pm2_5"))).alias("with_rain_pm25"),
        )
        .where((F.col("dry_rows") > 0) & (F.col("wet_rows") > 0))
        .select(
            *by,
            "no_rain_pm25",
            "with_rain_pm25",
            relative_improvement(F.col("no_rain_pm25"), F.col("with_rain_pm25")).alias("pm25_improvement"),
        )
    )


def correlations(silver: DataFrame, pairs, by: Sequence[str] = RUN) -> DataFrame:
    """Pearson's r for each (name, x, y) in ``pairs``, pairwise null deletion."""
    return silver.groupBy(*by).agg(*[pearson(x, y).alias(name) for name, x, y in pairs])


def wind_correlations(silver: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    return correlations(silver, WIND_CORRELATIONS, by)


def temp_humidity_correlations(silver: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    return correlations(silver, TEMP_HUMIDITY_CORRELATIONS, by)


def all_correlations(silver: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    return correlations(silver, WIND_CORRELATIONS + TEMP_HUMIDITY_CORRELATIONS, by)


def correlation_matrix(silver: DataFrame, measures: Sequence[str] = PROFILE_MEASURES, by: Sequence[str] = RUN) -> DataFrame:
    """Pearson's r and pair counts for every pair of ``measures``, a before b.

    Each row is unpivoted into one (measure_a, measure_b, x, y) cell per pair
    and aggregated by pair: one compact partial aggregate per pair instead of
    one very wide aggregate whose generated code grows with the square of the
    number of measures.
    """
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1 :]]
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("measure_a"),
                F.lit(b).alias("measure_b"),
                F.col(a).cast("double").alias("x"),
                F.col(b).cast("double").alias("y"),
            )
            for a, b in pairs
        ]
    )
    return (
        silver.select(*by, F.inline(cells))
        .groupBy(*by, "measure_a", "measure_b")
        .agg(pair_count("x", "y").cast("bigint").alias("pairs"), pearson("x", "y").alias("correlation"))
    )


def _extremes(stats: DataFrame, by: Sequence[str], value: str, largest: bool, tolerance: float) -> DataFrame:
    w = Window.partitionBy(*by)
    best = F.max(value).over(w) if largest else F.min(value).over(w)
    return (
        stats.where(F.col(value).isNotNull())
        .withColumn("_best", best)
        .where(F.abs(F.col(value) - F.col("_best")) <= F.abs(F.col("_best")) * F.lit(tolerance))
        .drop("_best")
    )


def peak_hours(patterns: DataFrame, by: Sequence[str] = RUN, tolerance: float = 1e-12) -> DataFrame:
    """Hours whose mean PM2.5 is the largest of their group, ties included.

    ``patterns`` is an hourly report: at most 24 rows per group, so the window
    over the group is small whatever the size of the data behind it.
    """
    return _extremes(patterns, by, "avg_pm2_5", True, tolerance).select(*by, "hour", "avg_pm2_5")


def lowest_hours(patterns: DataFrame, by: Sequence[str] = RUN, tolerance: float = 1e-12) -> DataFrame:
    """Hours whose mean PM2.5 is the smallest of their group, ties included."""
    return _extremes(patterns, by, "avg_pm2_5", False, tolerance).select(*by, "hour", "avg_pm2_5")


def peak_and_lowest_hours(patterns: DataFrame, by: Sequence[str] = RUN_CITY, tolerance: float = 1e-12) -> DataFrame:
    """Both extremes in one table, told apart by ``extreme`` (peak or lowest)."""
    w = Window.partitionBy(*by)
    scored = (
        patterns.where(F.col("avg_pm2_5").isNotNull())
        .withColumn("_hi", F.max("avg_pm2_5").over(w))
        .withColumn("_lo", F.min("avg_pm2_5").over(w))
    )
    tol = F.lit(tolerance)
    is_peak = F.abs(F.col("avg_pm2_5") - F.col("_hi")) <= F.abs(F.col("_hi")) * tol
    is_low = F.abs(F.col("avg_pm2_5") - F.col("_lo")) <= F.abs(F.col("_lo")) * tol
    tags = F.filter(
        F.array(F.when(is_peak, F.lit("peak")), F.when(is_low, F.lit("lowest"))),
        lambda t: t.isNotNull(),
    )
    return scored.select(*by, F.explode(tags).alias("extreme"), "hour", "avg_pm2_5")
