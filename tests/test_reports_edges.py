"""Report semantics on a hand-sized table: bin edges, nulls, ties and empty input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from atmora.columns import SILVER_COLUMNS
from atmora.operators import profile, reports

D = dt.date(2026, 3, 1)
SILVER_SCHEMA = (
    "run_date date, time timestamp_ntz, temperature_2m double, relative_humidity_2m bigint, precipitation double, "
    "wind_speed_10m double, wind_direction_10m bigint, city_name string, pm10 double, pm2_5 double, "
    "carbon_monoxide double, nitrogen_dioxide double, ozone double"
)
# hour, temperature, precipitation, wind speed, pm2.5
EDGE_ROWS = [
    (0, -0.1, 0.0, 3.0, 10.0),
    (1, 0.0, 0.0, 3.1, 30.0),
    (2, 10.0, 0.1, 7.0, 5.0),
    (3, 20.0, 2.0, 12.0, 15.0),
    (4, 30.0, None, 12.1, 30.0),
    (5, None, 0.0, None, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        (D, dt.datetime(2026, 3, 1, h), t, 50, p, w, 180, "Kyiv", 20.0, pm, 100.0, 10.0, 40.0)
        for h, t, p, w, pm in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def as_map(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_precipitation_groups_null_apart(edge):
    got = as_map(reports.precipitation_effect(edge), "has_precipitation", "avg_pm2_5", "count")
    assert got == {None: (30.0, 1), False: (20.0, 3), True: (10.0, 2)}


def test_wind_bins_closed_right_and_null_is_strong(edge):
    got = as_map(reports.wind_effect(edge), "wind_category", "avg_pm2_5", "count")
    assert got == {
        "Light (0-3 km/h)": (10.0, 1),
        "Gentle (3-7 km/h)": (17.5, 2),
        "Moderate (7-12 km/h)": (15.0, 1),
        "Strong (>12 km/h)": (30.0, 2),
    }


def test_temperature_bins_open_right_and_null_is_hot(edge):
    got = as_map(reports.temperature_effect(edge), "temp_category", "count")
    assert got == {"Below 0°C": (1,), "0-10°C": (1,), "10-20°C": (1,), "20-30°C": (1,), "Above 30°C": (2,)}


def test_null_label_is_opt_in(edge):
    got = as_map(reports.wind_effect(edge, null_label="Unknown"), "wind_category", "count")
    assert got["Unknown"] == (1,) and got["Strong (>12 km/h)"] == (1,)


def test_rain_improvement(edge):
    [row] = reports.rain_improvement(edge).collect()
    assert row["pm25_improvement"] == pytest.approx(50.0)


def test_rain_improvement_needs_both_groups_and_nonzero_dry_mean(spark, edge):
    dry_only = edge.where(F.col("precipitation") == 0)
    assert reports.rain_improvement(dry_only).count() == 0
    zero = edge.withColumn("pm2_5", F.when(F.col("precipitation") > 0, F.lit(3.0)).otherwise(F.lit(0.0)))
    [row] = reports.rain_improvement(zero).collect()
    assert row["no_rain_pm25"] == 0.0 and row["pm25_improvement"] is None


def test_peak_and_lowest_hours_keep_ties(edge):
    patterns = reports.hourly_patterns(edge)
    assert sorted(r["hour"] for r in reports.peak_hours(patterns).collect()) == [1, 4]
    assert [r["hour"] for r in reports.lowest_hours(patterns).collect()] == [2]
    both = reports.peak_and_lowest_hours(patterns, by=("run_date",)).collect()
    assert sorted((r["extreme"], r["hour"]) for r in both) == [("lowest", 2), ("peak", 1), ("peak", 4)]


def test_extremes_of_empty_input_are_empty(spark, edge):
    empty = edge.where(F.lit(False))
    assert reports.peak_hours(reports.hourly_patterns(empty)).count() == 0
    assert reports.precipitation_effect(empty).count() == 0


def test_correlation_null_when_constant_or_single(spark, edge):
    const = edge.withColumn("pm2_5", F.lit(7.0))
    [row] = reports.wind_correlations(const).collect()
    assert row["wind_pm25_correlation"] is None
    single = edge.where(F.col("time") == dt.datetime(2026, 3, 1, 0))
    [row] = reports.wind_correlations(single).collect()
    assert row["wind_pm25_correlation"] is None and row["wind_pm10_correlation"] is None


def test_correlation_uses_pairwise_deletion(spark, edge):
    import numpy as np

    [row] = reports.wind_correlations(edge).collect()
    pairs = [(w, p) for _, _, _, w, p in EDGE_ROWS if w is not None and p is not None]
    expected = np.corrcoef(np.array(pairs).T)[0, 1]
    assert row["wind_pm25_correlation"] == pytest.approx(expected)


def test_summary_statistics_of_pm25(edge):
    stats = {r["measure"]: r for r in profile.summary_statistics(edge).collect()}
    s = stats["pm2_5"]
    assert (s["count"], s["null_count"], s["min"], s["max"]) == (5, 1, 5.0, 30.0)
    assert s["mean"] == pytest.approx(18.0)
    assert s["std"] == pytest.approx(11.510864, abs=1e-6)
    assert (s["q25"], s["q50"], s["q75"]) == (10.0, 15.0, 30.0)


def test_nearest_rank_quartiles(spark):
    rows = [(D, dt.datetime(2026, 3, 1, h), float(v), None, None, None, None, "X", None, None, None, None, None) for h, v in enumerate([1, 2, 3, 4])]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    stats = {r["measure"]: r for r in profile.summary_statistics(df).collect()}
    t = stats["temperature_2m"]
    assert (t["q25"], t["q50"], t["q75"]) == (2.0, 3.0, 3.0)
    p = stats["pm2_5"]
    assert p["count"] == 0 and p["null_count"] == 4
    assert all(p[c] is None for c in ("mean", "std", "min", "q25", "q50", "q75", "max"))


def test_completeness_counts_all_twelve_columns(edge):
    [row] = profile.completeness(edge).collect()
    assert row["total_nulls"] == 4  # one precipitation, then temperature, wind and pm2.5 of hour 5
    assert row["cells"] == 6 * len(SILVER_COLUMNS)
    assert row["completeness_pct"] == pytest.approx((1 - 4 / 72) * 100)


def test_date_range_counts_whole_days(spark):
    times = [dt.datetime(2026, 3, 1, 23), dt.datetime(2026, 3, 3, 1)]
    rows = [(D, t, None, None, None, None, None, "X", None, None, None, None, None) for t in times]
    [row] = profile.date_range_days(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()
    assert row["days"] == 1
    times = [dt.datetime(2026, 3, 1, 23), dt.datetime(2026, 3, 2, 22)]
    rows = [(D, t, None, None, None, None, None, "X", None, None, None, None, None) for t in times]
    [row] = profile.date_range_days(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()
    assert row["days"] == 0


@pytest.mark.parametrize("buckets", [1, 2, 3, 4096])
def test_quartiles_do_not_depend_on_bucketing(spark, buckets):
    import random

    rng = random.Random(7)
    values = [round(rng.gauss(20, 8), 1) for _ in range(400)] + [5.0] * 50 + [None] * 9
    rows = [(D, dt.datetime(2026, 3, 1), v, None, None, None, None, "X", None, None, None, None, None) for v in values]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    stats = {r["measure"]: r for r in profile.summary_statistics(df, buckets=buckets).collect()}
    t = stats["temperature_2m"]
    present = sorted(v for v in values if v is not None)
    n = len(present)
    for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert t[name] == present[int((n - 1) * q + 0.5)]
    assert (t["count"], t["null_count"], t["min"], t["max"]) == (n, 9, present[0], present[-1])


def test_report_suite_equals_single_reports(spark, odd):
    from atmora.operators import align
    from atmora.sources import tables
    from support import rows_match

    silver = align.silver_from_rows(tables.weather_rows(spark, odd), tables.air_rows(spark, odd))
    for by in (("run_date",), ("run_date", "city_name")):
        suite = reports.report_suite(silver, by)
        singles = {
            "precipitation": reports.precipitation_effect(silver, by),
            "wind": reports.wind_effect(silver, by),
            "hourly_patterns": reports.hourly_patterns(silver, by),
            "humidity_df": reports.temperature_effect(silver, by),
        }
        for name, single in singles.items():
            assert suite[name].columns == single.columns
            assert suite[name].dtypes == single.dtypes
            assert rows_match([tuple(r) for r in suite[name].collect()], [tuple(r) for r in single.collect()]) == []


def test_exceedance_hours_are_strictly_above_the_level(edge):
    [row] = reports.exceedance_hours(edge).collect()
    # pm2_5 of the edge hours: 10, 30, 5, 15, 30, null -> two hours above 15 out of five known
    assert (row["hours"], row["pm2_5_hours"], row["pm10_hours"]) == (6, 2, 0)
    assert row["pm2_5_share"] == pytest.approx(0.4)


def test_an_extreme_value_leaves_the_buckets_even(spark):
    values = spark.createDataFrame([(float(v),) for v in [*range(2000), 10**15]], "value double")
    bounds = values.agg(profile.bucket_bounds(profile.BUCKETS).alias("bounds"))
    sizes = values.join(bounds).groupBy(profile.bucket_of(profile.BUCKETS).alias("bucket")).count().collect()
    assert len(sizes) == profile.BUCKETS
    assert max(r["count"] for r in sizes) <= 2 * 2001 / profile.BUCKETS
