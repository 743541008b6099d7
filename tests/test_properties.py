"""Properties: reports partition silver, results ignore partitioning, statistics match plain Python."""

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atmora.operators import align, profile, reports
from atmora.sources import tables

SILVER_SCHEMA = (
    "run_date date, time timestamp_ntz, temperature_2m double, relative_humidity_2m bigint, precipitation double, "
    "wind_speed_10m double, wind_direction_10m bigint, city_name string, pm10 double, pm2_5 double, "
    "carbon_monoxide double, nitrogen_dioxide double, ozone double"
)


@pytest.fixture(scope="module")
def silver(spark, odd):
    return align.silver_from_rows(tables.weather_rows(spark, odd), tables.air_rows(spark, odd)).checkpoint(eager=True)


@pytest.mark.parametrize("build", [reports.precipitation_effect, reports.wind_effect, reports.hourly_patterns, reports.temperature_effect])
def test_report_counts_add_up_to_silver_rows(silver, build):
    records = {r["run_date"]: r["count"] for r in silver.groupBy("run_date").count().collect()}
    counted = {r["run_date"]: r["n"] for r in build(silver).groupBy("run_date").agg(F.sum("count").alias("n")).collect()}
    assert counted == records


def test_results_do_not_depend_on_partitioning(spark, silver):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(
                tuple(r)
                for r in reports.wind_effect(silver.repartition(parts), by=("run_date", "city_name")).collect()
            )
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    one, many = run(1), run(13)
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[:3] == b[:3] and a[-1] == b[-1]
        assert all(x == y or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-12)) for x, y in zip(a[3:-1], b[3:-1]))


values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(lambda v: v / 2)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(xs=values, ys=values)
def test_statistics_match_plain_python(spark, xs, ys):
    n = min(len(xs), len(ys))
    xs, ys = xs[:n], ys[:n]
    d = dt.date(2026, 3, 1)
    rows = [(d, dt.datetime(2026, 3, 1), x, None, None, None, None, "X", None, y, None, None, None) for x, y in zip(xs, ys)]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    stats = {r["measure"]: r for r in profile.summary_statistics(df, buckets=3).collect()}
    t = stats["temperature_2m"]
    present = sorted(v for v in xs if v is not None)
    assert t["count"] == len(present) and t["null_count"] == n - len(present)
    if present:
        k = len(present)
        assert [t["q25"], t["q50"], t["q75"]] == [present[int((k - 1) * q + 0.5)] for q in (0.25, 0.5, 0.75)]
        assert math.isclose(t["mean"], sum(present) / k, rel_tol=1e-9, abs_tol=1e-9)
        if k >= 2:
            assert math.isclose(t["std"], float(np.std(present, ddof=1)), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert t["std"] is None
    else:
        assert t["mean"] is None and t["q50"] is None
    [row] = reports.correlations(df, [("r", "temperature_2m", "pm2_5")]).collect()
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    if len(pairs) < 2 or len({p[0] for p in pairs}) < 2 or len({p[1] for p in pairs}) < 2:
        assert row["r"] is None
    else:
        expected = float(np.corrcoef(np.array(pairs).T)[0, 1])
        assert math.isclose(row["r"], expected, rel_tol=1e-9, abs_tol=1e-12)
