"""Document trees, silver write modes and joining more than two feeds."""

import datetime as dt
from atmora.operators import align
from atmora.operators.snapshot import latest_documents
from atmora.plans import layers
from atmora.sources import tables
from atmora.sources.landing import read_landing

# Made-up forecast documents for places whose names need care in file paths.
DOCS = {
    ("2026-03-01", "air_quality_data", "Нова Каховка"): '{"hourly":{"time":["2026-03-01T00:00"],"pm10":[1.5],"pm2_5":[2],"carbon_monoxide":[3],"nitrogen_dioxide":[4],"ozone":[5]}}',
    ("2026-03-01", "air_quality_data", "A+B"): '{"hourly":{"time":["2026-03-01T00:00","2026-03-01T01:00"],"pm10":[1,2],"pm2_5":[null,3],"carbon_monoxide":[3,3],"nitrogen_dioxide":[4,4],"ozone":[5,5]}}',
    ("2026-03-02", "air_quality_data", "Kyiv"): '{"hourly":{"time":["2026-03-02T00:00"],"pm10":[1',
}


def test_silver_append_mode_doubles_a_rerun(spark, small, tmp_path):
    silver = align.silver_from_rows(tables.weather_rows(spark, small), tables.air_rows(spark, small))
    n = silver.count()
    root = str(tmp_path)
    layers.write_silver(silver, root, mode="append")
    layers.write_silver(silver, root, mode="append")
    assert spark.read.parquet(f"{root}/silver").count() == 2 * n
    layers.write_silver(silver, root)
    assert spark.read.parquet(f"{root}/silver").count() == n


def test_third_feed_gets_suffixed_columns(spark):
    keys = "run_date date, city_name string, time string"
    d = dt.date(2026, 3, 1)
    a = spark.createDataFrame([(d, "X", "t1", 1.0), (d, "X", "t2", 2.0)], f"{keys}, ozone double")
    b = spark.createDataFrame([(d, "X", "t1", 10.0)], f"{keys}, ozone double")
    c = spark.createDataFrame([(d, "X", "t1", 100.0), (d, "X", "t1", 200.0)], f"{keys}, ozone double")
    joined = align.join_feeds([a, b, c])
    assert joined.columns == ["run_date", "city_name", "time", "ozone", "ozone_right", "ozone_right_right"]
    assert sorted(tuple(r)[3:] for r in joined.collect()) == [(1.0, 10.0, 100.0), (1.0, 10.0, 200.0)]
    assert align.join_feeds([a]).count() == 2


def test_join_compares_time_strings_exactly(spark):
    keys = "run_date date, city_name string, time string"
    d = dt.date(2026, 3, 1)
    w = spark.createDataFrame([(d, "X", "2026-03-01T05:00", 1.0), (d, "X", "2026-03-01T06:00", 2.0)], f"{keys}, temperature_2m double")
    a = spark.createDataFrame([(d, "X", "2026-03-01T05:00:00", 1.0), (d, "X", "2026-03-01T06:00", 3.0)], f"{keys}, pm2_5 double")
    joined = align.join_feeds([w, a])
    assert [r["time"] for r in joined.collect()] == ["2026-03-01T06:00"]
    bad = spark.createDataFrame([(d, "X", "x", 1.0)], f"{keys}, temperature_2m double")
    bad_a = spark.createDataFrame([(d, "X", "x", 1.0)], f"{keys}, pm2_5 double")
    out = align.join_feeds([bad, bad_a]).select(align.strict_hour_stamp("time"))
    try:
        out.collect()
        raised = False
    except Exception as err:
        raised = "not an hour stamp" in str(err)
    assert raised


def reports_rows(silver):
    from atmora.operators import reports

    return reports.wind_effect(silver).collect()


def test_unmatched_bad_hours_never_reach_the_cast(spark):
    keys = "run_date date, city_name string, time string"
    d = dt.date(2026, 3, 1)
    weather = spark.createDataFrame(
        [(d, "X", "2026-03-01T05:00", 1.0, 50, 0.0, 2.0, 90), (d, "X", "2026-03-01 05:00", 1.0, 50, 0.0, 2.0, 90)],
        f"{keys}, temperature_2m double, relative_humidity_2m bigint, precipitation double, wind_speed_10m double, wind_direction_10m bigint",
    )
    air = spark.createDataFrame(
        [(d, "X", "2026-03-01T05:00", 1.0, 2.0, 3.0, 4.0, 5.0)],
        f"{keys}, pm10 double, pm2_5 double, carbon_monoxide double, nitrogen_dioxide double, ozone double",
    )
    silver = align.to_silver(align.join_feeds([weather, air]))
    # A later join or filter on the hour must not push the cast below the feed join.
    again = silver.join(silver.select("city_name", "time").distinct(), ["city_name", "time"])
    assert again.count() == 1
    assert silver.where(silver["time"].isNotNull()).count() == 1
