"""Stored layers: landing is append-only, dates are replaced, reports are sorted CSV."""

import csv
import datetime as dt
import glob
import uuid

import pytest
from pyspark.sql import functions as F

from atmora.columns import AIR_MEASURES, SILVER_SCHEMA, WEATHER_MEASURES
from atmora.operators import align, reports
from atmora.plans import jobs, layers
from atmora.sources import landing, tables
from support import duckdb_rows

SILVER_TYPES = [column.split() for column in SILVER_SCHEMA.split(", ")]


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / f"store-{uuid.uuid4().hex[:6]}")


def test_landing_is_append_only_and_fails_after_write(spark, small, root):
    fetches = tables.fetches(spark, small)
    path = f"{root}/landing"
    with pytest.raises(landing.RejectedResponses) as failed:
        landing.land_or_fail(fetches, path)
    first = failed.value.landed.count()
    rejected = {(r["feed"], r["status_code"]): r["responses"] for r in failed.value.rejected.collect()}
    assert rejected and all(code != 200 for _, code in rejected)
    again = landing.land(fetches, path)
    assert again.count() == first
    assert landing.read_landing(spark, path).count() == first
    ok = fetches.where(F.col("status_code") == 200).select("fetch_id").distinct().count()
    assert first == ok


def test_silver_rerun_replaces_the_date(spark, small, root):
    silver = align.silver_from_rows(tables.weather_rows(spark, small), tables.air_rows(spark, small))
    n = layers.write_silver(silver, root).count()
    assert layers.write_silver(silver, root).count() == n
    one_date = silver.agg(F.min("run_date")).first()[0]
    fewer = silver.where((F.col("run_date") != one_date) | (F.hour("time") < 12))
    layers.write_silver(fewer, root)
    stored = spark.read.parquet(f"{root}/silver")
    assert stored.count() == fewer.count()


def test_reports_are_sorted_utf8_csv_with_header(spark, odd, root):
    silver = align.silver_from_rows(tables.weather_rows(spark, odd), tables.air_rows(spark, odd))
    written = {(r["run_date"], r["report"]): r["rows"] for r in layers.write_reports(silver, root).collect()}
    assert {rep for _, rep in written} == {"precipitation", "wind", "hourly_patterns", "humidity_df"}
    day = sorted({d for d, _ in written})[0]
    folder = f"{root}/gold/precipitation/run_date={day}"
    [path] = glob.glob(f"{folder}/*.csv")
    with open(path, encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["has_precipitation", "avg_pm2_5", "avg_pm10", "avg_ozone", "avg_carbon_monoxide", "count"]
    flags = [r[0] for r in rows[1:]]
    order = {"": 0, "false": 1, "true": 2}
    assert flags == sorted(flags, key=order.__getitem__)
    assert len(rows) - 1 == written[(day, "precipitation")]
    for report, col in (("wind", "avg_wind_speed"), ("humidity_df", "avg_temperature"), ("hourly_patterns", "hour")):
        [path] = glob.glob(f"{root}/gold/{report}/run_date={day}/*.csv")
        with open(path, encoding="utf-8") as fh:
            data = list(csv.DictReader(fh))
        keys = [float(r[col]) if r[col] else float("-inf") for r in data]
        assert keys == sorted(keys)
    [path] = glob.glob(f"{root}/gold/humidity_df/run_date={day}/*.csv")
    assert "°C" in open(path, encoding="utf-8").read()


def test_feed_coverage_counts(spark, small):
    got = [tuple(r) for r in jobs.feed_coverage(spark, small).collect()]
    _, active = duckdb_rows("SELECT count(*) FROM locations WHERE active", small)
    requested = active[0][0]
    assert got and all(r[2] == requested for r in got)
    assert all(r[2] >= r[3] >= r[4] >= r[5] for r in got)
    _, dates = duckdb_rows("SELECT count(DISTINCT run_date) FROM fetches", small)
    assert len(got) == dates[0][0] * 2
    _, responded = duckdb_rows(
        """SELECT run_date, feed, count(DISTINCT location_id) FROM fetches
           WHERE location_id IN (SELECT location_id FROM locations WHERE active) GROUP BY ALL""",
        small,
    )
    expected = {(d, f): n for d, f, n in responded}
    assert {(r[0], r[1]): r[3] for r in got if r[3]} == expected


def test_a_rebuilt_date_without_rows_is_emptied(spark, small, tmp_path):
    """The second run's tables lack one date's air rows, so silver and its reports have none for it."""
    import shutil

    from atmora.plans import jobs

    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(f"{small}/weather_rows.parquet", folder / "weather_rows.parquet")
    air = spark.read.parquet(f"{small}/air_rows.parquet")
    day = air.agg({"run_date": "min"}).first()[0]
    air.write.parquet(str(folder / "air_rows.parquet"))
    assert jobs.silver_merge(spark, str(folder)).where(f"run_date = '{day}'").count() > 0
    air.where(f"run_date != '{day}'").write.mode("overwrite").parquet(str(folder / "air_rows.parquet"))
    assert jobs.silver_merge(spark, str(folder)).where(f"run_date = '{day}'").count() == 0
    assert jobs.gold_reports(spark, str(folder)).where(f"run_date = '{day}'").count() == 0


def test_any_list_of_feeds_merges_with_all_indicators(spark, root):
    # Made-up hours of three feeds.
    day, hour = dt.date(2026, 3, 2), "2026-03-02T0%d:00"
    keys = "run_date date, city_name string, time string, "
    weather = spark.createDataFrame([(day, "A", hour % i, float(i)) for i in range(4)], keys + "temperature_2m double")
    pollen = spark.createDataFrame([(day, "A", hour % i, i, None) for i in range(1, 6)], keys + "birch int, temperature_2m double")
    air = spark.createDataFrame([(day, "A", hour % i, float(i)) for i in range(2, 9)], keys + "pm10 double")
    silver = layers.write_silver(align.merge_feeds([weather, pollen, air]), root)
    assert silver.columns == ["run_date", "time", "temperature_2m", "city_name", "pm10", "birch", "temperature_2m_right"]
    assert sorted(r["birch"] for r in silver.collect()) == [2, 3]
    assert align.merge_feeds([weather]).count() == 4
    with pytest.raises(ValueError):
        align.merge_feeds([])


def _silver_rows(spark, *rows):
    """Made-up silver rows: (city, day of the first hour, hours, changed columns)."""
    day = dt.date(2026, 3, 1)
    good = dict.fromkeys([n for n, _ in (*WEATHER_MEASURES, *AIR_MEASURES)], 1)
    out = []
    for city, first, hours, changes in rows:
        for h in range(hours):
            time = dt.datetime(2026, 3, first) + dt.timedelta(hours=h)
            cells = {**good, **changes, "run_date": day, "time": time, "city_name": city}
            out.append(tuple(float(v) if t == "double" and v is not None else v for v, t in ((cells[n], t) for n, t in SILVER_TYPES)))
    return spark.createDataFrame(out, SILVER_SCHEMA)


def test_reports_leave_out_places_that_fail(spark, root):
    nan = float("nan")
    silver = _silver_rows(
        spark,
        ("whole", 1, 48, {}),
        ("short", 1, 23, {}),
        ("later", 2, 24, {}),
        ("empty", 1, 24, {"ozone": None}),
        ("damp", 1, 24, {"relative_humidity_2m": 101}),
        ("nan", 1, 24, {"temperature_2m": nan}),
    )
    dates = [dt.date(2026, 3, 1)]
    found = {r.city_name: tuple(r)[2:] for r in layers.report_passed(silver, root, dates).collect()}
    assert found == {
        "whole": (24, 0, 0, True),
        "short": (23, 0, 0, False),
        "later": (0, 0, 0, False),
        "empty": (24, 1, 0, False),
        "damp": (24, 0, 24, False),
        "nan": (24, 0, 24, False),
    }
    assert spark.read.parquet(f"{root}/silver_quarantine").count() == 23 + 4 * 24
    assert layers.read_report(spark, root, "wind").agg(F.sum("count")).first()[0] == 48

    # Once all places pass, a rerun leaves nothing in quarantine.
    layers.report_passed(silver.where("city_name = 'whole'"), root, dates)
    assert layers.read_written(spark, f"{root}/silver_quarantine", SILVER_SCHEMA).count() == 0
    # And once none does, the date has no reports.
    assert layers.report_passed(silver.where("city_name = 'short'"), root, dates).count() == 1
    assert layers.read_report(spark, root, "wind").count() == 0


def test_restating_replaces_only_the_named_reports(spark, root):
    silver = _silver_rows(spark, ("a", 1, 24, {}), ("b", 1, 24, {"wind_speed_10m": None, "pm2_5": 3}))
    dates = [dt.date(2026, 3, 1)]
    layers.write_reports(silver, root, dates)
    files = {name: set(glob.glob(f"{root}/gold/{name}/run_date=*/*.csv")) for name, _, _ in layers.REPORTS}
    restated = {"wind": reports.wind_effect(silver, null_label="Unknown")}
    changed = [tuple(r) for r in layers.restate_reports(restated, root, dates).collect()]
    assert sorted(changed, key=lambda r: r[2]) == [
        (dates[0], "wind", "Strong (>12 km/h)", 24, None, 3.0, None),
        (dates[0], "wind", "Unknown", None, 24, None, 3.0),
    ]
    after = {name: set(glob.glob(f"{root}/gold/{name}/run_date=*/*.csv")) for name, _, _ in layers.REPORTS}
    assert {name for name in files if files[name] != after[name]} == {"wind"}
    assert {r.wind_category for r in layers.read_report(spark, root, "wind").collect()} == {"Light (0-3 km/h)", "Unknown"}
    assert layers.restate_reports(restated, root, dates).count() == 0
