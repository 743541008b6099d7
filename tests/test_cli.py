"""The command line runs an analysis and a backfill in the current session."""

import csv
import glob

import pytest

from atmora.__main__ import main


def test_run_writes_an_analysis(spark, small, tmp_path):
    out = str(tmp_path / "wind")
    main(["run", "wind_effect", "--tables", small, "--out", out, "--format", "csv"])
    [path] = glob.glob(f"{out}/*.csv")
    with open(path, encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    assert rows and set(rows[0]) == {"run_date", "wind_category", "avg_pm2_5", "avg_pm10", "avg_ozone", "avg_wind_speed", "count"}


def test_backfill_builds_the_layers(spark, small, tmp_path):
    store = str(tmp_path / "store")
    main(["backfill", "--tables", small, "--store", store, "--first", "2026-03-01", "--last", "2026-03-03"])
    days = {r["run_date"].isoformat() for r in spark.read.parquet(f"{store}/silver").select("run_date").distinct().collect()}
    assert days and days <= {"2026-03-01", "2026-03-02", "2026-03-03"}
    assert glob.glob(f"{store}/gold/wind/run_date=*/*.csv")
