"""Plan shape: pruned scans, pushed filters, no Python in the data path, partial aggregation."""

import pytest
from pyspark.sql import functions as F
from atmora.operators import align, reports, snapshot
from atmora.plans import jobs
from atmora.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.wind_effect, jobs.summary_statistics, jobs.correlations_by_city, jobs.latest_snapshot, jobs.document_quarantine, jobs.hourly_indicators_long],
    ids=lambda j: j.__name__,
)
def test_no_python_in_data_path(spark, small, job):
    text = plan(job(spark, small))
    assert not any(node in text for node in PYTHON_NODES), text


def test_report_scan_reads_only_needed_columns(spark, small):
    text = plan(jobs.wind_effect(spark, small))
    weather_schema = [line for line in text.split("\n") if "weather_rows" in line]
    assert weather_schema
    assert all("wind_direction_10m" not in line for line in weather_schema)


def test_backfill_filter_reaches_the_scan(spark, small):
    fetches = tables.fetches(spark, small).where(F.col("run_date").between(F.lit("2026-03-02").cast("date"), F.lit("2026-03-04").cast("date")))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(snapshot.latest_documents(fetches))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in text.split("\n") if "PushedFilters" in line]
    assert pushed and all("GreaterThanOrEqual(run_date,2026-03-02)" in line for line in pushed)
    assert all("LessThanOrEqual(run_date,2026-03-04)" in line for line in pushed)


def test_latest_fetch_uses_partial_hash_aggregation(spark, small):
    text = plan(snapshot.latest_fetch_rows(tables.weather_rows(spark, small)))
    assert "partial_max_by" in text
    assert "SortAggregate" not in text


def test_rows_of_superseded_fetches_are_not_shuffled(spark, small):
    # As with tables whose latest fetches are too many to be taken for small.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(snapshot.latest_fetch_rows(tables.weather_rows(spark, small)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in text.split("\n") if "Exchange hashpartitioning(" in line]
    # One for the latest fetch of each place, one for the hours of those fetches.
    assert len(exchanges) == 2, text


def test_feed_join_reuses_the_dedup_partitioning(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        silver = align.silver_from_rows(tables.weather_rows(spark, small), tables.air_rows(spark, small))
        text = plan(reports.wind_effect(silver))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in text.split("\n") if "Exchange hashpartitioning(run_date" in line and "time" in line]
    assert len(exchanges) == 2  # one per feed, none added for the join itself
