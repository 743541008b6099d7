"""Named analyses over a folder of project tables.

Each function takes a SparkSession and the folder holding the tables
(``locations``, ``feeds``, ``fetches``, ``weather_rows``, ``air_rows``) and
returns a DataFrame.  Functions that also write a layer write it under the
session's store root (see ``atmora.session.store_root``), in a sub-folder per
analysis and input folder, and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmora.errors import RunFailed
from atmora.feeds import load_feed_specs
from atmora.operators import align, episodes, flatten, forecasts, polling, profile, regression, reports, requests, snapshot
from atmora.plans import layers, pipeline
from atmora.session import store_root
from atmora.sources import http, tables
from atmora.streaming import refresh

BY_CITY = ("run_date", "city_name")


def _rows_of(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The rows that ``job`` leaves behind, whether or not it fails after its writes.

    The job itself, which tells its caller of the failure, is the attribute ``job``.
    """

    @wraps(job)
    def rows(spark: SparkSession, d: str) -> DataFrame:
        try:
            return job(spark, d)
        except RunFailed as failed:
            return failed.result

    rows.job = job
    return rows


def _store(spark: SparkSession, name: str, tables_dir: str) -> str:
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{store_root(spark)}/{name}/{tag}"


def _silver(spark: SparkSession, d: str) -> DataFrame:
    return align.silver_from_rows(tables.weather_rows(spark, d), tables.air_rows(spark, d))


def _row_dates(spark: SparkSession, d: str) -> list:
    """Run dates of the flattened rows; one that yields no silver is emptied in the store."""
    return layers.run_dates(tables.weather_rows(spark, d), tables.air_rows(spark, d))


def _specs(spark: SparkSession, d: str):
    return load_feed_specs(tables.feeds(spark, d))


# Silver and the pooled reports -------------------------------------------------


def silver_merge(spark: SparkSession, d: str) -> DataFrame:
    """Silver rows from the flattened feeds, written by run date and read back."""
    return layers.write_silver(_silver(spark, d), _store(spark, "silver_merge", d), _row_dates(spark, d))


def precipitation_effect(spark: SparkSession, d: str) -> DataFrame:
    return reports.precipitation_effect(_silver(spark, d))


def wind_effect(spark: SparkSession, d: str) -> DataFrame:
    return reports.wind_effect(_silver(spark, d))


def hourly_patterns(spark: SparkSession, d: str) -> DataFrame:
    return reports.hourly_patterns(_silver(spark, d))


def temperature_effect(spark: SparkSession, d: str) -> DataFrame:
    return reports.temperature_effect(_silver(spark, d))


def rain_improvement(spark: SparkSession, d: str) -> DataFrame:
    return reports.rain_improvement(_silver(spark, d))


def wind_correlations(spark: SparkSession, d: str) -> DataFrame:
    return reports.wind_correlations(_silver(spark, d))


def temp_humidity_correlations(spark: SparkSession, d: str) -> DataFrame:
    return reports.temp_humidity_correlations(_silver(spark, d))


def peak_hour(spark: SparkSession, d: str) -> DataFrame:
    return reports.peak_hours(reports.hourly_patterns(_silver(spark, d)))


def lowest_hour(spark: SparkSession, d: str) -> DataFrame:
    return reports.lowest_hours(reports.hourly_patterns(_silver(spark, d)))


def measure_correlation_matrix(spark: SparkSession, d: str) -> DataFrame:
    return reports.correlation_matrix(_silver(spark, d))


def gold_reports(spark: SparkSession, d: str) -> DataFrame:
    """Write the four CSV reports per run date; rows written per date and report.

    Silver is stored first, so the four reports read it instead of each
    recomputing the feed join.
    """
    root = _store(spark, "gold_reports", d)
    dates = _row_dates(spark, d)
    return layers.write_reports(layers.write_silver(_silver(spark, d), root, dates), root, dates)


def quality_gate(spark: SparkSession, d: str) -> DataFrame:
    """Verdict per run date and city; the four reports leave out cities with gaps or impossible values."""
    root = _store(spark, "quality_gate", d)
    dates = _row_dates(spark, d)
    return layers.report_passed(layers.write_silver(_silver(spark, d), root, dates), root, dates)


def report_restatement(spark: SparkSession, d: str) -> DataFrame:
    """What changes in the published reports once unknown wind and temperature get a category of their own.

    Publishes the reports under the old rule, which counts unknown values in the
    top class, then replaces the two that the new rule affects.
    """
    root = _store(spark, "report_restatement", d)
    dates = _row_dates(spark, d)
    silver = layers.write_silver(_silver(spark, d), root, dates)
    layers.write_reports(silver, root, dates)
    restated = {
        "wind": reports.wind_effect(silver, null_label="Unknown"),
        "humidity_df": reports.temperature_effect(silver, null_label="Unknown"),
    }
    return layers.restate_reports(restated, root, dates)


# Per-city reports ---------------------------------------------------------------


def precipitation_effect_by_city(spark: SparkSession, d: str) -> DataFrame:
    return reports.precipitation_effect(_silver(spark, d), BY_CITY)


def wind_effect_by_city(spark: SparkSession, d: str) -> DataFrame:
    return reports.wind_effect(_silver(spark, d), BY_CITY)


def hourly_patterns_by_city(spark: SparkSession, d: str) -> DataFrame:
    return reports.hourly_patterns(_silver(spark, d), BY_CITY)


def temperature_effect_by_city(spark: SparkSession, d: str) -> DataFrame:
    return reports.temperature_effect(_silver(spark, d), BY_CITY)


def rain_improvement_by_city(spark: SparkSession, d: str) -> DataFrame:
    return reports.rain_improvement(_silver(spark, d), BY_CITY)


def correlations_by_city(spark: SparkSession, d: str) -> DataFrame:
    return reports.all_correlations(_silver(spark, d), BY_CITY)


def exceedance_hours(spark: SparkSession, d: str) -> DataFrame:
    return reports.exceedance_hours(_silver(spark, d))


def peak_hours_by_city(spark: SparkSession, d: str) -> DataFrame:
    return reports.peak_and_lowest_hours(reports.hourly_patterns(_silver(spark, d), BY_CITY), BY_CITY)


# Profile --------------------------------------------------------------------------


def summary_statistics(spark: SparkSession, d: str) -> DataFrame:
    return profile.summary_statistics(_silver(spark, d))


def approx_quartiles(spark: SparkSession, d: str) -> DataFrame:
    return profile.approx_quartiles(_silver(spark, d))


def city_profile(spark: SparkSession, d: str) -> DataFrame:
    return profile.summary_statistics(_silver(spark, d), BY_CITY)


def table_shape(spark: SparkSession, d: str) -> DataFrame:
    return profile.table_shape(_silver(spark, d))


def date_range_days(spark: SparkSession, d: str) -> DataFrame:
    return profile.date_range_days(_silver(spark, d))


def null_counts(spark: SparkSession, d: str) -> DataFrame:
    return profile.null_counts(_silver(spark, d))


def completeness(spark: SparkSession, d: str) -> DataFrame:
    return profile.completeness(_silver(spark, d)).drop("records")


def completeness_by_city(spark: SparkSession, d: str) -> DataFrame:
    return profile.completeness(_silver(spark, d), BY_CITY).drop("cells")


def data_profile(spark: SparkSession, d: str) -> DataFrame:
    """The profile per run date, written with the measure statistics beside it."""
    root = _store(spark, "data_profile", d)
    silver = layers.write_silver(_silver(spark, d), root, _row_dates(spark, d))
    layers.write_by_date(profile.summary_statistics(silver), f"{root}/profile/summary_statistics")
    built = profile.data_profile(silver)
    layers.write_by_date(built, f"{root}/profile/data_profile")
    dates = silver.select("run_date").distinct()
    return (
        layers.read_written(spark, f"{root}/profile/data_profile", built.schema)
        .join(dates, "run_date", "left_semi")
        .select("run_date", "records", "columns", "days", "total_nulls", "completeness_pct")
    )


def pm25_weather_regression(spark: SparkSession, d: str) -> DataFrame:
    return regression.linear_fit(_silver(spark, d))


# Forecasts across run dates and feed checks ---------------------------------------


def latest_forecast_series(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.latest_forecast_series(_silver(spark, d))


def pollution_episodes(spark: SparkSession, d: str) -> DataFrame:
    """Episodes of bad air per city: unbroken hours with a 24-hour mean of PM2.5 above the WHO guideline."""
    return episodes.pollution_episodes(forecasts.latest_forecast_series(_silver(spark, d)))


def local_daily_summary(spark: SparkSession, d: str) -> DataFrame:
    """Weather and PM2.5 per city and local calendar day, for those who plan by them."""
    return episodes.local_daily_summary(forecasts.latest_forecast_series(_silver(spark, d)), tables.locations(spark, d))


def forecast_revision_spread(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.forecast_revision_spread(_silver(spark, d))


def forecast_lead_error(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.forecast_lead_error(_silver(spark, d))


def late_reruns(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.late_reruns(tables.weather_rows(spark, d), tables.air_rows(spark, d))


def unmatched_join_rows(spark: SparkSession, d: str) -> DataFrame:
    return align.unmatched_rows(tables.weather_rows(spark, d), tables.air_rows(spark, d))


def time_format_check(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.time_format_check(tables.weather_rows(spark, d), tables.air_rows(spark, d))


# Requests, landing and documents ---------------------------------------------------


def location_requests(spark: SparkSession, d: str) -> DataFrame:
    return requests.location_requests(tables.locations(spark, d), _specs(spark, d))


def landing_status_counts(spark: SparkSession, d: str) -> DataFrame:
    return requests.landing_status_counts(tables.fetches(spark, d))


def poll_latency(spark: SparkSession, d: str) -> DataFrame:
    return polling.poll_latency(tables.fetches(spark, d))


def fetch_frequency(spark: SparkSession, d: str) -> DataFrame:
    return polling.fetch_frequency(tables.fetches(spark, d))


def feed_coverage(spark: SparkSession, d: str) -> DataFrame:
    return requests.feed_coverage(tables.locations(spark, d), tables.fetches(spark, d), _specs(spark, d))


def latest_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return snapshot.latest_documents(tables.fetches(spark, d))


def document_quarantine(spark: SparkSession, d: str) -> DataFrame:
    docs = snapshot.latest_documents(tables.fetches(spark, d))
    return flatten.quarantine(flatten.parse_documents(docs, _specs(spark, d)))


def indicator_drift(spark: SparkSession, d: str) -> DataFrame:
    specs = _specs(spark, d)
    docs = snapshot.latest_documents(tables.fetches(spark, d))
    return flatten.indicator_drift(flatten.parse_documents(docs, specs), specs)


def hourly_indicators_long(spark: SparkSession, d: str) -> DataFrame:
    docs = snapshot.latest_documents(tables.fetches(spark, d))
    return flatten.flatten_long(flatten.parse_documents(docs, _specs(spark, d)))


def _bronze(spark: SparkSession, d: str, feed: str, name: str) -> DataFrame:
    specs = _specs(spark, d)
    fetches = tables.fetches(spark, d).where(F.col("feed") == feed)
    docs = snapshot.latest_documents(fetches)
    return layers.build_bronze(docs, {feed: specs[feed]}, _store(spark, name, d), layers.run_dates(fetches))[feed]


def bronze_weather(spark: SparkSession, d: str) -> DataFrame:
    return _bronze(spark, d, "weather_data", "bronze_weather")


def bronze_air_quality(spark: SparkSession, d: str) -> DataFrame:
    return _bronze(spark, d, "air_quality_data", "bronze_air_quality")


@_rows_of
def landing_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Land status-200 responses and count the others; the job fails after its writes if there are any."""
    return pipeline.ingest(tables.fetches(spark, d), _store(spark, "landing_ingest", d))


def landing_to_silver(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.rebuild(tables.fetches(spark, d), _specs(spark, d), _store(spark, "landing_to_silver", d), reports=False)


def backfill(spark: SparkSession, d: str) -> DataFrame:
    """Backfill every run date found in the responses, from first to last."""
    fetches = tables.fetches(spark, d)
    bounds = fetches.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b")).first()
    return pipeline.backfill(fetches, _specs(spark, d), _store(spark, "backfill", d), bounds["a"], bounds["b"])


@_rows_of
def end_to_end_run(spark: SparkSession, d: str) -> DataFrame:
    """Run every run date from requests to reports; requests without a usable document.

    The job fails after its writes if any response had a status other than 200.
    """
    return pipeline.run(tables.locations(spark, d), tables.fetches(spark, d), _specs(spark, d), _store(spark, "end_to_end_run", d))


@_rows_of
def fetch_to_reports(spark: SparkSession, d: str) -> DataFrame:
    """Send the requests of every run date, answered from the recorded responses, and build the reports from the answers.

    The job fails after its writes if a request got no valid document.
    """
    fetches = tables.fetches(spark, d)
    root, dates = _store(spark, "fetch_to_reports", d), layers.run_dates(fetches)
    return pipeline.fetch_and_report(tables.locations(spark, d), _specs(spark, d), root, dates, http.replay(fetches))


# Streaming -----------------------------------------------------------------------------
#
# In braces the name is a pattern, which Spark resolves to one file or to a folder of them alike.


def incremental_refresh(spark: SparkSession, d: str) -> DataFrame:
    return refresh.refresh_from_table(spark, f"{d}/{{fetches.parquet}}", "*.parquet", _specs(spark, d), _store(spark, "incremental_refresh", d))


def streaming_latest_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return refresh.snapshot_from_table(spark, f"{d}/{{fetches.parquet}}", "*.parquet", _store(spark, "streaming_latest_snapshot", d))


def streaming_fetch_failures(spark: SparkSession, d: str) -> DataFrame:
    return refresh.failures_from_table(spark, f"{d}/{{fetches.parquet}}", "*.parquet", _store(spark, "streaming_fetch_failures", d))
