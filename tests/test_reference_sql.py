"""Every analysis that SQL can state agrees with its DuckDB reference query."""

import pytest

from atmora.plans import jobs
from atmora.plans import reference_sql as R
from support import duckdb_rows, rows_match

CASES = [
    (jobs.silver_merge, R.SILVER_ROWS_SQL),
    (jobs.precipitation_effect, R.PRECIPITATION_EFFECT_SQL),
    (jobs.precipitation_effect_by_city, R.PRECIPITATION_EFFECT_BY_CITY_SQL),
    (jobs.wind_effect, R.WIND_EFFECT_SQL),
    (jobs.wind_effect_by_city, R.WIND_EFFECT_BY_CITY_SQL),
    (jobs.hourly_patterns, R.HOURLY_PATTERNS_SQL),
    (jobs.hourly_patterns_by_city, R.HOURLY_PATTERNS_BY_CITY_SQL),
    (jobs.temperature_effect, R.TEMPERATURE_EFFECT_SQL),
    (jobs.temperature_effect_by_city, R.TEMPERATURE_EFFECT_BY_CITY_SQL),
    (jobs.rain_improvement, R.RAIN_IMPROVEMENT_SQL),
    (jobs.rain_improvement_by_city, R.RAIN_IMPROVEMENT_BY_CITY_SQL),
    (jobs.wind_correlations, R.WIND_CORRELATIONS_SQL),
    (jobs.temp_humidity_correlations, R.TEMP_HUMIDITY_CORRELATIONS_SQL),
    (jobs.correlations_by_city, R.CORRELATIONS_BY_CITY_SQL),
    (jobs.peak_hour, R.PEAK_HOUR_SQL),
    (jobs.lowest_hour, R.LOWEST_HOUR_SQL),
    (jobs.peak_hours_by_city, R.PEAK_HOURS_BY_CITY_SQL),
    (jobs.table_shape, R.TABLE_SHAPE_SQL),
    (jobs.date_range_days, R.DATE_RANGE_DAYS_SQL),
    (jobs.null_counts, R.NULL_COUNTS_SQL),
    (jobs.completeness, R.COMPLETENESS_SQL),
    (jobs.completeness_by_city, R.COMPLETENESS_BY_CITY_SQL),
    (jobs.data_profile, R.DATA_PROFILE_SQL),
    (jobs.summary_statistics, R.SUMMARY_STATISTICS_SQL),
    (jobs.city_profile, R.CITY_PROFILE_SQL),
    (jobs.measure_correlation_matrix, R.MEASURE_CORRELATION_MATRIX_SQL),
    (jobs.latest_forecast_series, R.LATEST_FORECAST_SERIES_SQL),
    (jobs.pollution_episodes, R.POLLUTION_EPISODES_SQL),
    (jobs.local_daily_summary, R.LOCAL_DAILY_SUMMARY_SQL),
    (jobs.forecast_revision_spread, R.FORECAST_REVISION_SPREAD_SQL),
    (jobs.unmatched_join_rows, R.UNMATCHED_JOIN_ROWS_SQL),
    (jobs.late_reruns, R.LATE_RERUNS_SQL),
    (jobs.time_format_check, R.TIME_FORMAT_CHECK_SQL),
    (jobs.landing_status_counts, R.LANDING_STATUS_COUNTS_SQL),
    (jobs.location_requests, R.LOCATION_REQUESTS_SQL),
    (jobs.landing_ingest, R.LANDED_RESPONSES_SQL),
    (jobs.latest_snapshot, R.LATEST_SNAPSHOT_SQL),
    (jobs.streaming_latest_snapshot, R.STREAMING_LATEST_SNAPSHOT_SQL),
    (jobs.streaming_fetch_failures, R.STREAMING_FETCH_FAILURES_SQL),
    (jobs.gold_reports, R.GOLD_REPORT_ROWS_SQL),
    (jobs.quality_gate, R.QUALITY_GATE_SQL),
    (jobs.report_restatement, R.REPORT_RESTATEMENT_SQL),
    (jobs.poll_latency, R.POLL_LATENCY_SQL),
    (jobs.fetch_frequency, R.FETCH_FREQUENCY_SQL),
    (jobs.forecast_lead_error, R.FORECAST_LEAD_ERROR_SQL),
    (jobs.exceedance_hours, R.EXCEEDANCE_HOURS_SQL),
]


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, request, dataset, job, sql):
    tables = request.getfixturevalue(dataset)
    df = job(spark, tables)
    cols, expected = duckdb_rows(sql, tables)
    assert df.columns == cols
    assert rows_match([tuple(r) for r in df.collect()], expected) == []
