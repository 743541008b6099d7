"""Results do not depend on the session time zone or ANSI mode."""

import pytest

from atmora.plans import jobs
from atmora.plans import reference_sql as R
from support import duckdb_rows, rows_match

CASES = [
    (jobs.date_range_days, R.DATE_RANGE_DAYS_SQL),
    (jobs.late_reruns, R.LATE_RERUNS_SQL),
    (jobs.poll_latency, R.POLL_LATENCY_SQL),
    (jobs.latest_snapshot, R.LATEST_SNAPSHOT_SQL),
    (jobs.hourly_patterns, R.HOURLY_PATTERNS_SQL),
    (jobs.streaming_fetch_failures, R.STREAMING_FETCH_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_time_results_ignore_session_zone(spark, odd, job, sql):
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = [tuple(r) for r in job(spark, odd).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    _, expected = duckdb_rows(sql, odd)
    assert rows_match(got, expected) == []
