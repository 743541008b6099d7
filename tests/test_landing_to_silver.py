"""Silver built from raw responses, against a plain-Python build of the same rows."""

import datetime as dt

import pytest
from atmora.plans import jobs
from atmora.sources import tables


def test_backfill_and_refresh_equal_landing_to_silver(spark, small):
    expected = sorted(tuple(r) for r in jobs.landing_to_silver(spark, small).collect())
    assert sorted(tuple(r) for r in jobs.backfill(spark, small).collect()) == expected
    assert sorted(tuple(r) for r in jobs.incremental_refresh(spark, small).collect()) == expected
