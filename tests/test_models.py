"""The regression and the approximate quartiles against exact computations."""

import numpy as np
import pytest

from atmora.columns import PROFILE_MEASURES, REGRESSION_TERMS
from atmora.operators import align, profile, regression
from atmora.sources import tables


@pytest.fixture(scope="module")
def silver_rows(spark, medium):
    silver = align.silver_from_rows(tables.weather_rows(spark, medium), tables.air_rows(spark, medium))
    return silver, silver.collect()


def test_regression_matches_least_squares(silver_rows):
    silver, rows = silver_rows
    got = {}
    for r in regression.linear_fit(silver).collect():
        got.setdefault(r["run_date"], {})[r["term"]] = (r["coefficient"], r["rows"], r["r2"])
    by_date = {}
    for r in rows:
        vals = [r["pm2_5"], *[r[t] for t in REGRESSION_TERMS]]
        if all(v is not None for v in vals):
            by_date.setdefault(r["run_date"], []).append(vals)
    assert set(got) == {d for d, v in by_date.items() if len(v) >= 5}
    for day, vals in by_date.items():
        a = np.array(vals, dtype=float)
        x = np.column_stack([np.ones(len(a)), a[:, 1:]])
        beta, *_ = np.linalg.lstsq(x, a[:, 0], rcond=None)
        resid = a[:, 0] - x @ beta
        r2 = 1 - resid @ resid / ((a[:, 0] - a[:, 0].mean()) @ (a[:, 0] - a[:, 0].mean()))
        for name, b in zip(["intercept", *REGRESSION_TERMS], beta):
            coef, n, fit = got[day][name]
            assert coef == pytest.approx(b, rel=1e-6, abs=1e-8)
            assert n == len(a) and fit == pytest.approx(r2, rel=1e-9)


def test_singular_design_gives_no_rows(spark, silver_rows):
    from pyspark.sql import functions as F

    silver, _ = silver_rows
    flat = silver.withColumn("precipitation", F.lit(0.0))
    assert regression.linear_fit(flat).count() == 0


def test_approx_quartiles_within_rank_tolerance(silver_rows):
    silver, rows = silver_rows
    approx = profile.approx_quartiles(silver).collect()
    for r in approx:
        values = sorted(x[r["measure"]] for x in rows if x["run_date"] == r["run_date"] and x[r["measure"]] is not None)
        n = len(values)
        assert r["count"] == n
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            target = int(np.floor((n - 1) * q + 0.5))
            ranks = [i for i, v in enumerate(values) if v == r[name]]
            assert ranks, (r, name)
            assert min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)
    assert {r["measure"] for r in approx} == set(PROFILE_MEASURES)
