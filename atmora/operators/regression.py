"""Least-squares fit of PM2.5 on weather, per group.

The fit needs only first and second moments, which Spark aggregates in one
pass with partial aggregation (``avg`` and ``covar_pop`` are numerically
stable, mergeable aggregates).  The per-group moment row is tiny: solving its
4x4 system is the only Python step, done with numpy in ``applyInPandas`` over
the aggregated rows, never over the data itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmora.columns import REGRESSION_TERMS

MIN_ROWS = 5
RANK_TOLERANCE = 1e-10


def _moments(df: DataFrame, by: Sequence[str], y: str, xs: Sequence[str]) -> DataFrame:
    cols = [y, *xs]
    used = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c_{i}_{j}"))
    return used.groupBy(*by).agg(*aggs)


def _solver(by: Sequence[str], terms: Sequence[str]):
    k = len(terms)
    names = ["intercept", *terms]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n = int(row["rows"])
            if n < MIN_ROWS:
                continue
            cov = np.empty((k + 1, k + 1))
            for i in range(k + 1):
                for j in range(i, k + 1):
                    cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
            sxx = cov[1:, 1:]
            sxy = cov[1:, 0]
            syy = cov[0, 0]
            scale = np.sqrt(np.diag(sxx))
            if not np.all(scale > 0):
                continue
            corr = sxx / np.outer(scale, scale)
            if np.linalg.matrix_rank(corr, tol=RANK_TOLERANCE) < k:
                continue
            beta = np.linalg.solve(sxx, sxy)
            means = np.array([row[f"m_{i}"] for i in range(k + 1)])
            intercept = means[0] - float(beta @ means[1:])
            r2 = float(beta @ sxy / syy) if syy > 0 else float("nan")
            coefs = [intercept, *beta.tolist()]
            for name, c in zip(names, coefs):
                out.append({**{b: row[b] for b in by}, "term": name, "coefficient": float(c), "rows": n, "r2": r2})
        cols = [*by, "term", "coefficient", "rows", "r2"]
        return pd.DataFrame(out, columns=cols)

    return solve


def linear_fit(
    df: DataFrame,
    y: str = "pm2_5",
    xs: Sequence[str] = REGRESSION_TERMS,
    by: Sequence[str] = ("run_date",),
) -> DataFrame:
    """Coefficients (intercept first), rows used and R^2 of ``y`` on ``xs`` per group.

    Rows with a null in any of the columns are left out.  Groups with fewer
    than five rows or a singular design give no rows.
    """
    moments = _moments(df, by, y, xs)
    key_fields = ", ".join(f"`{b}` {t}" for b, t in moments.select(*by).dtypes)
    schema = f"{key_fields}, term string, coefficient double, rows bigint, r2 double"
    fitted = moments.groupBy(*by).applyInPandas(_solver(list(by), list(xs)), schema)
    return fitted.select(*by, "term", "coefficient", "rows", F.when(~F.isnan("r2"), F.col("r2")).alias("r2"))
