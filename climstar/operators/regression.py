"""Least-squares fits per group from sufficient statistics.

A fit with p features needs only the sums of x_i * x_j and x_i * y per group,
so the heavy part is one aggregation (combined map-side, safe for hot groups).
The p x p systems, one per group, are then solved together in an Arrow-batched
pandas UDF: one small row per group crosses to Python, never the readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def _solve_batch(xtx: pd.Series, xty: pd.Series) -> pd.Series:
    """Solve a batch of normal equations at once; singular systems give NULL."""
    if len(xty) == 0:
        return pd.Series([], dtype=object)
    p = len(xty.iloc[0])
    a = np.stack([np.asarray(m, dtype=float) for m in xtx]).reshape(-1, p, p)
    b = np.stack([np.asarray(v, dtype=float) for v in xty])
    ranks = np.linalg.matrix_rank(a)
    full = ranks == p
    out = [None] * len(b)
    if full.any():
        solved = np.linalg.solve(a[full], b[full][..., None])[..., 0]
        for i, row in zip(np.flatnonzero(full), solved):
            out[i] = row.tolist()
    return pd.Series(out, dtype=object)


solve_normal_equations = F.pandas_udf(_solve_batch, ArrayType(DoubleType()))


def ols_by_group(df: DataFrame, keys: list[str], y: Column, features: list[Column],
                 name: str = "coef") -> DataFrame:
    """Per group: ``n`` and the OLS coefficients (array, in ``features`` order).

    Include a constant feature (``F.lit(1.0)``) for an intercept.  Groups
    whose design is rank-deficient get NULL coefficients.
    """
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        for j in range(p):
            aggs.append(F.sum(features[i] * features[j]).alias(f"_xx_{i}_{j}"))
        aggs.append(F.sum(features[i] * y).alias(f"_xy_{i}"))
    sums = df.groupBy(*keys).agg(*aggs)
    xtx = F.array(*[F.col(f"_xx_{i}_{j}") for i in range(p) for j in range(p)])
    xty = F.array(*[F.col(f"_xy_{i}") for i in range(p)])
    return sums.select(*keys, "n", solve_normal_equations(xtx, xty).alias(name))
