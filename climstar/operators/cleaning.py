"""Cleaning operators: constant fills, group-mean and column-mean imputation.

Group means are computed with an aggregation (partial aggregation runs before
the shuffle, so a hot key costs one row per map task) and attached back with an
equi-join: a broadcast when the statistics side is small; otherwise adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climstar.functions.numeric import (exact_mean, is_usable, nan_aware_mean,
                                        null_or_nan_to)
from climstar.session import stored


def fill_null_constant(df: DataFrame, cols: Iterable[str], value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN in ``cols`` with ``value``."""
    return df.withColumns({c: null_or_nan_to(c, value) for c in cols})


def round_measures(df: DataFrame, cols: Iterable[str], scale: int = 3) -> DataFrame:
    """Round every measure in ``cols``; halves go away from zero."""
    kinds = dict(df.dtypes)

    def rounded(name: str) -> Column:
        value, unit = F.col(name), 10.0 ** scale
        if kinds[name] != "double":
            return F.round(value, scale)
        # Rounding a double goes through its decimal text.  Most readings arrive with
        # no more decimals than are kept, which plain arithmetic can tell.
        short = (F.rint(value * unit) / unit == value) & (F.abs(value) * unit < 1e12) & (value != 0)
        return F.when(short, value).otherwise(F.round(value, scale))

    return df.withColumns({c: rounded(c) for c in cols})


def group_mean(df: DataFrame, keys: list[str], col: str, name: str = "group_mean") -> DataFrame:
    """One row per group: NaN if the group holds a NaN, else the exact mean of
    its non-NULL values rounded to 3 decimals (NULL when there is none)."""
    return df.groupBy(*keys).agg(nan_aware_mean(col).alias(name))


def impute_group_mean(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Fill NULL in ``col`` with the mean of its group within ``df``.

    Rows with a NULL key vanish (the statistics are attached with an inner
    join), a group without values stays NULL and a NaN value is kept and makes
    the group mean NaN.
    """
    # Stored, so that Spark knows how small the means are and leaves the rows where they lie.
    stats = stored(group_mean(df, keys, col, "_group_mean"), "group-means")
    joined = df.join(stats, on=keys, how="inner")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_group_mean"))).drop("_group_mean")


def column_means(df: DataFrame, cols: list[str]) -> dict[str, Decimal | None]:
    """Exact means of the usable values of each column, as decimals.

    One aggregation pass; only the handful of means reaches the driver.
    """
    row = df.agg(*[exact_mean(c).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def impute_column_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULL and NaN in each column with that column's exact mean over the
    rows where it is usable; a column without values stays NULL."""
    means = column_means(df, cols)
    fills = {}
    for c in cols:
        mean = means[c]
        fill = (F.lit(None).cast("double") if mean is None
                else F.round(F.lit(mean), 3).cast("double"))
        fills[c] = F.when(is_usable(c), F.col(c)).otherwise(fill)
    return df.withColumns(fills)
