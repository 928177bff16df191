"""Numeric column expressions: usable values, exact means and rounding.

Means are taken over decimals, not doubles, so that they are exact, do not
depend on how rows are split across partitions, and round halves away from
zero on the decimal value a reader sees (``0.1235`` rounds to ``0.124``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used for exact means: 22 integer and 12 fractional digits.  Values
# from EXACT_LIMIT on have no exact decimal here; a group that holds one gets the
# mean of its doubles, which then carry no decimals anyway.
MEAN_DECIMAL = "decimal(34,12)"
EXACT_LIMIT = 1e21


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable(c: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def usable_or_null(c: str | Column) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    c = col_(c)
    return F.when(is_usable(c), c)


def null_or_nan_to(c: str | Column, value: float = 0.0) -> Column:
    """Replace NULL and NaN with a constant."""
    c = col_(c)
    return F.when(is_usable(c), c).otherwise(F.lit(value))


def as_decimal(c: str | Column) -> Column:
    """Exact decimal form of a double (NULL for NULL, NaN and values beyond EXACT_LIMIT)."""
    c = col_(c)
    return F.when(is_usable(c) & (F.abs(c) < EXACT_LIMIT), c.cast(MEAN_DECIMAL))


def exact_mean(c: str | Column) -> Column:
    """Aggregate: exact decimal mean of the usable values of ``c``."""
    return F.avg(as_decimal(c))


def exact_mean_3(c: str | Column) -> Column:
    """Aggregate: exact mean of usable values, rounded to 3 decimals (halves
    away from zero), as a double.  NULL when the group has no usable value."""
    usable = usable_or_null(c)
    return (F.when(F.max(F.abs(usable)) >= EXACT_LIMIT, F.avg(usable))
            .otherwise(F.round(exact_mean(c), 3).cast("double")))


def nan_aware_mean(c: str | Column) -> Column:
    """Aggregate used for imputation: NaN when any value of the group is NaN,
    otherwise the exact mean of the non-NULL values (NULL when none)."""
    c = col_(c)
    has_nan = F.max(F.when(F.isnan(c), F.lit(1)).otherwise(F.lit(0))) > 0
    return F.when(has_nan, F.lit(float("nan"))).otherwise(exact_mean_3(c))


def round3(c: str | Column) -> Column:
    """Round a double to 3 decimals, halves away from zero."""
    return F.round(col_(c), 3)


def months_between_firsts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months between two month starts."""
    later, earlier = col_(later), col_(earlier)
    return ((F.year(later) - F.year(earlier)) * 12
            + (F.month(later) - F.month(earlier)))


def month_index(c: str | Column) -> Column:
    """Months since year 0 for a date-like column; consecutive months differ by 1."""
    c = col_(c)
    return F.year(c) * 12 + F.month(c) - 1


def month_start_from_index(idx: str | Column) -> Column:
    """Inverse of :func:`month_index`, as a ``timestamp_ntz`` at midnight."""
    idx = col_(idx)
    return F.make_timestamp_ntz(
        F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1),
        F.lit(0), F.lit(0), F.lit(0))
