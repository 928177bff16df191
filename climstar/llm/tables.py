"""Stored intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climstar.session import stored

__all__ = ["chance", "holdout_fold", "sample_per_label", "stored"]


def holdout_fold(id_col: str | Column, folds: int = 5) -> Column:
    """Fold 0..folds-1 of a row from the CRC-32 of its id written as text (null for a null id)."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(column.cast("string").cast("binary")) % F.lit(folds)


def chance(*keys: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1) hashed from ``keys``: the same for a row in every run."""
    return F.xxhash64(*keys, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def sample_per_label(rows: DataFrame, label: str, per_label: int, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """About ``per_label`` rows of every value of ``label`` (a small set), chosen by a hash of ``key``.

    The counts read only the columns that decide, so texts are read once, for
    the rows that are kept.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    shares = [x for value, n in sizes.items() if value is not None for x in (F.lit(value), F.lit(per_label / n))]
    if not shares:
        return rows.limit(0)
    return rows.where(chance(key, seed=seed) < F.element_at(F.create_map(*shares), F.col(label)))
