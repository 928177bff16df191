"""Cleaning jobs: one batch of landed readings in, one clean table out.

Each job takes the new batch (rows above the previous cursor mark), zeroes
missing uncertainties, imputes missing temperatures and rounds the measures to
three decimals.  Imputation means are taken within the batch only, as an
incremental run sees it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.functions.times import mark_literal
from climstar.functions.coordinates import signed_coordinate
from climstar.operators.cleaning import (fill_null_constant, impute_column_mean,
                                         impute_group_mean, round_measures)
from climstar.operators.series import one_per_row_index
from climstar.session import stored

GLOBAL_MEASURES = ["land_avg", "land_max", "land_min", "land_ocean_avg"]
GLOBAL_UNCERTAINTIES = [f"{m}_unc" for m in GLOBAL_MEASURES]
GLOBAL_COLUMNS = [c for m in GLOBAL_MEASURES for c in (m, f"{m}_unc")]


def batch_after_mark(df: DataFrame, cursor: str, low_mark=None, high_mark=None) -> DataFrame:
    """Rows with ``low_mark < cursor <= high_mark`` (either bound optional).

    The bounds become literals, so the filter reaches the Parquet scan.
    """
    if low_mark is not None:
        df = df.where(F.col(cursor) > mark_literal(low_mark))
    if high_mark is not None:
        df = df.where(F.col(cursor) <= mark_literal(high_mark))
    return df


def _clean_keyed_readings(landed: DataFrame, key: str, low_mark, high_mark, landed_once: bool) -> DataFrame:
    batch = batch_after_mark(landed, "row_index", low_mark, high_mark)
    cols = ["row_index", key, "dt", "avg_temp", "avg_temp_unc"]
    if "ingested_at" in batch.columns:
        cols.append("ingested_at")
    batch = batch.select(*cols).where(F.col(key).isNotNull()) if landed_once else stored(
        # The means and the rows they fill both read these rows: remove repeated landings once.
        one_per_row_index(batch.select(*cols)).where(F.col(key).isNotNull()), "landed-once")
    batch = fill_null_constant(batch, ["avg_temp_unc"], 0.0)
    batch = impute_group_mean(batch, [key], "avg_temp")
    batch = round_measures(batch, ["avg_temp", "avg_temp_unc"])
    return batch.select("row_index", key, "dt", "avg_temp", "avg_temp_unc")


def clean_city_readings(landed: DataFrame, low_mark: int | None = None,
                        high_mark: int | None = None, landed_once: bool = False) -> DataFrame:
    """Clean the city readings above ``low_mark``.

    One row per row_index; NULL city ids are dropped, a NULL or NaN
    uncertainty becomes 0, a NULL temperature becomes its city's mean in this
    batch (NaN if the city has a NaN, NULL if it has no value), then both
    measures are rounded to 3 decimals.  ``landed_once`` tells that ``landed``
    is a stored table with one row per row_index already, such as a landed batch.
    Columns: row_index, city_id, dt, avg_temp, avg_temp_unc.
    """
    return _clean_keyed_readings(landed, "city_id", low_mark, high_mark, landed_once)


def clean_country_readings(landed: DataFrame, low_mark: int | None = None,
                           high_mark: int | None = None, landed_once: bool = False) -> DataFrame:
    """Clean the country readings above ``low_mark``, imputing by the exact
    country text.  Columns: row_index, country, dt, avg_temp, avg_temp_unc."""
    return _clean_keyed_readings(landed, "country", low_mark, high_mark, landed_once)


def first_landed_months(landed: DataFrame) -> DataFrame:
    """One row per month of the global feed: the earliest landing wins, later
    revisions of a landed month are ignored.  Two different rows landed at the
    same earliest time are ordered by their measures (NULL first), so the
    choice is repeatable."""
    cols = ["ingested_at"] + GLOBAL_COLUMNS
    return (landed.groupBy("dt")
            .agg(F.min(F.struct(*cols)).alias("w"))
            .select("dt", *[F.col(f"w.{c}").alias(c) for c in GLOBAL_COLUMNS]))


def clean_global_readings(landed: DataFrame, low_mark: _dt.datetime | None = None,
                          high_mark: _dt.datetime | None = None) -> DataFrame:
    """Clean the global months after ``low_mark``.

    Uncertainties: NULL or NaN becomes 0.  Measures: NULL or NaN becomes the
    column's exact mean over the batch (a column without values stays NULL).
    All eight are rounded to 3 decimals.  Columns: dt and the eight measures.
    """
    batch = batch_after_mark(landed, "dt", low_mark, high_mark)
    batch = first_landed_months(batch)
    batch = fill_null_constant(batch, GLOBAL_UNCERTAINTIES, 0.0)
    batch = impute_column_mean(batch, GLOBAL_MEASURES)
    batch = round_measures(batch, GLOBAL_COLUMNS)
    return batch.select("dt", *GLOBAL_COLUMNS)


def clean_city_sites(sites: DataFrame) -> DataFrame:
    """Signed coordinate text for every city of the snapshot; a bad coordinate
    becomes NULL and the city stays.
    Columns: city_id, city, country, latitude, longitude."""
    return sites.select("city_id", "city", "country",
                        signed_coordinate("latitude").alias("latitude"),
                        signed_coordinate("longitude").alias("longitude"))
