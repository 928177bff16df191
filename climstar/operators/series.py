"""The city temperature series and related de-duplication of the landed feed.

Many analyses share one definition of a city's monthly series: for each
(city_id, month) of a known city, the usable reading with the highest source
row number.  Rows move by city and month at most once, so a city that holds a large
share of the feed is spread over as many tasks as it has months.  After this step a city has at most one value per
month, which bounds every per-city window that follows.

Only readings that may share their key with another are moved (see
:func:`split_by_key`); all others stay where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climstar.functions.numeric import is_usable, month_index
from climstar.session import stored


def known_cities(readings: DataFrame, sites: DataFrame, key: str = "city_id") -> DataFrame:
    """Rows whose city id exists in the city snapshot (NULL ids never match)."""
    return readings.join(sites.select(key).distinct(), on=key, how="left_semi")


def split_by_key(rows: DataFrame, place: Column, *group: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those with a key of their own, and those that may share theirs.

    Equal keys have equal ``group`` columns and an equal whole number ``place``.
    Every 64 neighbouring places of a group are counted together: with more rows
    than places taken, some of them share one, and all rows there go to the
    second part.  Feeds lie about in the order of their keys, so the tasks that
    read them send one count for many rows instead of the rows.
    """
    place = F.coalesce(place.cast("long"), F.lit(0))
    near = {f"_near{i}": c for i, c in enumerate([F.shiftright(place, 6), *group])}
    taken = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))))
    crowded = stored(rows.groupBy(*[c.alias(name) for name, c in near.items()])
                     .agg(F.count(F.lit(1)).alias("rows"), taken.alias("taken"))
                     .where("rows > taken").select(*near), "shared-keys")
    placed = rows.withColumns(near)
    return tuple(placed.join(crowded, on=list(near), how=how).select(*rows.columns) for how in ("left_anti", "left_semi"))


def latest_series(feed: DataFrame, key: str, landing: bool = False) -> DataFrame:
    """One row per (``key``, dt): the latest usable revision of a reading.

    The highest row_index wins; when one row_index was landed more than once
    with different values, its earliest landing wins (a repeated landing never
    replaces what was stored).  Rows with a NULL key, or a NULL or NaN
    temperature take no part.
    Columns: key, dt, avg_temp, avg_temp_unc, row_index; with ``landing`` also the
    time of that earliest landing, ingested_at.
    """
    usable = (feed.where(F.col(key).isNotNull() & is_usable("avg_temp"))
              .select(key, "dt", "row_index", "avg_temp", "avg_temp_unc", "ingested_at"))
    alone, shared = split_by_key(usable, month_index("dt"), F.col(key))
    # Two hash aggregations with fixed-width buffers: first one row per landed
    # reading (its earliest landing), then the highest row_index per key and
    # month.  Combining before the shuffle would only widen the rows; once they
    # lie by key and month, neither aggregation moves them again.
    rows = (shared.repartition(key, "dt").groupBy(key, "dt", "row_index")
            .agg(F.min_by("avg_temp", "ingested_at").alias("avg_temp"),
                 F.min_by("avg_temp_unc", "ingested_at").alias("avg_temp_unc"),
                 F.min("ingested_at").alias("ingested_at")))
    latest = (rows.groupBy(key, "dt")
              .agg(*[F.max_by(c, "row_index").alias(c) for c in ("avg_temp", "avg_temp_unc", "ingested_at")],
                   F.max("row_index").alias("row_index")))
    columns = [key, "dt", "avg_temp", "avg_temp_unc", *["ingested_at"] * landing, "row_index"]
    return stored(latest.select(*columns), "latest-readings").unionByName(alone.select(*columns))


def latest_city_series(city_temps: DataFrame, city_sites: DataFrame) -> DataFrame:
    """The latest usable revision per known city and month (see :func:`latest_series`)."""
    return latest_series(known_cities(city_temps, city_sites), "city_id")


def first_landing(feed: DataFrame, key: str = "row_index", time_col: str = "ingested_at") -> DataFrame:
    """Collapse repeated landings: one row per source row, with the values and
    time of its earliest landing (copies within one landing are equal).

    ``key`` is a whole number."""
    value_cols = [c for c in feed.columns if c not in (key, time_col)]
    # One min_by per column keeps every aggregation buffer a fixed-width value,
    # so Spark plans a hash aggregate (a struct buffer would force a sort-based
    # one); rows tied on the landing time are copies, so the columns agree.
    # Rows that may have landed twice are dealt out before they are grouped:
    # combining them in the tasks that read them would hold one buffer for nearly
    # every row, however many there are.
    alone, shared = split_by_key(feed, F.col(key))
    landed = (shared.repartition(key).groupBy(key)
              .agg(*[F.min_by(c, F.col(time_col)).alias(c) for c in value_cols],
                   F.min(time_col).alias(time_col)))
    columns = [key, *value_cols, time_col]
    return stored(landed.select(*columns), "first-landings").unionByName(alone.select(*columns))


def one_per_row_index(feed: DataFrame, key: str = "row_index") -> DataFrame:
    """One row per source row with the values of its earliest landing, without
    the landing time."""
    if "ingested_at" not in feed.columns:
        return feed.dropDuplicates([key])
    return first_landing(feed, key).drop("ingested_at")
