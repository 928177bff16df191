"""The stored current table of city readings: one usable reading per known city and month.

Extractions are merged as they arrive and can be withdrawn again.  The table is
stored by decade, and a change rewrites only the decades in which a reading
really changes: a yearly extraction touches its own decade and those of its late
rows, a repeated landing touches none.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.functions.times import instant
from climstar.operators.series import known_cities, latest_series
from climstar.session import fresh_work_dir, stored
from climstar.sources.versions import Version, VersionedTable

KEY = ["city_id", "dt"]
COLUMNS = ["city_id", "dt", "avg_temp", "avg_temp_unc", "row_index"]
_SCHEMA = ("city_id long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, row_index long, "
           "ingested_at timestamp")


def _decade() -> Column:
    """The part of the stored table that a reading belongs to."""
    return F.floor(F.year("dt") / 10).cast("string")


class CurrentReadings:
    """The current table below ``root``.

    Of a city's readings for a month the one with the highest row_index counts;
    if that row was landed several times, its earliest landing.  Readings of
    cities missing from the snapshot and NULL or NaN temperatures never enter.
    The result does not depend on the order in which extractions are merged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root)

    def read(self, version: Version | None = None) -> DataFrame:
        """city_id, dt, avg_temp, avg_temp_unc, row_index."""
        return self._stored(version or self.table.current()).select(*COLUMNS)

    def _stored(self, version: Version | None, decades: list[str] | None = None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], _SCHEMA)
        return self.table.read(version, decades)

    def _staged(self, rows: DataFrame, purpose: str) -> tuple[DataFrame, list[str]]:
        """``rows`` written once, and the decades they lie in (a short list)."""
        path = fresh_work_dir(self.spark, purpose)
        rows.write.parquet(path)
        staged = self.spark.read.schema(rows.schema).parquet(path)
        return staged, sorted(r.decade for r in staged.select(_decade().alias("decade")).distinct().collect())

    def merge(self, landed: DataFrame, sites: DataFrame) -> Version | None:
        """Bring newly landed rows of the city feed, of one extraction or several, into the table."""
        base = self.table.current()
        batch = latest_series(known_cities(landed, sites), "city_id", landing=True).select(*COLUMNS, "ingested_at")
        if base is None:
            return self.table.replace_parts(None, batch, _decade(), None)
        old = self._stored(base).select(*KEY, F.col("row_index").alias("old_row"), F.col("ingested_at").alias("old_at"))
        newer = (F.col("old_row").isNull() | (F.col("row_index") > F.col("old_row"))
                 | ((F.col("row_index") == F.col("old_row")) & (F.col("ingested_at") < F.col("old_at"))))
        changes, decades = self._staged(batch.join(old, on=KEY, how="left").where(newer).select(*batch.columns),
                                      "merged-readings")
        if not decades:
            return base
        kept = self._stored(base, decades).join(changes, on=KEY, how="left_anti")
        return self.table.replace_parts(base, changes, _decade(), decades, kept=kept)

    def withdraw(self, extraction: _dt.datetime, feed: DataFrame, sites: DataFrame) -> DataFrame:
        """Take the extraction landed at ``extraction`` back out, restoring what it had replaced.

        ``feed`` is the landed feed, from which the readings of other extractions
        come back.  Returns the months that changed: city_id, dt, old_row_index,
        old_temp, new_row_index, new_temp (NULL if nothing is left).  Withdrawing
        again changes nothing, and merging the extraction again restores the table.
        """
        base = self.table.current()
        faulty = F.col("ingested_at") == instant(extraction)
        # One extraction's readings and what it had replaced are few: stored, so that
        # Spark knows it and neither the table nor the feed is moved to compare them.
        lost = stored(self._stored(base).where(faulty), "withdrawn")
        others = stored(known_cities(feed.where(~faulty), sites).join(lost.select(*KEY), on=KEY, how="left_semi"), "replaced")
        new = latest_series(others, "city_id", landing=True)
        both = lost.select(*KEY, *[F.col(c).alias(f"old_{c}") for c in COLUMNS[2:]]).join(new, on=KEY, how="left")
        changes, decades = self._staged(both, "withdrawn-readings")
        if decades:
            restored = changes.where("row_index is not null").select(*COLUMNS, "ingested_at")
            kept = self._stored(base, decades).where(~faulty)
            self.table.replace_parts(base, restored, _decade(), decades, kept=kept)
        same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in COLUMNS[2:]]
        return changes.where(~(same[0] & same[1] & same[2])).select(
            *KEY, "old_row_index", F.col("old_avg_temp").alias("old_temp"),
            F.col("row_index").alias("new_row_index"), F.col("avg_temp").alias("new_temp"))


def withdraw_extraction(current: CurrentReadings, feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Withdraw the last extraction but one of ``feed``; no rows if there are fewer than two."""
    # One value per extraction of the feed's history; microseconds keep the instant free of any zone.
    times = [r.t for r in feed.select(F.unix_micros("ingested_at").alias("t")).distinct().orderBy(F.desc("t"))
             .limit(2).collect()]
    if len(times) < 2:
        return current.spark.createDataFrame([], "city_id long, dt timestamp_ntz, old_row_index long, old_temp double, "
                                                 "new_row_index long, new_temp double")
    return current.withdraw(_dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=times[1]), feed, sites)
