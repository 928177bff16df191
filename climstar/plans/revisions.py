"""What changed between deliveries: history of the city snapshot, restated
yearly means, and differences between the raw file and the landed feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.functions.numeric import MEAN_DECIMAL, as_decimal, is_usable
from climstar.functions.times import instant, utc_aware
from climstar.operators.series import known_cities, latest_city_series
from climstar.plans.normalize import valid_lines
from climstar.sources.files import exists, list_partition_values, write_partition

SITE_ATTRIBUTES = ["city", "country", "latitude", "longitude"]
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


class SnapshotHistory:
    """Versions of every city over successive whole deliveries of the snapshot.

    Each merged delivery is one partition (``delivery=<microseconds>``) with
    the versions that it ended and the state of every city after it.  A merge
    reads only the previous state, never the older history, and a merge that
    stopped half-way is simply done again.  A delivery no later than the last
    merged one changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def snapshot_path(self) -> str:
        return f"{self.root}/snapshot"

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    def merged(self) -> list[int]:
        """Completely merged deliveries in time order, as microseconds since 1970."""
        found = [int(v) for v in list_partition_values(self.spark, self.versions_path, "delivery")]
        return sorted(v for v in found
                      if exists(self.spark, f"{self.versions_path}/delivery={v}/_SUCCESS"))

    def _state(self, delivery: int) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.versions_path}/delivery={delivery}")
        return rows.where(F.col("valid_to").isNull())

    def merge(self, delivery: DataFrame, delivered_at: _dt.datetime) -> None:
        """Replace the landed snapshot with ``delivery`` and add it to the history."""
        at = (utc_aware(delivered_at) - _EPOCH) // _dt.timedelta(microseconds=1)
        merged = self.merged()
        if merged and at <= merged[-1]:
            return
        delivery.select("city_id", *SITE_ATTRIBUTES).distinct().write.mode("overwrite").parquet(
            self.snapshot_path)
        landed = self.spark.read.parquet(self.snapshot_path)
        now = instant(delivered_at)
        if not merged:
            first = landed.select("city_id", F.lit(1).alias("version"), *SITE_ATTRIBUTES,
                                  now.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                                  F.lit(True).alias("present"))
            write_partition(first, self.versions_path, "delivery", at)
            return

        old, new = F.col("old"), F.col("new")
        pairs = (self._state(merged[-1]).select("city_id", F.struct("*").alias("old"))
                 .join(landed.select("city_id", F.struct(*SITE_ATTRIBUTES).alias("new")),
                       on="city_id", how="full"))
        was_present = F.coalesce(old["present"], F.lit(False))
        same = F.lit(True)
        for c in SITE_ATTRIBUTES:
            same = same & old[c].eqNullSafe(new[c])
        same = was_present & new.isNotNull() & same

        def row(source, version, valid_from, valid_to, present):
            return F.struct(version.cast("int").alias("version"), *[source[c].alias(c) for c in SITE_ATTRIBUTES],
                            valid_from.alias("valid_from"), valid_to.cast("timestamp").alias("valid_to"),
                            present.alias("present"))

        never = F.lit(None)
        ended = row(old, old["version"], old["valid_from"], now, F.lit(True))
        # A city without a version in force keeps its row, so that its next version gets the next number.
        kept = row(old, old["version"], old["valid_from"], never, same)
        started = row(new, F.coalesce(old["version"], F.lit(0)) + 1, now, never, F.lit(True))
        rows = F.array_compact(F.array(F.when(was_present & ~same, ended),
                                       F.when(same | new.isNull(), kept),
                                       F.when(~same & new.isNotNull(), started)))
        write_partition(pairs.select("city_id", F.inline(rows)), self.versions_path, "delivery", at)

    def read(self) -> DataFrame:
        """city_id, version, the four attributes, valid_from, valid_to, is_current."""
        if not self.merged():
            return self.spark.createDataFrame(
                [], f"city_id long, version int, {', '.join(f'{c} string' for c in SITE_ATTRIBUTES)}, "
                    "valid_from timestamp, valid_to timestamp, is_current boolean")
        last = self.merged()[-1]
        ended = self.spark.read.parquet(self.versions_path).where(F.col("valid_to").isNotNull())
        current = self._state(last).where("present")
        cols = ["city_id", "version", *SITE_ATTRIBUTES, "valid_from", "valid_to"]
        return (ended.select(*cols).unionByName(current.select(*cols))
                .withColumn("is_current", F.col("valid_to").isNull()))


def city_snapshot_history(deliveries: DataFrame, history: SnapshotHistory) -> DataFrame:
    """Merge every delivery of ``deliveries`` (told apart by ``delivered_at``) in time order."""
    times = deliveries.select(F.unix_micros("delivered_at").alias("t")).distinct().orderBy("t").collect()
    for (micros,) in times:
        at = _EPOCH + _dt.timedelta(microseconds=micros)
        history.merge(deliveries.where(F.col("delivered_at") == instant(at)), at)
    return history.read()


def restated_city_years(city_temps: DataFrame, city_sites: DataFrame) -> DataFrame:
    """Yearly city means that an extraction changed after they were published:
    ingested_at, city_id, year, old_mean, new_mean, old_readings, new_readings.

    Means are those of the latest revisions landed so far.  Instead of
    publishing the whole feed again for every extraction, each extraction's
    effect on a month (a new value, or one that replaces an older revision) is
    added up per city and year; a running total then gives the mean before and
    after.  The windows hold one row per extraction at most.
    """
    usable = known_cities(city_temps, city_sites).where(is_usable("avg_temp"))
    month = ["city_id", "dt"]
    landed = (usable.groupBy(*month, "row_index")
              .agg(F.min_by("avg_temp", "ingested_at").alias("avg_temp"),
                   F.min("ingested_at").alias("ingested_at"))
              .groupBy(*month, "ingested_at")
              .agg(F.max_by("avg_temp", "row_index").alias("avg_temp"), F.max("row_index").alias("row_index")))
    earlier = (Window.partitionBy(*month).orderBy("ingested_at")
               .rowsBetween(Window.unboundedPreceding, -1))
    seen = landed.select("*", F.max("row_index").over(earlier).alias("top"),
                         F.max_by("avg_temp", "row_index").over(earlier).alias("replaced"))
    value, replaced = as_decimal("avg_temp"), as_decimal("replaced")
    steps = (seen.where(F.col("top").isNull() | (F.col("row_index") > F.col("top")))
             .groupBy("city_id", F.year("dt").cast("int").alias("year"), "ingested_at")
             .agg(F.sum(value - F.coalesce(replaced, F.lit(0))).alias("change"),
                  F.count_if(F.col("top").isNull()).alias("added")))
    series = Window.partitionBy("city_id", "year").orderBy("ingested_at")
    upto = series.rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select("*", F.sum("change").over(upto).cast(MEAN_DECIMAL).alias("total"),
                          F.sum("added").over(upto).alias("new_readings"))
    means = totals.select("*", F.round(F.col("total") / F.col("new_readings").cast("decimal(4,0)"), 3)
                          .cast("double").alias("new_mean"))
    published = means.select("ingested_at", "city_id", "year",
                             F.lag("new_mean").over(series).alias("old_mean"), "new_mean",
                             F.lag("new_readings").over(series).alias("old_readings"), "new_readings")
    return published.where(F.col("old_mean") != F.col("new_mean"))


def reconcile_file_with_feed(obs: DataFrame, city_temps: DataFrame, city_sites: DataFrame) -> DataFrame:
    """Per city name: months that only the raw file or only the feed has, months
    on both sides, how many of those differ, and the mean difference (feed
    minus file): city, country, file_only, feed_only, on_both, differing,
    mean_difference.

    Both sides are stacked and aggregated by city and month, which treats NULL
    names as equal and needs no join between the two large tables.
    """
    def name(c):
        return F.when(F.col(c) != "", F.col(c)).alias(c)

    no_value, no_rank = F.lit(None).cast("double"), F.lit(None).cast("long")
    file_side = (valid_lines(obs).where(is_usable("avg_temp"))
                 .select("city", "country", "dt", F.col("avg_temp").alias("file_temp"),
                         F.col("line_no").alias("file_rank"),
                         no_value.alias("feed_temp"), no_rank.alias("feed_rank")))
    names = city_sites.select("city_id", name("city"), name("country"))
    feed_side = (latest_city_series(city_temps, city_sites).join(names, on="city_id", how="inner")
                 .select("city", "country", "dt", no_value.alias("file_temp"), no_rank.alias("file_rank"),
                         F.col("avg_temp").alias("feed_temp"), F.col("row_index").alias("feed_rank")))
    # A month has a row or two, so combining them before they are dealt out would hold nearly every row.
    months = (file_side.unionByName(feed_side).repartition("city", "country", "dt").groupBy("city", "country", "dt")
              .agg(F.max_by("file_temp", "file_rank").alias("file"),
                   F.max_by("feed_temp", "feed_rank").alias("feed")))
    file, feed = F.col("file"), F.col("feed")
    return months.groupBy("city", "country").agg(
        F.count_if(feed.isNull()).alias("file_only"),
        F.count_if(file.isNull()).alias("feed_only"),
        F.count_if(file.isNotNull() & feed.isNotNull()).alias("on_both"),
        F.count_if(file != feed).alias("differing"),
        F.avg(feed - file).alias("mean_difference"))
