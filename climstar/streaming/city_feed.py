"""Structured Streaming jobs over the city feed.

The feed arrives as files: every extraction lands as a new set of Parquet
files in one source folder.  Each job reads that folder as a stream and keeps
its progress in a checkpoint folder, so a restarted job neither repeats nor
skips an extraction.  It makes no difference whether extractions arrive one by
one or several in the same micro-batch: jobs that compare an extraction with
earlier ones order them by their time, inside a micro-batch too.

What a job must remember lies in tables, written from ``foreachBatch`` and
partitioned by micro-batch id.  A micro-batch only reads partitions of earlier
batches and overwrites its own, so a replayed micro-batch leaves every table as
it was.  No state has to fit into the memory of executors or be loaded when a
job starts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climstar.functions.numeric import is_usable
from climstar.operators.cleaning import fill_null_constant, impute_group_mean, round_measures
from climstar.operators.series import first_landing, known_cities, latest_series
from climstar.plans.incremental import extraction_marks
from climstar.sources.files import exists, list_partition_values, write_partition

FEED_SCHEMA = ("row_index long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, "
               "city_id long, ingested_at timestamp")
FEED_COLUMNS = ["row_index", "dt", "avg_temp", "avg_temp_unc", "city_id", "ingested_at"]


def read_city_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city feed as a stream: every file set landed below ``source_dir``."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir)
            .select(*FEED_COLUMNS))


def _start(writer, checkpoint_dir: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Partitions of ``path`` written by micro-batches before ``batch_id``."""
    ids = [int(v) for v in list_partition_values(spark, path, "batch_id") if int(v) < batch_id]
    if not ids:
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < F.lit(batch_id))


# ---------------------------------------------------------------- what earlier extractions delivered

def _seen_before(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Row indexes of ``batch`` that earlier micro-batches delivered."""
    seen = _earlier(spark, f"{root}/seen", batch_id)
    if seen is None:
        return spark.createDataFrame([], "row_index long")
    # Only row indexes inside this batch's range matter; the range reaches the
    # Parquet scan, whose row-group statistics skip the (sorted) history outside it.
    low, high = batch.agg(F.min("row_index"), F.max("row_index")).first()
    return seen.where(F.col("row_index").between(F.lit(low), F.lit(high))).select("row_index").distinct()


def _remember(batch: DataFrame, batch_id: int, root: str) -> None:
    write_partition(batch.select("row_index").distinct().sortWithinPartitions("row_index"),
                    f"{root}/seen", "batch_id", batch_id)


def _first_landings(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Source rows that no earlier micro-batch delivered, once, as their earliest extraction landed them."""
    return first_landing(batch).join(_seen_before(spark, batch, batch_id, root), on="row_index", how="left_anti")


def _best_so_far(values: DataFrame, keys: list[str], value: str, stored: DataFrame | None) -> DataFrame:
    """``keys``, ingested_at, before: the highest ``value`` of the extractions before each one.

    ``values`` holds one row per key and extraction of this micro-batch, so a
    key's window is as short as the list of extractions; ``stored`` holds the
    highest value of earlier micro-batches, if there are any.
    """
    earlier = Window.partitionBy(*keys).orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    rows = values.select(*keys, "ingested_at", F.max(value).over(earlier).alias("before"))
    if stored is None:
        return rows
    best = stored.groupBy(*keys).agg(F.max(value).alias("stored"))
    return rows.join(best, on=keys, how="left").select(*keys, "ingested_at", F.greatest("before", "stored").alias("before"))


# ---------------------------------------------------------------- de-duplication

def dedupe_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Store the source rows of the micro-batch that no earlier one delivered, each at its first landing.

    The stored rows are the memory of the stream: a restart has nothing to load.
    """
    rows = first_landing(batch)
    seen = _earlier(spark, output_dir, batch_id)
    if seen is not None:
        low, high = batch.agg(F.min("row_index"), F.max("row_index")).first()
        # As in _seen_before; a row without an index is passed on once too.
        seen = (seen.where(F.col("row_index").between(F.lit(low), F.lit(high)) | F.col("row_index").isNull())
                .select(F.col("row_index").alias("stored_index")))
        rows = rows.join(seen, F.col("row_index").eqNullSafe(F.col("stored_index")), "left_anti")
    write_partition(rows.select(*FEED_COLUMNS).sortWithinPartitions("row_index"), output_dir, "batch_id", batch_id)


def start_dedupe_city_feed(feed: DataFrame, output_dir: str, checkpoint_dir: str,
                           available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Pass each source row on once: every micro-batch adds its new rows to ``output_dir``."""
    spark = feed.sparkSession
    writer = feed.writeStream.foreachBatch(lambda df, bid: dedupe_batch(spark, df, bid, output_dir))
    return _start(writer, checkpoint_dir, available_now, interval)


# ---------------------------------------------------------------- current table (upsert)

class CurrentCityReadings:
    """The current city table below ``root``, merged when it is read.

    Every micro-batch adds the latest usable reading that it has for a known
    city and month; a repeated one replaces its own part.  Revisions reach back
    over the whole series, so rewriting the months they change would rewrite
    most of the table with every extraction.
    """

    def __init__(self, spark: SparkSession, root: str, sites: DataFrame):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/changes"
        self.sites = sites

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        latest = latest_series(known_cities(batch, self.sites), "city_id", landing=True)
        write_partition(latest, self.path, "batch_id", batch_id)

    def read(self) -> DataFrame:
        """city_id, dt, avg_temp, avg_temp_unc, row_index: for each city and month the highest row_index."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], "city_id long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, "
                                                  "row_index long")
        return latest_series(self.spark.read.parquet(self.path), "city_id")


def start_latest_city_readings(feed: DataFrame, table: CurrentCityReadings, checkpoint_dir: str,
                               available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    return _start(feed.writeStream.foreachBatch(table.merge), checkpoint_dir, available_now, interval)


# ---------------------------------------------------------------- quality monitor

def monitor_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                  sites: DataFrame) -> None:
    """One quality row per extraction in the micro-batch, judged against the
    row indexes and city months that earlier extractions delivered."""
    root = root.rstrip("/")
    known = sites.select("city_id").distinct().withColumn("_known", F.lit(True))
    row_stats = (batch.join(known, on="city_id", how="left")
                 .groupBy("ingested_at")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.col("avg_temp").isNull().cast("long")).alias("null_temp"),
                      F.sum(F.coalesce(F.isnan("avg_temp"), F.lit(False)).cast("long")).alias("nan_temp"),
                      F.sum(F.col("city_id").isNull().cast("long")).alias("null_city"),
                      F.sum((F.col("city_id").isNotNull() & F.col("_known").isNull()).cast("long"))
                      .alias("unknown_city"),
                      F.min("row_index").alias("min_index"), F.max("row_index").alias("max_index")))
    distinct = batch.select("ingested_at", "row_index", "dt", "city_id").dropDuplicates(["ingested_at", "row_index"])
    first = batch.groupBy("row_index").agg(F.min("ingested_at").alias("first_at"))
    seen = _seen_before(spark, batch, batch_id, root).withColumn("seen", F.lit(True))
    latest = (batch.where(F.col("city_id").isNotNull()).groupBy("city_id", "ingested_at")
              .agg(F.max("dt").alias("max_dt")))
    before = _best_so_far(latest, ["city_id"], "max_dt", _earlier(spark, f"{root}/city_max", batch_id))
    relanded = F.col("seen").isNotNull() | (F.col("ingested_at") > F.col("first_at"))
    late = ~relanded & F.coalesce(F.col("dt") <= F.col("before"), F.lit(False))
    index_stats = (distinct.join(first, on="row_index").join(seen, on="row_index", how="left")
                   .join(before, on=["city_id", "ingested_at"], how="left")
                   .groupBy("ingested_at")
                   .agg(F.count(F.lit(1)).alias("distinct_rows"),
                        F.sum(relanded.cast("long")).alias("relanded"),
                        F.sum(late.cast("long")).alias("late")))
    out = (row_stats.join(index_stats, on="ingested_at", how="inner")
           .select("ingested_at", "rows", "distinct_rows", "relanded", "null_temp", "nan_temp",
                   "null_city", "unknown_city", "late", "min_index", "max_index"))
    write_partition(out, f"{root}/monitor", "batch_id", batch_id)
    write_partition(latest.groupBy("city_id").agg(F.max("max_dt").alias("max_dt")), f"{root}/city_max", "batch_id", batch_id)
    _remember(batch, batch_id, root)


def start_batch_monitor(feed: DataFrame, root: str, sites: DataFrame, checkpoint_dir: str,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    spark = feed.sparkSession
    writer = feed.writeStream.foreachBatch(
        lambda df, bid: monitor_batch(spark, df, bid, root, sites))
    return _start(writer, checkpoint_dir, available_now, interval)


def read_monitor(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/monitor").drop("batch_id")


# ---------------------------------------------------------------- cleaning per micro-batch

def clean_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Clean the rows of every extraction above the mark of the extractions
    before it, each as a batch of its own; then store the mark reached."""
    root = root.rstrip("/")
    marks = _earlier(spark, f"{root}/marks", batch_id)
    low = None if marks is None else marks.agg(F.max("high_mark")).collect()[0][0]
    # One row per extraction of the micro-batch.
    reached = F.broadcast(extraction_marks(batch).select(
        "ingested_at", F.greatest("previous_mark", F.lit(low).cast("long")).alias("mark")))
    rows = (batch.join(reached, on="ingested_at").where("mark is null or row_index > mark").drop("mark")
            .withColumnRenamed("ingested_at", "batch_at"))
    rows = first_landing(rows, time_col="batch_at").where(F.col("city_id").isNotNull())
    rows = fill_null_constant(rows, ["avg_temp_unc"], 0.0)
    rows = impute_group_mean(rows, ["batch_at", "city_id"], "avg_temp")
    rows = round_measures(rows, ["avg_temp", "avg_temp_unc"])
    write_partition(rows.select("batch_at", "row_index", "city_id", "dt", "avg_temp", "avg_temp_unc"),
                    f"{root}/clean", "batch_id", batch_id)
    high = batch.agg(F.max("row_index")).collect()[0][0]
    high = low if high is None else (high if low is None else max(high, low))
    if high is not None:
        mark = spark.createDataFrame([(int(high),)], "high_mark long")
        write_partition(mark.coalesce(1), f"{root}/marks", "batch_id", batch_id)


def start_clean_city_feed(feed: DataFrame, root: str, checkpoint_dir: str,
                          available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    spark = feed.sparkSession
    writer = feed.writeStream.foreachBatch(lambda df, bid: clean_batch(spark, df, bid, root))
    return _start(writer, checkpoint_dir, available_now, interval)


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/clean"
    return spark.read.parquet(path).drop("batch_id")


# ---------------------------------------------------------------- watermarked yearly means

def yearly_sums_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, delay_months: int = 24) -> None:
    """Add the first landings of the micro-batch to the yearly sums of their cities.

    The watermark of an extraction is the latest month of the extractions before
    it, less ``delay_months``; rows dated before it are dropped.
    """
    root = root.rstrip("/")
    latest = batch.groupBy("ingested_at").agg(F.max("dt").alias("max_dt"))
    # One row per extraction: small enough to send around and for a single window.
    reached = _best_so_far(latest.withColumn("feed", F.lit(0)), ["feed"], "max_dt", _earlier(spark, f"{root}/latest", batch_id))
    limit = F.broadcast(reached.select("ingested_at", F.add_months("before", -delay_months).alias("limit")))
    kept = (_first_landings(spark, batch, batch_id, root).where(F.col("city_id").isNotNull() & is_usable("avg_temp"))
            .join(limit, on="ingested_at").where("limit is null or dt >= limit"))
    sums = (kept.groupBy("city_id", F.year("dt").cast("int").alias("year"))
            .agg(F.sum("avg_temp").alias("total"), F.count(F.lit(1)).alias("readings")))
    write_partition(sums, f"{root}/sums", "batch_id", batch_id)
    write_partition(latest.select(F.lit(0).alias("feed"), "max_dt").coalesce(1), f"{root}/latest", "batch_id", batch_id)
    _remember(batch, batch_id, root)


def start_yearly_means(feed: DataFrame, root: str, checkpoint_dir: str, delay_months: int = 24,
                       available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Store the sums that each micro-batch adds under its batch id."""
    spark = feed.sparkSession
    writer = feed.writeStream.foreachBatch(lambda df, bid: yearly_sums_batch(spark, df, bid, root, delay_months))
    return _start(writer, checkpoint_dir, available_now, interval)


def read_yearly_means(spark: SparkSession, root: str) -> DataFrame:
    """city_id, year, mean_temp, readings over the sums of all micro-batches."""
    path = f"{root.rstrip('/')}/sums"
    if not exists(spark, path):
        return spark.createDataFrame([], "city_id long, year int, mean_temp double, readings long")
    return (spark.read.parquet(path).groupBy("city_id", "year")
            .agg((F.sum("total") / F.sum("readings")).alias("mean_temp"), F.sum("readings").alias("readings")))


# ---------------------------------------------------------------- heat records

def alert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, sites: DataFrame) -> None:
    """Store an alert for every reading that beats its city's record for the calendar month.

    A source row counts once, in its earliest extraction.  The record it must
    beat is the highest temperature that counted in earlier extractions; rows of
    one extraction do not compete, and without a record there is no alert.
    """
    root = root.rstrip("/")
    keys = ["city_id", "month"]
    counted = (known_cities(_first_landings(spark, batch, batch_id, root).where(is_usable("avg_temp")), sites)
               .withColumn("month", F.month("dt")))
    # Of equal temperatures the earliest month holds the record.
    record = F.struct(F.col("avg_temp").alias("temp"), (-F.unix_date(F.col("dt").cast("date"))).alias("back"))
    best = counted.groupBy(*keys, "ingested_at").agg(F.max(record).alias("record"))
    standing = _best_so_far(best, keys, "record", _earlier(spark, f"{root}/records", batch_id))
    alerts = (counted.join(standing, on=[*keys, "ingested_at"]).where(F.col("avg_temp") > F.col("before.temp"))
              .select("row_index", "city_id", "dt", "avg_temp", "ingested_at", F.col("before.temp").alias("record_temp"),
                      F.date_from_unix_date(-F.col("before.back")).cast("timestamp_ntz").alias("record_dt")))
    write_partition(alerts, f"{root}/alerts", "batch_id", batch_id)
    write_partition(best.groupBy(*keys).agg(F.max("record").alias("record")), f"{root}/records", "batch_id", batch_id)
    _remember(batch, batch_id, root)


def start_record_alerts(feed: DataFrame, root: str, sites: DataFrame, checkpoint_dir: str,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Raise each alert once: a repeated micro-batch stores the same alerts in the same place."""
    spark = feed.sparkSession
    writer = feed.writeStream.foreachBatch(lambda df, bid: alert_batch(spark, df, bid, root, sites))
    return _start(writer, checkpoint_dir, available_now, interval)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """row_index, city_id, dt, avg_temp, ingested_at, record_temp, record_dt."""
    return spark.read.parquet(f"{root.rstrip('/')}/alerts").drop("batch_id")
