"""Incremental extraction, cursor marks and resumable surrogate keys.

A landing area keeps one folder per batch (``batch_id=N``) and a mark log
with one row per committed batch.  A batch is written first and its mark
last, and a retry of the same batch overwrites its own folder, so a crash
at any point neither loses nor repeats rows.  Readers only see batches whose
mark is committed.  Only marks and counters (single values) reach the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.functions.times import instant, mark_literal, utc_aware
from climstar.operators.cleaning import fill_null_constant, impute_group_mean, round_measures
from climstar.operators.keys import resume_keys
from climstar.operators.series import first_landing, one_per_row_index
from climstar.plans.cleaning import GLOBAL_COLUMNS
from climstar.session import stored
from climstar.sources.files import exists, write_partition

MARK_SCHEMA_LONG = "batch_id long, high_mark long, previous_mark long, landed_at timestamp"
MARK_SCHEMA_TIME = "batch_id long, high_mark timestamp_ntz, previous_mark timestamp_ntz, landed_at timestamp"


def extract_after_key(source: DataFrame, cursor: str, mark, run_at: _dt.datetime) -> DataFrame:
    """Source rows with ``cursor > mark`` (all when mark is None), one per
    cursor value, stamped with ``run_at``.  The mark is a literal, so the
    filter is pushed to the source scan (Parquet or JDBC)."""
    rows = source
    if mark is not None:
        # Few rows of a large source: store them, so that the steps below do not each search the source.
        rows = stored(rows.where(F.col(cursor) > mark_literal(mark)), "new-rows")
    cols = rows.columns
    rows = one_per_row_index(rows, cursor)
    return (rows.select(*[c for c in cols if c != "ingested_at"])
            .withColumn("ingested_at", instant(run_at)))


def global_source_rows(global_temps: DataFrame) -> DataFrame:
    """The global source as distinct (dt, eight measures) rows, each with the
    time it was first landed."""
    return (global_temps.groupBy("dt", *GLOBAL_COLUMNS)
            .agg(F.min("ingested_at").alias("first_landed")))


def extract_after_date(global_temps: DataFrame, mark: _dt.datetime | None,
                       run_at: _dt.datetime) -> DataFrame:
    """Global months dated strictly after ``mark`` (compared as timestamps);
    a month with several distinct rows keeps the one landed first."""
    rows = global_source_rows(global_temps)
    if mark is not None:
        rows = rows.where(F.col("dt") > mark_literal(mark))
    first = (rows.groupBy("dt")
             .agg(F.min(F.struct("first_landed", *GLOBAL_COLUMNS)).alias("w"))
             .select("dt", *[F.col(f"w.{c}").alias(c) for c in GLOBAL_COLUMNS]))
    return first.withColumn("ingested_at", instant(run_at))


class LandingArea:
    """Append-only landing folder of one feed with its cursor mark log."""

    def __init__(self, spark: SparkSession, root: str, cursor: str, time_cursor: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cursor = cursor
        self.schema = MARK_SCHEMA_TIME if time_cursor else MARK_SCHEMA_LONG

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def marks_path(self) -> str:
        return f"{self.root}/marks"

    def marks(self) -> DataFrame:
        """batch_id, high_mark, previous_mark, landed_at of committed batches."""
        if not exists(self.spark, self.marks_path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.marks_path)

    def last_mark(self, before: int | None = None):
        """(batch_id, high_mark) of the newest committed batch, or (None, None).

        ``before`` leaves out that batch and later ones."""
        marks = self.marks() if before is None else self.marks().where(F.col("batch_id") < before)
        row = marks.orderBy(F.col("batch_id").desc()).limit(1).collect()
        return (row[0]["batch_id"], row[0]["high_mark"]) if row else (None, None)

    def land(self, batch: DataFrame, batch_id: int | None = None, landed_at=None):
        """Write ``batch`` as the next batch, then commit its mark.

        Returns (batch_id, high_mark).  Rows up to the mark of the batches
        before are landed already and left out, so an extraction that is run
        again from an old mark lands nothing twice, and a retried batch keeps
        its true previous mark.  An empty batch repeats the previous mark; with
        no previous mark and no rows no mark is written.
        """
        last_id, _ = self.last_mark()
        bid = batch_id if batch_id is not None else (0 if last_id is None else last_id + 1)
        _, last = self.last_mark(before=bid)
        if last is not None:
            batch = batch.where(F.col(self.cursor) > mark_literal(last))
        write_partition(batch, self.data_path, "batch_id", bid)
        written = self.spark.read.parquet(f"{self.data_path}/batch_id={bid}")
        new = written.agg(F.max(self.cursor)).collect()[0][0]
        high = new if new is not None else last
        if high is not None:
            at = utc_aware(landed_at or _dt.datetime.now(_dt.timezone.utc))
            mark = self.spark.createDataFrame([(bid, high, last, at)], self.schema).drop("batch_id")
            write_partition(mark.coalesce(1), self.marks_path, "batch_id", bid)
        return bid, high

    def committed(self) -> DataFrame:
        """Landed rows of committed batches, with their batch_id."""
        last_id, _ = self.last_mark()
        if last_id is None or not exists(self.spark, self.data_path):
            return None
        return self.spark.read.parquet(self.data_path).where(F.col("batch_id") <= F.lit(last_id))


class KeyStore:
    """Surrogate keys of a natural key, stored per run with a counter log.

    Stored names never change id; each run that adds names stores them and
    the next free id.
    """

    def __init__(self, spark: SparkSession, root: str, key_cols: list[str], id_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_cols = key_cols
        self.id_col = id_col

    def keys(self, before_run: int | None = None) -> DataFrame | None:
        path = f"{self.root}/keys"
        if not exists(self.spark, path):
            return None
        df = self.spark.read.parquet(path)
        if before_run is not None:
            df = df.where(F.col("run_id") < F.lit(before_run))
        return df.select(*self.key_cols, self.id_col)

    def next_id(self, before_run: int | None = None) -> int:
        path = f"{self.root}/counter"
        if not exists(self.spark, path):
            return 0
        df = self.spark.read.parquet(path)
        if before_run is not None:
            df = df.where(F.col("run_id") < F.lit(before_run))
        value = df.agg(F.max("next_id")).collect()[0][0]
        return 0 if value is None else int(value)

    def assign(self, names: DataFrame, run_id: int, processed_at=None) -> DataFrame:
        """Store ids for names not seen before ``run_id``; return all keys."""
        existing = self.keys(before_run=run_id)
        start = self.next_id(before_run=run_id)
        fresh = resume_keys(names, self.key_cols, existing, self.id_col, start)
        write_partition(fresh, f"{self.root}/keys", "run_id", run_id)
        added = self.spark.read.parquet(f"{self.root}/keys/run_id={run_id}")
        top = added.agg(F.max(self.id_col)).collect()[0][0]
        if top is not None:
            at = processed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            counter = self.spark.createDataFrame([(int(top) + 1, at)], "next_id long, processed_at timestamp")
            write_partition(counter.coalesce(1), f"{self.root}/counter", "run_id", run_id)
        return self.keys(before_run=run_id + 1)


def country_key_resume(sites: DataFrame, country_temps: DataFrame, store: KeyStore) -> DataFrame:
    """Two key runs: run 1 sees the cities and the earliest extraction of the
    country feed, run 2 the whole feed.  Returns country, country_id, first_run."""
    first_at = country_temps.agg(F.min("ingested_at")).collect()[0][0]
    run1 = (sites.select("country")
            .unionByName(country_temps.where(F.col("ingested_at") == F.lit(first_at)).select("country"))
            .where(F.col("country").isNotNull()))
    store.assign(run1, 0)
    run2 = country_temps.select("country").where(F.col("country").isNotNull())
    keys = store.assign(run2, 1)
    first = store.keys(before_run=1).select("country").withColumn("first_run", F.lit(True))
    return (keys.join(first, on="country", how="left")
            .select("country", "country_id", F.coalesce("first_run", F.lit(False)).alias("first_run")))


def extraction_marks(feed: DataFrame) -> DataFrame:
    """ingested_at, previous_mark, high_mark: the cursor before and after each
    extraction of the feed; a repeated landing leaves it where it was."""
    reached = feed.groupBy("ingested_at").agg(F.max("row_index").alias("top"))
    # One row per extraction, so the single window partition stays small.
    w = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, 0)
    marks = reached.select("ingested_at", F.max("top").over(w).alias("high_mark"))
    return marks.select("ingested_at", F.lag("high_mark").over(Window.orderBy("ingested_at")).alias("previous_mark"),
                        "high_mark")


def clean_feed_by_batches(feed: DataFrame, root: str) -> DataFrame:
    """Clean every extraction of the feed as its own batch (imputation means per batch).

    An extraction's batch holds its rows above the mark of the extractions
    before, one per row_index, so a repeated landing adds nothing.  Writes the
    marks and the clean rows, one ``batch`` partition per extraction, below
    ``root``, and returns batch_at, row_index, city_id, dt, avg_temp, avg_temp_unc.
    """
    spark = feed.sparkSession
    extraction_marks(feed).coalesce(1).write.mode("overwrite").parquet(f"{root}/marks")
    # One row per extraction is sent to the feed: a join on the extraction time
    # would put the first extraction, most of the feed, into one task.
    marks = F.broadcast(spark.read.parquet(f"{root}/marks").select("ingested_at", "previous_mark"))
    above = F.col("previous_mark").isNull() | (F.col("row_index") > F.col("previous_mark"))
    batch = (feed.join(marks, on="ingested_at", how="inner").where(above & F.col("city_id").isNotNull())
             .select("row_index", "city_id", "dt", "avg_temp", "avg_temp_unc", F.col("ingested_at").alias("batch_at")))
    batch = first_landing(batch, time_col="batch_at")
    batch = fill_null_constant(batch, ["avg_temp_unc"], 0.0)
    batch = impute_group_mean(batch, ["batch_at", "city_id"], "avg_temp")
    batch = round_measures(batch, ["avg_temp", "avg_temp_unc"])
    (batch.withColumn("batch", F.unix_micros("batch_at"))
     .write.mode("overwrite").partitionBy("batch").parquet(f"{root}/clean"))
    return spark.read.parquet(f"{root}/clean").select(
        "batch_at", "row_index", "city_id", "dt", "avg_temp", "avg_temp_unc")
