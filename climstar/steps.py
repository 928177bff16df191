"""Single-operator jobs: each applies one operator of the pipeline to the
landed tables, so that an operator can be run and inspected on its own.

Every function takes ``(spark, tables_dir)`` like the jobs in
:mod:`climstar.jobs`.  Where an operator needs an earlier state (a previous
mark, stored keys), the state is derived from the tables themselves: the
earliest extraction of a feed plays the previous run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.functions.numeric import null_or_nan_to, round3
from climstar.functions.text import format_timestamp as timestamp_text
from climstar.functions.text import replace_invalid_utf8 as valid_text
from climstar.functions.times import instant
from climstar.operators.cleaning import group_mean as group_mean_op
from climstar.operators.cleaning import impute_column_mean as column_mean_op
from climstar.operators.cleaning import impute_group_mean as group_impute_op
from climstar.operators.keys import dense_index
from climstar.operators.series import one_per_row_index
from climstar.plans import cleaning, incremental, normalize, star
from climstar.session import fresh_work_dir
from climstar.sources.tables import Sources


def _first_extraction(feed: DataFrame):
    return feed.agg(F.min("ingested_at")).first()[0]


def _run_time() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _two_landings(spark: SparkSession, tables_dir: str) -> incremental.LandingArea:
    """Land the city feed in two runs: the earliest extraction, then every
    source row above the first run's mark."""
    feed = Sources(spark, tables_dir).city_temps
    first = feed.where(F.col("ingested_at") == F.lit(_first_extraction(feed)))
    area = incremental.LandingArea(spark, fresh_work_dir(spark, "landing"), "row_index")
    _, mark = area.land(incremental.extract_after_key(first, "row_index", None, _run_time()))
    area.land(incremental.extract_after_key(feed, "row_index", mark, _run_time()))
    return area


# ---------------------------------------------------------------- landing and marks

def landing_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed city rows after two incremental runs (new rows appended, old kept)."""
    return _two_landings(spark, tables_dir).committed()


def watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mark log after two incremental runs: batch_id, high_mark, previous_mark."""
    return _two_landings(spark, tables_dir).marks().select("batch_id", "high_mark", "previous_mark")


def watermark_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest mark (for extraction) and the one before it (for cleaning)."""
    marks = _two_landings(spark, tables_dir).marks()
    return marks.orderBy(F.col("batch_id").desc()).limit(1).select(
        F.col("high_mark").alias("latest_mark"), F.col("previous_mark").alias("cleaning_low_mark"))


def batch_after_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City rows above the earliest extraction's high mark."""
    feed = Sources(spark, tables_dir).city_temps
    first = feed.where(F.col("ingested_at") == F.lit(_first_extraction(feed)))
    mark = first.agg(F.max("row_index")).first()[0]
    return cleaning.batch_after_mark(feed, "row_index", mark)


def batch_after_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global rows dated after the earliest extraction's latest month."""
    feed = Sources(spark, tables_dir).global_temps
    first = feed.where(F.col("ingested_at") == F.lit(_first_extraction(feed)))
    mark = first.agg(F.max("dt")).first()[0]
    return cleaning.batch_after_mark(feed, "dt", mark)


def empty_batch_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning a batch above the newest mark: a typed, empty clean table."""
    feed = Sources(spark, tables_dir).city_temps
    top = feed.agg(F.max("row_index")).first()[0]
    return cleaning.clean_city_readings(feed, low_mark=top)


def key_counter_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country key counter log after two key runs: run_id, next_id."""
    src = Sources(spark, tables_dir)
    store = incremental.KeyStore(spark, fresh_work_dir(spark, "key_counter"), ["country"], "country_id")
    incremental.country_key_resume(src.city_sites, src.country_temps, store)
    return spark.read.parquet(f"{store.root}/counter").select("run_id", "next_id")


# ---------------------------------------------------------------- projections and scalar functions

def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country lookup with its columns renamed for the dimension."""
    return Sources(spark, tables_dir).country_names.select(
        F.col("country").alias("name"), F.col("full_name").alias("display_name"))


def ingest_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows stamped with one landing time for the whole batch."""
    feed = Sources(spark, tables_dir).city_temps.drop("ingested_at")
    return feed.withColumn("ingested_at", instant(_run_time()))


def fill_null_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City readings with NULL or NaN uncertainty set to 0."""
    feed = Sources(spark, tables_dir).city_temps
    return feed.withColumn("avg_temp_unc", null_or_nan_to("avg_temp_unc", 0.0))


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City readings with both measures rounded to 3 decimals."""
    feed = Sources(spark, tables_dir).city_temps
    return feed.withColumns({"avg_temp": round3("avg_temp"), "avg_temp_unc": round3("avg_temp_unc")})


def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City readings with the month as ``yyyy-MM-dd HH:mm:ss`` text."""
    feed = Sources(spark, tables_dir).city_temps
    return feed.select("row_index", timestamp_text("dt").alias("dt_text"))


def replace_invalid_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City snapshot names with invalid UTF-8 sequences replaced by '?'."""
    sites = Sources(spark, tables_dir).city_sites
    return sites.select("city_id", valid_text("city").alias("city"), valid_text("country").alias("country"))


# ---------------------------------------------------------------- aggregations and set operations

def group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: the exact mean of its readings (NaN if any reading is NaN)."""
    rows = one_per_row_index(Sources(spark, tables_dir).city_temps).where(F.col("city_id").isNotNull())
    return group_mean_op(rows, ["city_id"], "avg_temp", "mean_temp")


def impute_group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City readings with NULL temperatures filled with their city's mean."""
    rows = one_per_row_index(Sources(spark, tables_dir).city_temps).where(F.col("city_id").isNotNull())
    return group_impute_op(rows, ["city_id"], "avg_temp")


def impute_column_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global months with NULL or NaN measures filled with the column mean."""
    months = cleaning.first_landed_months(Sources(spark, tables_dir).global_temps)
    return column_mean_op(months, cleaning.GLOBAL_MEASURES)


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per city of the raw file; its first valid line gives the coordinates."""
    return normalize.city_table(normalize.valid_lines(Sources(spark, tables_dir).city_obs))


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest extraction and all later ones concatenated by name, duplicates kept."""
    feed = Sources(spark, tables_dir).city_temps
    first_at = _first_extraction(feed)
    return (feed.where(F.col("ingested_at") == F.lit(first_at))
            .unionByName(feed.where(F.col("ingested_at") > F.lit(first_at)), allowMissingColumns=True))


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct country names of the cities and the country readings."""
    src = Sources(spark, tables_dir)
    return star.country_names_seen(src.city_sites, src.country_temps)


# ---------------------------------------------------------------- keys and joins

def dense_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw file lines numbered 0..n-1 in line order."""
    lines = Sources(spark, tables_dir).city_obs.select("line_no")
    return dense_index(lines, ["line_no"], "row_index")


def identity_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed city rows each given a distinct key from 1."""
    return dense_index(Sources(spark, tables_dir).city_temps, [], "temp_id", start=1)


def join_group_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City readings with their city's mean attached."""
    rows = one_per_row_index(Sources(spark, tables_dir).city_temps).where(F.col("city_id").isNotNull())
    stats = group_mean_op(rows, ["city_id"], "avg_temp", "city_mean")
    return rows.join(stats, on="city_id", how="inner")


def join_full_outer_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and global readings aligned on the month, keeping both sides."""
    from climstar.jobs import StarInputs
    s = StarInputs(spark, tables_dir)
    country = s.country_rows().select("dt", "country_detail_id")
    world = s.global_rows().select("dt", "global_detail_id")
    paired = country.join(world, on="dt", how="left")
    alone = (world.join(country.select("dt").distinct(), on="dt", how="left_anti")
             .select("dt", F.lit(None).cast("long").alias("country_detail_id"), "global_detail_id"))
    return paired.unionByName(alone)
