"""Audits of the landed city feed and of the reference data.

The landed feed is append-only: every extraction (one ``ingested_at``) adds
the source rows above the previous cursor, some extractions are landed twice
and the source sometimes revises a month under a new row number.  These jobs
measure that behaviour.  Distinct counts are computed in two aggregation
phases (first per key, then per group) so no group's raw rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climstar.functions.coordinates import coordinate_fault
from climstar.functions.numeric import is_usable, months_between_firsts
from climstar.operators.series import first_landing, one_per_row_index


def dedupe_landed_readings(feed: DataFrame) -> DataFrame:
    """One row per row_index with its values and the earliest landing time."""
    return first_landing(feed.select("row_index", "dt", "avg_temp", "avg_temp_unc",
                                     "city_id", "ingested_at"))


def extraction_marks(feed: DataFrame) -> DataFrame:
    """ingested_at, batch_max: the largest row_index each extraction landed."""
    return feed.groupBy("ingested_at").agg(F.max("row_index").alias("batch_max"))


def watermark_history(feed: DataFrame) -> DataFrame:
    """ingested_at, high_mark, previous_mark per extraction in time order.

    The window runs over one row per extraction, a handful per year.
    """
    w = Window.orderBy("ingested_at")
    marks = extraction_marks(feed).withColumn(
        "high_mark", F.max("batch_max").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marks.select("ingested_at", "high_mark",
                        F.lag("high_mark").over(w).alias("previous_mark"))


def prior_city_max_dt(feed: DataFrame) -> DataFrame:
    """city_id, ingested_at, prior_max_dt: the latest dt of the city among all
    earlier extractions (NULL when there is none)."""
    per_batch = (feed.where(F.col("city_id").isNotNull())
                 .groupBy("city_id", "ingested_at").agg(F.max("dt").alias("batch_max_dt")))
    w = (Window.partitionBy("city_id").orderBy("ingested_at")
         .rowsBetween(Window.unboundedPreceding, -1))
    return per_batch.select("city_id", "ingested_at",
                            F.max("batch_max_dt").over(w).alias("prior_max_dt"))


def _landings(feed: DataFrame) -> DataFrame:
    """One row per (extraction, row_index) with the row's first landing time."""
    first = feed.groupBy("row_index").agg(F.min("ingested_at").alias("first_at"))
    pairs = feed.select("ingested_at", "row_index", "dt", "city_id").dropDuplicates(
        ["ingested_at", "row_index"])
    return pairs.join(first, on="row_index", how="inner").withColumn(
        "relanded", F.col("first_at") < F.col("ingested_at"))


def late_arrivals_report(feed: DataFrame) -> DataFrame:
    """row_index, city_id, dt, ingested_at, prior_max_dt for rows whose month
    is not after months of the same city landed by earlier extractions."""
    first = first_landing(feed.where(F.col("city_id").isNotNull())
                          .select("row_index", "city_id", "dt", "ingested_at"))
    prior = prior_city_max_dt(feed)
    return (first.join(prior, on=["city_id", "ingested_at"], how="inner")
            .where(F.col("dt") <= F.col("prior_max_dt"))
            .select("row_index", "city_id", "dt", "ingested_at", "prior_max_dt"))


def batch_quality_summary(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Quality figures per extraction: rows, distinct_rows, relanded, null_temp,
    nan_temp, null_city, unknown_city, late, min_index, max_index."""
    known = sites.select("city_id").distinct().withColumn("_known", F.lit(True))
    row_stats = (feed.join(known, on="city_id", how="left")
                 .groupBy("ingested_at")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.col("avg_temp").isNull().cast("long")).alias("null_temp"),
                      F.sum(F.coalesce(F.isnan("avg_temp"), F.lit(False)).cast("long")).alias("nan_temp"),
                      F.sum(F.col("city_id").isNull().cast("long")).alias("null_city"),
                      F.sum((F.col("city_id").isNotNull() & F.col("_known").isNull()).cast("long"))
                      .alias("unknown_city"),
                      F.min("row_index").alias("min_index"),
                      F.max("row_index").alias("max_index")))
    landings = _landings(feed).join(prior_city_max_dt(feed), on=["city_id", "ingested_at"], how="left")
    late = ~F.col("relanded") & F.col("prior_max_dt").isNotNull() & (F.col("dt") <= F.col("prior_max_dt"))
    index_stats = (landings.groupBy("ingested_at")
                   .agg(F.count(F.lit(1)).alias("distinct_rows"),
                        F.sum(F.col("relanded").cast("long")).alias("relanded"),
                        F.sum(late.cast("long")).alias("late")))
    return (row_stats.join(index_stats, on="ingested_at", how="inner")
            .select("ingested_at", "rows", "distinct_rows", "relanded", "null_temp", "nan_temp",
                    "null_city", "unknown_city", "late", "min_index", "max_index")
            .orderBy("ingested_at"))


def revised_readings(feed: DataFrame) -> DataFrame:
    """city_id, dt, versions, first_temp, last_temp for months delivered under
    more than one row_index."""
    rows = (one_per_row_index(feed.select("row_index", "city_id", "dt", "avg_temp", "ingested_at"))
            .where(F.col("city_id").isNotNull()))
    return (rows.groupBy("city_id", "dt")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min_by("avg_temp", "row_index").alias("first_temp"),
                 F.max_by("avg_temp", "row_index").alias("last_temp"))
            .where(F.col("versions") >= 2))


def orphan_city_readings(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """city_id (NULL as one group), readings, first_dt, last_dt for readings
    whose city is missing from the snapshot."""
    rows = one_per_row_index(feed.select("row_index", "city_id", "dt", "ingested_at"))
    orphans = rows.join(sites.select("city_id").distinct(), on="city_id", how="left_anti")
    return (orphans.groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")))


def city_coverage_report(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """city_id, known, first_dt, last_dt, months, with_temp, span_months."""
    months = (feed.where(F.col("city_id").isNotNull())
              .groupBy("city_id", "dt")
              .agg(F.max(is_usable("avg_temp").cast("int")).alias("usable")))
    per_city = (months.groupBy("city_id")
                .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                     F.count(F.lit(1)).alias("months"),
                     F.sum("usable").cast("long").alias("with_temp")))
    known = sites.select("city_id").distinct().withColumn("known", F.lit(True))
    return (per_city.join(known, on="city_id", how="left")
            .select("city_id", F.coalesce("known", F.lit(False)).alias("known"), "first_dt",
                    "last_dt", "months", "with_temp",
                    (months_between_firsts("last_dt", "first_dt") + 1).cast("long").alias("span_months")))


def country_coverage_report(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """country, in_lookup, first_dt, last_dt, months, with_temp, span_months:
    reporting coverage of every exact country spelling in the country feed."""
    months = (feed.where(F.col("country").isNotNull())
              .groupBy("country", "dt")
              .agg(F.max(is_usable("avg_temp").cast("int")).alias("usable")))
    per_country = (months.groupBy("country")
                   .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                        F.count(F.lit(1)).alias("months"),
                        F.sum("usable").cast("long").alias("with_temp")))
    listed = lookup.select("country").distinct().withColumn("in_lookup", F.lit(True))
    return (per_country.join(listed, on="country", how="left")
            .select("country", F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"), "first_dt",
                    "last_dt", "months", "with_temp",
                    (months_between_firsts("last_dt", "first_dt") + 1).cast("long").alias("span_months")))


def missing_month_gaps(feed: DataFrame) -> DataFrame:
    """city_id, gap_start, gap_end, months for each run of absent months inside
    a city's span (a month is present with any row, whatever its values)."""
    present = feed.where(F.col("city_id").isNotNull()).select("city_id", "dt").distinct()
    nxt = F.lead("dt").over(Window.partitionBy("city_id").orderBy("dt"))
    steps = present.select("city_id", "dt", nxt.alias("next_dt"))
    gap = months_between_firsts("next_dt", "dt") - 1
    return (steps.where(gap > 0)
            .select("city_id",
                    F.add_months(F.col("dt"), 1).cast("timestamp_ntz").alias("gap_start"),
                    F.add_months(F.col("next_dt"), -1).cast("timestamp_ntz").alias("gap_end"),
                    gap.cast("int").alias("months")))


def country_name_reconciliation(sites: DataFrame, country_temps: DataFrame,
                                lookup: DataFrame) -> DataFrame:
    """country, in_cities, in_readings, in_lookup, lookup_entries, folded."""
    def flags(df, flag):
        return (df.select("country").where(F.col("country").isNotNull()).distinct()
                .withColumn(flag, F.lit(True)))
    entries = (lookup.where(F.col("country").isNotNull()).groupBy("country")
               .agg(F.count(F.lit(1)).alias("lookup_entries"))
               .withColumn("in_lookup", F.lit(True)))
    names = (flags(sites, "in_cities")
             .join(flags(country_temps, "in_readings"), on="country", how="full")
             .join(entries, on="country", how="full"))
    folded = F.lower(F.regexp_replace(F.col("country"), r"(?U)^\s+|\s+$", ""))
    return names.select("country",
                        F.coalesce("in_cities", F.lit(False)).alias("in_cities"),
                        F.coalesce("in_readings", F.lit(False)).alias("in_readings"),
                        F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"),
                        F.coalesce("lookup_entries", F.lit(0)).cast("long").alias("lookup_entries"),
                        folded.alias("folded"))


def coordinate_faults(sites: DataFrame) -> DataFrame:
    """city_id, field, value, fault: the first failing check of each faulty
    coordinate of the snapshot."""
    per_field = [
        sites.select("city_id", F.lit(field).alias("field"), F.col(field).alias("value"),
                     coordinate_fault(field, field).alias("fault"))
        for field in ("latitude", "longitude")
    ]
    return per_field[0].unionByName(per_field[1]).where(F.col("fault").isNotNull())


def city_name_ambiguity(sites: DataFrame) -> DataFrame:
    """city, countries, country_list for names used in several countries.

    The list per name holds distinct countries only, bounded by the number of
    countries."""
    pairs = (sites.where(F.col("city").isNotNull() & F.col("country").isNotNull())
             .select("city", "country").distinct())
    return (pairs.groupBy("city")
            .agg(F.count(F.lit(1)).alias("countries"),
                 F.array_sort(F.collect_list("country")).alias("country_list"))
            .where(F.col("countries") >= 2))
