"""Reports that are published after every warehouse run, from sums stored with each load.

A load adds one small table: for every city, country and year the exact sum and
the number of the temperatures that the load stored.  Sums of all loads added up
give the exact means, so a report after a new load reads these tables and never
the readings of earlier loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.functions.numeric import EXACT_LIMIT, as_decimal, is_usable, usable_or_null
from climstar.plans.warehouse import SourceTables, Warehouse, extraction_runs, refresh_warehouse
from climstar.sources.files import write_partition

RANKED = ("city", "country")   # reports that name the first k subjects
YEARLY = {"land": "land_avg", "land_ocean": "land_ocean_avg"}  # reports that rank every year


def load_sums(warehouse: Warehouse, load_id: int) -> DataFrame:
    """report, subject, total, rough, largest, readings: sums over the detail rows of one load.

    ``rough`` and ``largest`` serve values too large for exact decimals.
    """
    def of_load(name: str) -> DataFrame:
        return warehouse.read(name).where(F.col("load_id") == load_id)

    def summed(rows: DataFrame, report: str, subject: str, value: str) -> DataFrame:
        return (rows.where(is_usable(value)).groupBy(F.col(subject).cast("string").alias("subject"))
                .agg(F.sum(as_decimal(value)).alias("total"), F.sum(usable_or_null(value)).alias("rough"),
                     F.max(F.abs(value)).alias("largest"), F.count(F.lit(1)).alias("readings"))
                .select(F.lit(report).alias("report"), "*"))

    # A country with several display names has several rows in its dimension.
    names = warehouse.read("country_dimension").select("country_id", "country").distinct()
    # The month of a global reading is known to the fact alone, which may repeat it for many cities.
    months = (of_load("temperature_fact").where("global_detail_id is not null")
              .select("global_detail_id", F.year("dt").alias("year")).distinct())
    world = of_load("global_detail").join(months, on="global_detail_id")
    parts = [summed(of_load("city_detail"), "city", "city_id", "avg_temp"),
             summed(of_load("country_detail").join(names, on="country_id"), "country", "country", "avg_temp"),
             *[summed(world, report, "year", value) for report, value in YEARLY.items()]]
    return reduce(DataFrame.unionByName, parts)


def rank_sums(sums: DataFrame, k: int) -> DataFrame:
    """report, rank, subject, mean_temp, readings from the sums of any number of loads."""
    added = sums.groupBy("report", "subject").agg(*[F.sum(c).alias(c) for c in ("total", "rough", "readings")],
                                                  F.max("largest").alias("largest"))
    exact = F.col("total") / F.col("readings").cast("decimal(12,0)")
    # Beyond the exact range the mean of the doubles counts; it carries no decimals anyway.
    huge = F.when(F.col("largest") >= EXACT_LIMIT, F.col("rough") / F.col("readings"))
    means = added.withColumns({"huge": huge, "exact": F.when(huge.isNull(), exact)})
    # City ids and years are ordered as numbers, names by their bytes.
    number = F.when(F.col("report") != "country", F.col("subject").try_cast("long"))
    place = F.row_number().over(Window.partitionBy("report").orderBy(
        F.coalesce("huge", F.col("exact").cast("double")).desc(), F.col("exact").desc(), number, "subject"))
    named, yearly = (means.where(c) for c in (F.col("report").isin(*RANKED), ~F.col("report").isin(*RANKED)))
    return (named.withColumn("rank", place).where(F.col("rank") <= k)
            .unionByName(yearly.withColumn("rank", place))
            .select("report", "rank", "subject",
                    F.coalesce("huge", F.round("exact", 3).cast("double")).alias("mean_temp"), "readings"))


class PublishedReports:
    """The reports of every run of the warehouse below ``root``, beside the sums they come from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")

    def publish(self, run_id: int, k: int = 5) -> None:
        """Store the sums of load ``run_id`` and the reports over all loads up to it.

        Publishing a run again replaces what it published before.
        """
        write_partition(load_sums(self.warehouse, run_id).coalesce(1), f"{self.root}/sums", "load_id", run_id)
        sums = self.spark.read.parquet(f"{self.root}/sums").where(F.col("load_id") <= run_id)
        write_partition(rank_sums(sums, k).coalesce(1), f"{self.root}/reports", "run_id", run_id)

    def read(self) -> DataFrame:
        """run (from 1), report, rank, subject, mean_temp, readings."""
        return self.spark.read.parquet(f"{self.root}/reports").select(
            (F.col("run_id") + 1).cast("int").alias("run"), "report", "rank", "subject", "mean_temp", "readings")


def publish_by_run(spark: SparkSession, sources: SourceTables, root: str, k: int = 5) -> DataFrame:
    """Load a new warehouse one extraction at a time and publish the reports after every run."""
    reports = PublishedReports(spark, root)
    for batch in extraction_runs(sources):
        reports.publish(refresh_warehouse(spark, batch, root), k)
    return reports.read()
