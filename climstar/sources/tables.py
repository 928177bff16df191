"""Readers for the landed source tables (one Parquet table per source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("city_obs", "city_sites", "city_site_snapshots", "city_temps", "country_temps",
                 "global_temps", "country_names")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Sources:
    """Lazy access to the landed tables below one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
