"""Relational sources and sinks through Spark's JDBC data source.

Reads are split into ``num_partitions`` ranges of a numeric column so that a
large table is read by many tasks; cursor predicates are plain filters, which
Spark pushes into the database's WHERE clause.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.functions.times import mark_literal


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A whole database table; partitioned by ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def after_key(df: DataFrame, cursor: str, mark: int | None) -> DataFrame:
    """Rows whose integer cursor is strictly above ``mark`` (all when None)."""
    return df if mark is None else df.where(F.col(cursor) > mark_literal(mark))


def after_time(df: DataFrame, cursor: str, mark: _dt.datetime | None) -> DataFrame:
    """Rows dated strictly after ``mark``, compared as timestamps (never as text)."""
    return df if mark is None else df.where(F.col(cursor) > mark_literal(mark))


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Recreate ``table`` from ``df``."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
