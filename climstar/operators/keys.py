"""Dense surrogate keys without a single-task window.

``row_number()`` over an un-partitioned window moves every row to one task.
Instead the rows are written as Parquet, range-partitioned and sorted on the
order key, and numbered from where they lie: a row's position in its file, which
the Parquet reader supplies, plus the number of rows in the files before it.
Those totals take one small row per file.

The files never change, so a lost executor or a repeated stage gives every row
the same number again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climstar.session import COMPRESSION, fresh_work_dir, stored

MOST_BYTES, LEAST_BYTES = 128 << 20, 1 << 20  # of one task


def tasks_for(df: DataFrame) -> int:
    """Number of partitions for sorting ``df``, from its plan's estimated size.

    The session's shuffle setting, but fewer for small tables and more for large
    ones, so that a task stays between LEAST_BYTES and MOST_BYTES.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The estimate of a join can be far too high; 100 times the setting is enough tasks for any table.
    return min(max(1, math.ceil(size / MOST_BYTES), min(usual, size // LEAST_BYTES)), 100 * usual)


def dense_index(df: DataFrame, order_cols: list, name: str, start: int | Column = 0,
                partitions: int | None = None, read_often: bool = False) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely for the numbering to be
    repeatable.  With no order columns the numbering follows the current
    partitioning (useful for identity keys where any order will do).
    ``start`` may be a Python int or a long ``Column`` literal.  ``read_often``:
    see :func:`number_stored`.
    """
    path = fresh_work_dir(df.sparkSession, "numbered")
    if order_cols:
        df = in_order(df, order_cols, partitions)
    df.write.parquet(path, compression=COMPRESSION)
    return number_stored(df.sparkSession.read.schema(df.schema).parquet(path), name, start, read_often)


def in_order(df: DataFrame, order_cols: list, partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``order_cols`` over all its partitions."""
    return df.repartitionByRange(partitions or tasks_for(df), *order_cols).sortWithinPartitions(*order_cols)


def number_stored(table: DataFrame, name: str, start: int | Column = 0, read_often: bool = False) -> DataFrame:
    """Number the rows of ``table``, just read from one folder of Parquet files, in the order they were written.

    With ``read_often`` the rows of the files are counted now and the totals stored,
    instead of again by every step that reads the result.
    """
    rows = table.select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    sizes = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # File names start with the number of the task that wrote them and end with that of the file within the
    # task.  They are taken apart here, once for each file and not for each row.
    place = [F.regexp_extract("_file", pattern, 1).cast("int") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if read_often:
        offsets = stored(offsets, "file-offsets")
    first = F.lit(start).cast("long") if isinstance(start, int) else start
    return (rows.join(F.broadcast(offsets), on="_file", how="inner")
            .withColumn(name, (first + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_file", "_pos", "_offset"))


def resume_keys(names: DataFrame, key_cols: list[str], existing: DataFrame | None,
                id_col: str, next_id: int, order_cols: list | None = None) -> DataFrame:
    """Keys for natural keys not yet stored, continuing from ``next_id``.

    ``existing`` holds the stored (key_cols..., id_col); names already stored
    keep their ids and are not returned.  New names are numbered in
    ``order_cols`` order (the natural key itself by default).
    """
    fresh = names.select(*key_cols).distinct()
    if existing is not None:
        fresh = fresh.join(existing.select(*key_cols), on=key_cols, how="left_anti")
    return dense_index(fresh, order_cols or key_cols, id_col, start=next_id)
