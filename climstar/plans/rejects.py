"""Loads of staged text that set aside the rows which break a declared limit.

Every staged row is checked as text against the declaration of its table: types,
the length of texts, and ids that are never NULL and never repeat.  Rows within
the limits are loaded unchanged.  The others go to a table of their own, with
the column at fault, so that they can be found and mended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climstar.operators.keys import dense_index
from climstar.operators.series import split_by_key
from climstar.plans.warehouse import MOST_BYTES, NEVER_NULL, ROW_IDS, WAREHOUSE_TABLES, Warehouse
from climstar.session import stored
from climstar.sources.csv import read_staged
from climstar.sources.files import write_partition


def _faults(name: str) -> Column:
    """column_name, reason and value of every field of a staged row that breaks a limit."""
    def fault(column: str, reason: str, broken: Column) -> Column:
        return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"),
                                       F.col(column).alias("value")))

    found = [fault(c, "null", F.col(c).isNull()) for c in NEVER_NULL.get(name, [])]
    for c, kind in WAREHOUSE_TABLES[name]:
        if c == "temp_id":
            continue  # given by the load
        if kind != "string":
            found.append(fault(c, "type", F.col(c).isNotNull() & F.col(c).try_cast(kind).isNull()))
        elif c in MOST_BYTES:
            found.append(fault(c, "length", F.octet_length(c) > MOST_BYTES[c]))
    return F.filter(F.array(*found), lambda f: f.isNotNull())


def split_staged(staged: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a staged table that may be loaded, and those set aside.

    Of rows that repeat a row id within all other limits, the one with the
    smallest display name (NULL first) is loaded, of equal ones the first staged.
    """
    columns = [c for c, _ in WAREHOUSE_TABLES[name] if c != "temp_id"]
    # Whether a row is faulty is stored beside its faults, so that the scan for the rows to set
    # aside skips every stretch of the table that has none.
    marked = staged.select(*columns, _faults(name).alias("faults")).withColumn("faulty", F.size("faults") > 0)
    checked = dense_index(marked, [], "line", read_often=True)
    good, bad = checked.where(~F.col("faulty")), checked.where("faulty")
    row_id = ROW_IDS.get(name)
    if row_id:
        order = F.struct(*[F.col(c) for c in columns if c == "display_name"], "line")
        # Few ids repeat, so only rows whose neighbouring ids are not all different are compared.
        _, suspects = split_by_key(good, F.col(row_id).try_cast("long"))
        first = suspects.groupBy(row_id).agg(F.min(order)["line"].alias("kept"))
        repeat = F.array(F.struct(F.lit(row_id).alias("column_name"), F.lit("repeated").alias("reason"),
                                  F.col(row_id).alias("value")))
        repeated = stored(suspects.join(first, on=row_id).where("line <> kept").withColumn("faults", repeat)
                          .select(*checked.columns), "repeated-rows")
        good, bad = good.join(repeated.select("line"), on="line", how="left_anti"), bad.unionByName(repeated)
    known = row_id or ("city_id" if name == "city_dimension" else None)
    rejected = bad.select(F.lit(name).alias("table_name"), F.explode("faults").alias("fault"),
                          (F.col(known).try_cast("long") if known else F.lit(None).cast("long")).alias("row_id"),
                          F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("staged_row"))
    return good.select(*columns), rejected.select("table_name", "fault.column_name", "fault.reason", "row_id",
                                                  "fault.value", "staged_row")


def load_with_rejects(warehouse: Warehouse, paths: dict[str, str], load_id: int = 0) -> DataFrame:
    """Load staged text files (table name -> folder) and return the rows set aside.

    One row for every rejected row and column at fault: table_name, column_name,
    reason (null, type, length or repeated), row_id, value, staged_row (JSON).
    They are stored below the warehouse, in the folder ``_rejects``, by load.
    """
    split = {name: split_staged(read_staged(warehouse.spark, path), name) for name, path in paths.items()}
    rejected = reduce(DataFrame.unionByName, [bad for _, bad in split.values()])
    stored = write_partition(rejected, f"{warehouse.root}/_rejects", "load_id", load_id)
    warehouse.load({name: good for name, (good, _) in split.items()}, load_id)
    return warehouse.spark.read.schema(rejected.schema).parquet(stored)
