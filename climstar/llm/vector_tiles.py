"""Meeting a stated set of query vectors with every row of a table, tile by tile.

Queries and candidates are dealt into groups of a bounded size by a hash of
their ids.  A tile is one group of queries beside one group of candidates, and
the smallest piece that a task works on: its memory depends on the group sizes
alone, and the groups on the data alone, not on how the input is partitioned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

QUERIES, CANDIDATES = 2048, 16384  # rows of each side in one tile, on average


def finite(vector: str) -> Column:
    """True for a vector that is not null and holds neither null nor non-finite components."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """Rows with a vec_id, one for each: of repeated ids the smallest row by its other columns stays."""
    rest = [c for c in rows.columns if c != "vec_id"]
    return (rows.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct(*rest)).alias("row"))
            .select("vec_id", *[F.col("row")[c].alias(c) for c in rest]))


def tiles(queries: DataFrame, candidates: DataFrame, query_rows: int = QUERIES,
          candidate_rows: int = CANDIDATES) -> GroupedData:
    """Every group of queries with every group of candidates; column ``is_query`` tells the rows apart.

    Both tables have a ``vec_id`` without repeats and a ``vector``; only vectors of
    equal length meet.  The tables are read twice, so pass stored ones.  Columns
    that one side lacks are null there.
    """
    groups = [max(1, math.ceil(t.count() / rows)) for t, rows in ((queries, query_rows), (candidates, candidate_rows))]

    def dealt(side: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(groups[side])).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(groups[1 - side] - 1)))
        names = ["query_tile", "candidate_tile"] if side == 0 else ["candidate_tile", "query_tile"]
        return (queries, candidates)[side].select("*", own.alias(names[0]), other.alias(names[1]),
                                                  F.lit(side == 0).alias("is_query"))

    return (dealt(0).unionByName(dealt(1), allowMissingColumns=True)
            .groupBy("query_tile", "candidate_tile", F.size("vector").alias("dims")))


def sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The queries and the candidates of one tile, each in the order of their ids."""
    tile = tile.sort_by("vec_id")
    return tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 0)
