"""Exact top-k search by inner product with a pivot table.

Every vector's distances to a set of pivots are computed once and stored with
it.  For a query q and a candidate x each pivot p gives |d(q,p) - d(x,p)| <= d(q,x);
the largest of these lower bounds turns into an upper bound on the inner product,
since 2 q.x = |q|^2 + |x|^2 - d(q,x)^2.  Candidates are scored in the order of
their upper bounds until the next bound lies below the k-th best score, so the
result is exact and whatever comes after is never scored.

Queries and candidates meet in tiles of a bounded size (see ``vector_tiles``).
Each tile hands on its k best rows of every query, and the best of those win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climstar.llm.tables import stored
from climstar.llm.vector_tiles import matrix, one_row_per_id, sides, tiles

QUERY_ROWS = 8192   # queries of one tile: all candidates are sent once for each such group
SCORED_FIRST = 512  # candidates scored before the first test of the bound; doubled each time


def _pivot_table(pivots: dict[int, np.ndarray]):
    """Add to rows (vec_id, vector) the distances to the pivots of the vector's length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"])
            for dims in pc.unique(sizes).to_pylist():
                rows = pa.Table.from_batches([batch.filter(pc.equal(sizes, dims))])
                x, table = matrix(rows["vector"]).astype(float), pivots.get(dims, np.zeros((0, dims)))
                apart = np.array([np.sqrt(((x - p) ** 2).sum(1)) for p in table]).reshape(len(table), len(x)).T
                ends = np.arange(len(x) + 1, dtype=np.int32) * len(table)
                distances = pa.ListArray.from_arrays(ends, apart.ravel())
                yield from rows.append_column("distances", distances).to_batches()
    return run


def best_of_tile(q: np.ndarray, query_id: int, to_pivots: np.ndarray, ids: np.ndarray, x: np.ndarray,
                 squares: np.ndarray, table: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (score, id) for one query; ``table`` has one row per pivot, one column per candidate."""
    apart = np.abs(table - to_pivots[:, None]).max(0, initial=0)
    size = q @ q + squares
    # The margin covers the rounding of the distances; scores themselves are integers.
    bound = (size - apart ** 2) / 2 + 1 + 1e-12 * (size + to_pivots.max(initial=0) ** 2)
    bound[ids == query_id] = -np.inf
    order = np.argsort(-bound)[:len(ids) - np.count_nonzero(ids == query_id)]
    scores, found, floor = np.empty(0), np.empty(0, np.int64), -np.inf
    start, step = 0, SCORED_FIRST
    while start < len(order) and bound[order[start]] >= floor:
        part = order[start:start + step]
        new = x[part] @ q
        scores, found = np.concatenate([scores, new[new >= floor]]), np.concatenate([found, ids[part[new >= floor]]])
        best = np.lexsort((found, -scores))[:k]
        scores, found = scores[best], found[best]
        if len(scores) == k:
            floor = scores[-1]
        start, step = start + step, step * 2
    return scores, found


def _search(k: int):
    def run(tile: pa.Table) -> pa.Table:
        queries, candidates = sides(tile)
        out: tuple[list, list, list] = ([np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)])
        if queries.num_rows and candidates.num_rows:
            ids, q, x = candidates["vec_id"].to_numpy(), matrix(queries["vector"]), matrix(candidates["vector"])
            # Products below 2^53 are exact in doubles, which multiply faster than integers.
            if float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * x.shape[1] < 2 ** 53:
                q, x = q.astype(float), x.astype(float)
            squares = np.einsum("ij,ij->i", x, x)
            from_queries, table = matrix(queries["distances"]), np.ascontiguousarray(matrix(candidates["distances"]).T)
            for i, query_id in enumerate(queries["vec_id"].to_pylist()):
                scores, found = best_of_tile(q[i], query_id, from_queries[i], ids, x, squares, table, k)
                for column, values in zip(out, (np.full(len(found), query_id), found, scores.astype(np.int64))):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=["query_id", "vec_id", "score"])
    return run


def top_matches(candidates: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 32,
                query_rows: int = QUERY_ROWS) -> DataFrame:
    """query_id, rank, vec_id, score: the k best candidates of every query by integer inner product.

    Both tables have vec_id (long) and vector (array<long>).  A candidate with
    the query's own vec_id is left out; equal scores go to the smaller vec_id; a
    query with fewer than k candidates returns them all.  Rows with a null in
    either column take no part, and only vectors of equal length are compared.
    Of rows that repeat a vec_id the one with the smallest vector counts.  Other
    columns are not read; an empty table gives an empty result.
    Pivots are ``pivots`` candidates picked by a hash of their ids.
    """
    usable = [one_row_per_id(t.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
                             .where("vector is not null and not exists(vector, x -> x is null)"))
              for t in (queries, candidates)]
    chosen: dict[int, list] = {}
    for row in usable[1].orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect():
        chosen.setdefault(len(row.vector), []).append(row.vector)
    tables = {dims: np.array(rows, float).reshape(len(rows), dims) for dims, rows in chosen.items()}
    measured = [stored(t.mapInArrow(_pivot_table(tables), "vec_id long, vector array<long>, distances array<double>"),
                       "pivot-table") for t in usable]
    found = tiles(*measured, query_rows=query_rows).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
