"""Approximate nearest neighbours by counting collisions in windows around the query.

Each of ``projections`` random directions gives one sorted array of the
candidates' projections.  A query opens a window around its own projection in
every array; a candidate collides once for each window that holds it.  Rows at
distance R fall into a window of half-width WIDTH * R with a known chance, so the
ones that collide in at least a threshold number of arrays are very likely near.
Only these are verified, by their true score.  If too few lie within R, the same
arrays serve a larger R: the windows grow outwards and only the new parts are
counted.

Nearness is the inner product.  One more component turns it into a distance:
candidates are scaled by the largest norm M of their tile and lifted onto the
unit sphere, queries scaled to length 1, so that
distance^2 = 2 - 2 * score / (|query| * M).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climstar.llm.tables import stored
from climstar.llm.vector_tiles import finite, matrix, one_row_per_id, sides, tiles

WIDTH = 0.7               # half-width of a window for rows at distance 1
START, GROWTH = 0.5, 1.2  # first search distance, and its growth from one round to the next
LARGEST = 2.0             # no two points of the unit sphere are further apart


class CollisionIndex:
    """Sorted projections of a group of candidates (rows of ``x``, none of them zero)."""

    def __init__(self, x: np.ndarray, projections: int, slack: float, seed: int = 0):
        self.x = x.astype(float)
        squares = np.einsum("ij,ij->i", self.x, self.x)
        self.norm = math.sqrt(squares.max())
        lifted = np.column_stack([self.x / self.norm, np.sqrt(np.maximum(0, 1 - squares / self.norm ** 2))])
        self.directions = np.random.default_rng(seed).standard_normal((lifted.shape[1], projections))
        values = (lifted @ self.directions).T
        self.order = np.argsort(values, axis=1, kind="stable")
        self.values = np.take_along_axis(values, self.order, axis=1)
        chance = math.erf(WIDTH / math.sqrt(2))
        self.threshold = math.floor(projections * chance - slack * math.sqrt(projections * chance * (1 - chance)))

    def windows(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search distances, and the first and last place of every (query, distance, projection) window."""
        rounds = math.ceil(math.log(LARGEST / START, GROWTH)) + 1
        radii = START * GROWTH ** np.arange(rounds)
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centres = (unit @ self.directions[:-1]).T
        reach = WIDTH * radii
        low = [np.searchsorted(v, c[:, None] - reach, "left") for v, c in zip(self.values, centres)]
        high = [np.searchsorted(v, c[:, None] + reach, "right") for v, c in zip(self.values, centres)]
        return radii, np.stack(low, 2), np.stack(high, 2)

    def nearest(self, query: np.ndarray, k: int, radii: np.ndarray, low: np.ndarray, high: np.ndarray,
                own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best rows found; ``own`` is a place to leave out."""
        query = query.astype(float)
        scale = self.norm * math.sqrt(query @ query)
        hits = np.zeros(len(self.x), np.int64)
        open_rows = np.ones(len(self.x), bool)
        if own is not None:
            open_rows[own] = False
        found, scores = np.empty(0, np.int64), np.empty(0)
        left = right = low[0]
        for radius, lows, highs in zip(radii, low, high):
            grown = [o[a:b] for o, a, b in zip(self.order, lows, left)] + [
                o[a:b] for o, a, b in zip(self.order, right, highs)]
            hits += np.bincount(np.concatenate(grown), minlength=len(hits))
            left, right = lows, highs
            # At the largest distance nothing is far enough to be left out.
            new = np.flatnonzero(open_rows & (hits >= self.threshold) if radius < LARGEST else open_rows)
            open_rows[new] = False
            found, scores = np.concatenate([found, new]), np.concatenate([scores, self.x[new] @ query])
            if len(found) >= k:
                last = np.partition(scores, -k)[-k]
                found, scores = found[scores >= last], scores[scores >= last]
                if 2 - 2 * last / scale <= radius ** 2:
                    break
        best = np.lexsort((found, -scores))[:k]
        return found[best], scores[best]


def _search(k: int, projections: int, slack: float):
    def run(tile: pa.Table) -> pa.Table:
        queries, candidates = sides(tile)
        out: tuple[list, list, list] = ([np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)])
        if queries.num_rows and candidates.num_rows:
            ids, q = candidates["vec_id"].to_numpy(), matrix(queries["vector"]).astype(float)
            index = CollisionIndex(matrix(candidates["vector"]), projections, slack)
            radii, low, high = index.windows(q)
            for i, query_id in enumerate(queries["vec_id"].to_pylist()):
                at = int(np.searchsorted(ids, query_id))
                own = at if at < len(ids) and ids[at] == query_id else None
                found, scores = index.nearest(q[i], k, radii, low[i], high[i], own)
                for column, values in zip(out, (np.full(len(found), query_id), ids[found], scores)):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in out], names=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, projections: int = 32,
                       slack: float = 1.0) -> DataFrame:
    """query_id, rank, vec_id, score: about the ``k`` nearest rows of every row that meets ``is_query``.

    ``vectors`` has vec_id (long) and vector (an array of floats or doubles;
    only vectors of equal length are compared); ``is_query`` is a SQL condition on vec_id.  Score is the inner
    product in double precision; equal scores go to the smaller vec_id, and a row
    is never its own neighbour.  A query with fewer than ``k`` candidates returns
    them all.  A row at the search distance is missed with the chance that a
    normal variable falls ``slack`` deviations short; more ``projections`` verify
    fewer far rows.

    Rows take no part if vec_id or vector is null, or if the vector is all zeros
    or holds null or non-finite components.  Of rows that repeat a vec_id the
    one with the smallest vector counts.  Other columns are not read; an empty
    table gives an empty result.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), "vector").where(
        finite("vector") & F.exists("vector", lambda x: x != 0))
    table = stored(one_row_per_id(usable), "collision-vectors")
    found = tiles(table.where(is_query), table).applyInArrow(
        _search(k, projections, slack), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
