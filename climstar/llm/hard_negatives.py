"""Hard negatives for contrastive training, found by filtering on angles.

The angles of every vector to a few reference directions are stored with it.
For an anchor a, a row x and a reference r the triangle inequality on the sphere
gives |t(a,r) - t(x,r)| <= t(a,x) <= min(t(a,r) + t(x,r), 2 pi - t(a,r) - t(x,r)).
The tightest of these over all references is an interval of the cosine; times
the norms it becomes a lower and an upper bound of the score, widened by more
than rounding can take away.  Rows lie in runs of similar direction, and a run
is bounded as a whole.  Runs whose bounds miss every score an anchor looks for
are never scored; the others get exact integer scores.

The first pass finds each anchor's best rows of its own label (positives), the
second the rows of other labels whose scores lie in the window that each
positive sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climstar.llm.tables import stored
from climstar.llm.vector_tiles import matrix, one_row_per_id, sides, tiles

RUN = 64                # rows bounded together
ANCHORS_AT_ONCE = 128   # anchors whose scores are held at the same time
_LEAST = np.iinfo(np.int64).min


def _angles(references: np.ndarray):
    """Add to rows (vec_id, label, vector) the angles between the vector and each reference.

    Zero vectors and vectors of another length get right angles, which bound nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().astype(float)
            found = np.full((batch.num_rows, len(references)), np.pi / 2)
            if len(references):
                same = np.flatnonzero(sizes == references.shape[1])
                starts = (np.cumsum(sizes) - sizes)[same]
                x = flat[starts[:, None] + np.arange(references.shape[1])]
                norms = np.linalg.norm(x, axis=1, keepdims=True)
                cosines = np.divide(x @ references.T, norms, out=np.zeros((len(x), len(references))), where=norms > 0)
                found[same] = np.arccos(np.clip(cosines, -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))],
                                             [*batch.schema.names, "angles"])
    return run


def score_bounds(angles: np.ndarray, norm: float, low: np.ndarray, high: np.ndarray, least: np.ndarray,
                 most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of one anchor's scores with each run.

    ``low`` and ``high`` hold a run's smallest and largest angle to every
    reference, ``least`` and ``most`` its smallest and largest norm.
    """
    if not angles.size:
        return -norm * most - 1, norm * most + 1
    nearest = np.maximum(0, np.maximum(angles - high, low - angles)).max(1)
    furthest = np.minimum(np.pi, np.minimum(angles + high, 2 * np.pi - angles - low)).min(1)
    top, bottom = np.cos(nearest), np.cos(np.maximum(furthest, nearest))
    # An angle near 0 or pi carries an error of up to 1e-7, so does its cosine.
    margin = 1e-6 * norm * most + 1
    return (norm * np.where(bottom > 0, least, most) * bottom - margin,
            norm * np.where(top > 0, most, least) * top + margin)


class Runs:
    """The candidates of a tile in runs of one label and similar direction, ready for bounded scoring."""

    def __init__(self, candidates: pa.Table):
        labels, angles = candidates["label"].to_numpy(), matrix(candidates["angles"])
        nearest = angles.argmin(1) if angles.shape[1] else np.zeros(len(labels), np.int64)
        order = np.lexsort((angles.min(1) if angles.shape[1] else nearest, nearest, labels))
        self.ids, self.labels, angles = candidates["vec_id"].to_numpy()[order], labels[order], angles[order]
        self.x = matrix(candidates["vector"])[order]
        norms = np.linalg.norm(self.x.astype(float), axis=1)
        self.starts = np.arange(0, len(order), RUN)
        self.low, self.high = (f.reduceat(angles, self.starts) for f in (np.minimum, np.maximum))
        self.least, self.most = (f.reduceat(norms, self.starts) for f in (np.minimum, np.maximum))
        self.first, self.last = (f.reduceat(self.labels, self.starts) for f in (np.minimum, np.maximum))

    def scores(self, anchors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Integer scores of the (anchor, run) pairs in ``wanted``, the least integer elsewhere."""
        found = np.full((len(anchors), len(self.x)), _LEAST)
        # Products below 2^53 are exact in doubles, which multiply faster than integers.
        exact = float(np.abs(anchors).max(initial=0)) * float(np.abs(self.x).max(initial=0)) * self.x.shape[1] < 2 ** 53
        a, x = (anchors.astype(float), self.x.astype(float)) if exact else (anchors, self.x)
        for run, start in enumerate(self.starts.tolist()):
            rows = np.flatnonzero(wanted[:, run])
            if len(rows):
                found[rows, start:start + RUN] = a[rows] @ x[start:start + RUN].T
        return found


def _search(schema: list[str], wants: Callable, picks: Callable):
    """A tile's work: ``wants`` chooses the runs to score for an anchor, ``picks`` rows from their scores."""
    def run(tile: pa.Table) -> pa.Table:
        anchors, candidates = sides(tile)
        out: list[tuple] = []
        if anchors.num_rows and candidates.num_rows:
            runs = Runs(candidates)
            vectors, angles = matrix(anchors["vector"]), matrix(anchors["angles"])
            norms = np.linalg.norm(vectors.astype(float), axis=1)
            rows = anchors.drop_columns(["vector", "angles"]).to_pylist()
            for start in range(0, len(rows), ANCHORS_AT_ONCE):
                part = range(start, min(start + ANCHORS_AT_ONCE, len(rows)))
                wanted = np.stack([wants(rows[i], runs, *score_bounds(
                    angles[i], norms[i], runs.low, runs.high, runs.least, runs.most)) for i in part])
                for i, scores in zip(part, runs.scores(vectors[start:start + ANCHORS_AT_ONCE], wanted)):
                    out.extend(picks(rows[i], runs, scores))
        columns = list(zip(*out)) or [()] * len(schema)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=schema)
    return run


def _positives(k: int):
    def wants(anchor: dict, runs: Runs, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        own = (runs.first <= anchor["label"]) & (anchor["label"] <= runs.last)
        # Full runs of this label alone promise their number of rows at their lower bound or above.
        sure = own & (runs.first == runs.last)
        sure[-1] = False
        promised = np.sort(lower[sure])[::-1]
        needed = -(-(k + 1) // RUN)  # one more than k, as the anchor may be among them
        return own & (upper >= promised[needed - 1]) if len(promised) >= needed else own

    def picks(anchor: dict, runs: Runs, scores: np.ndarray) -> list[tuple]:
        rows = np.flatnonzero((scores > _LEAST) & (runs.labels == anchor["label"]) & (runs.ids != anchor["vec_id"]))
        best = rows[np.lexsort((runs.ids[rows], -scores[rows]))[:k]]
        return [(anchor["vec_id"], int(runs.ids[i]), int(scores[i])) for i in best]
    return _search(["anchor_id", "positive_id", "positive_score"], wants, picks)


def _negatives(k: int, least: int, most: int):
    def window(positive: dict) -> tuple[int, int]:
        """Smallest and largest score between ``least`` and ``most`` percent of the positive's."""
        return -(-least * positive["positive_score"] // 100), most * positive["positive_score"] // 100

    def wants(anchor: dict, runs: Runs, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        found = np.zeros(len(lower), bool)
        for low, high in map(window, anchor["positives"]):
            found |= (lower <= high) & (upper >= low) & (low <= high)
        return found & ((runs.first != anchor["label"]) | (runs.last != anchor["label"]))

    def picks(anchor: dict, runs: Runs, scores: np.ndarray) -> list[tuple]:
        bounds = [window(p) for p in anchor["positives"]]
        rows = np.flatnonzero((scores > _LEAST) & (scores >= min(b[0] for b in bounds))
                              & (scores <= max(b[1] for b in bounds)) & (runs.labels != anchor["label"]))
        rows = rows[np.lexsort((runs.ids[rows], -scores[rows]))]
        falling, found = -scores[rows], []
        for positive, (low, high) in zip(anchor["positives"], bounds):
            start, end = np.searchsorted(falling, -high, "left"), np.searchsorted(falling, -low, "right")
            found += [(anchor["vec_id"], positive["positive_id"], int(runs.ids[i]), positive["positive_score"],
                       int(scores[i])) for i in rows[start:min(end, start + k)]]
        return found
    return _search(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], wants, picks)


def _ranked(found: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, references: int = 16) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` has vec_id, label (both integers) and vector (array<long>; only
    vectors of equal length are compared).  Anchors are the rows that meet ``is_anchor``, a SQL condition on
    vec_id.  An anchor's positives are its ``positives`` best other rows of the
    same label by integer inner product; for each of them the ``negatives`` best
    rows of another label are returned whose scores lie between ``least`` and
    ``most`` percent of the positive's, rank from 1.  Equal scores go to the
    smaller vec_id.  Positives with a negative score have no such rows.

    Rows with a null in a column, or a null component, take no part.  Of rows that
    repeat a vec_id the smallest by label and vector counts.  Other columns are
    not read; an empty table gives an empty result.  The references are
    ``references`` vectors picked by a hash of their ids.
    """
    usable = one_row_per_id(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                                        F.col("vector").cast("array<long>"))
                            .where("label is not null and vector is not null and not exists(vector, x -> x is null)"))
    vectors = stored(usable, "negatives-vectors")
    picked = [r.vector for r in vectors.where(F.exists("vector", lambda x: x != 0))
              .orderBy(F.xxhash64("vec_id"), "vec_id").limit(references).collect()]
    chosen = np.array([v for v in picked if len(v) == len(picked[0])], float)
    directions = chosen / np.linalg.norm(chosen, axis=1, keepdims=True) if len(chosen) else chosen
    table = stored(vectors.mapInArrow(_angles(directions), "vec_id long, label long, vector array<long>, "
                                                           "angles array<double>"), "negatives-angles")
    anchors = table.where(is_anchor)
    found = tiles(anchors, table).applyInArrow(_positives(positives),
                                               "anchor_id long, positive_id long, positive_score long")
    best = _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    looking = stored(anchors.join(wanted, on="vec_id"), "negatives-anchors")
    found = tiles(looking, table).applyInArrow(
        _negatives(negatives, least, most), "anchor_id long, positive_id long, negative_id long, "
                                            "positive_score long, negative_score long")
    return (_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
