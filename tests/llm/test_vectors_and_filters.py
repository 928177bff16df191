"""Vector searches and the filter audit on small made-up rows, against brute force."""

from __future__ import annotations

import os
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from climstar.llm import filter_audit, queries
from climstar.llm.collision_search import CollisionIndex, nearest_neighbours
from climstar.llm.hard_negatives import mine_hard_negatives, score_bounds
from climstar.llm.vector_tiles import tiles

VECTORS = "vec_id long, label int, vector array<double>, rank string, angles string"


def made_up_vectors(spark, rows: int, odd: bool = True):
    """Groups of near vectors with ties and copies; the odd rows must take no part or count once."""
    random = np.random.default_rng(3)
    centres = random.normal(0, 40, (12, 16))
    x = np.round(centres[random.integers(0, 12, rows)] + random.normal(0, 12, (rows, 16)))
    x[5], x[6] = x[50], x[50]
    data = [(i, int(i % 3), x[i].tolist(), "clash", "clash") for i in range(rows)]
    extra = [data[50], (rows, None, x[1].tolist(), "", ""), (rows + 2, 1, None, "", ""), (None, 1, x[1].tolist(), "", ""),
             (rows + 3, 1, [None] + x[1].tolist()[1:], "", ""), (rows + 4, 1, [float("nan")] * 16, "", ""),
             (rows + 5, 0, [0.0] * 16, "", "")]
    return x.astype(int), spark.createDataFrame(data + extra * odd, VECTORS)


def test_every_query_group_meets_every_candidate_group(spark):
    table = spark.range(0, 500).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("vector"))
    for parts in (1, 40):  # the groups follow from the rows, not from the partitions
        met = tiles(table.where("vec_id % 5 = 0").repartition(parts), table.repartition(parts), 50, 100)
        groups = met.agg(F.sum(F.col("is_query").cast("int")).alias("q"), F.count("*").alias("n")).collect()
        assert len(groups) == 2 * 5
        assert sum(r.q for r in groups) == 100 * 5 and sum(r.n - r.q for r in groups) == 500 * 2


def test_collision_search_finds_the_nearest(spark):
    x, table = made_up_vectors(spark, 3000)
    found = {}
    for r in nearest_neighbours(table, "vec_id % 20 = 0 or vec_id > 3000", k=20).collect():
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    for query in range(0, 3000, 20):
        scores = x @ x[query]
        assert [r.rank for r in sorted(found[query], key=lambda r: (-r.score, r.vec_id))] == list(range(1, 21))
        assert all(r.score == scores[r.vec_id] and r.vec_id != query for r in found[query] if r.vec_id < 3000)
        scores[query] = scores.min() - 1
        hits += len({r.vec_id for r in found[query]} & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert hits >= 0.95 * 150 * 20
    assert max(found) == 3000  # of the odd rows only the one without a label can take part


def test_collision_search_returns_all_of_a_few_candidates(spark):
    _, table = made_up_vectors(spark, 60)
    found = nearest_neighbours(table.where("vec_id < 8"), "vec_id = 5", k=20).collect()
    assert sorted(r.vec_id for r in found) == [0, 1, 2, 3, 4, 6, 7] and found[0].query_id == 5
    assert nearest_neighbours(table.limit(0), "vec_id = 5").count() == 0


def test_only_colliding_rows_are_verified():
    random = np.random.default_rng(0)
    x = random.normal(size=(4000, 32))
    index = CollisionIndex(x, projections=64, slack=1.0)
    radii, low, high = index.windows(x[:1])
    inside = high[0] - low[0]
    assert (np.diff(inside, axis=0) >= 0).all() and (inside[-1] <= 4000).all() and len(radii) == len(inside)
    # A copy of the query collides everywhere and ends the search at the first distance.
    found, _ = CollisionIndex(np.vstack([x, x[:1]]), 64, 1.0).nearest(x[0], 1, radii, low[0], high[0], own=0)
    assert found.tolist() == [4000]


def expected_negatives(x: np.ndarray, labels: np.ndarray, anchors) -> set:
    found, ids = set(), np.arange(len(x))
    for a in anchors:
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(int(a), int(p), k + 1, int(i), int(scores[p]), int(scores[i])) for k, i in enumerate(fit[:3])}
    return found


@pytest.mark.parametrize("parts", [1, 24])
def test_hard_negatives_match_brute_force(spark, parts):
    x, table = made_up_vectors(spark, 1500, odd=False)
    odd = made_up_vectors(spark, 1500)[1].where("vec_id is null or vec_id > 1500 or vec_id = 50").where(
        "vec_id is null or vec_id not in (1504, 1505)")  # integers know no NaN, and the zero vector would take part
    found = mine_hard_negatives(table.unionByName(odd).repartition(parts), "vec_id % 50 = 0").collect()
    assert {tuple(r) for r in found} == expected_negatives(x, np.arange(1500) % 3, range(0, 1500, 50))
    assert len(found) > 200
    assert mine_hard_negatives(table.limit(0), "vec_id % 50 = 0").count() == 0


def test_score_bounds_hold_and_exclude():
    random = np.random.default_rng(5)
    references = random.normal(size=(6, 8))
    references /= np.linalg.norm(references, axis=1, keepdims=True)
    angle = lambda v: np.arccos(np.clip(v @ references.T / np.linalg.norm(v, axis=-1, keepdims=True), -1, 1))
    excluded = 0
    for spread in (0.01, 0.3, 3.0):
        run = 100 * (random.normal(size=8) + spread * random.normal(size=(64, 8)))
        norms = np.linalg.norm(run, axis=1)
        for anchor in np.vstack([100 * random.normal(size=(50, 8)), run[:3], -run[:3]]):
            lower, upper = score_bounds(angle(anchor), np.linalg.norm(anchor), angle(run).min(0)[None], angle(run).max(0)[None],
                                        norms[:1] * 0 + norms.min(), norms[:1] * 0 + norms.max())
            scores = run @ anchor
            assert lower[0] <= scores.min() and scores.max() <= upper[0]
            excluded += upper[0] < 0.9 * np.linalg.norm(anchor) * norms.max()
    assert excluded > 20


def expected_audit(docs: list[tuple], labels: dict) -> set:
    """Apply the filters one after another in each of the 120 orders."""
    seen, judged = set(), []
    for doc_id, text, source in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        fails = {name for name, failed in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text), text in seen]) if failed}
        seen.add(text)
        judged.append((source or "", fails, *labels.get(doc_id, (0, 0))))
    found = set()
    for part in {j[0] for j in judged}:
        mine, totals, rows = [j for j in judged if j[0] == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [j for j in left if name in j[1]], [j for j in left if name not in j[1]]
                totals[name] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), sum(name in j[1] for j in mine) - len(gone),
                             sum(j[1] == {name} for j in mine), sum(j[2] for j in gone), sum(j[3] for j in gone)))
        found |= {(*r, totals[r[1][r[2] - 1]]) for r in rows}
    return found


def test_filter_audit_matches_every_order_applied(spark):
    long = " ".join(f"word{i}" for i in range(300))
    texts = [None, "", long, long, long + " #", long.upper(), "a b " * 150, "a b " * 150 + "&", "A B", long + "\x85" + "x " * 400]
    docs = [(i, t, (None, "", "web", "books")[i % 4]) for i, t in enumerate(texts * 3)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 30, 3)}
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, source string, part string, n int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(0, None, None), (None, 1, 1), (99, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table, marks)
    assert {tuple(r) for r in found.collect()} == expected_audit(docs, labels)
    assert found.count() == 3 * 600
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0


def test_filter_audit_with_repeated_rows_and_missing_ids(spark):
    # Made-up rows: one text four times, twice under one id and once without an id.
    rows = [(2, "x", "a"), (1, "x", "a"), (1, "x", "a"), (None, "x", "b")]
    counts = filter_audit.failed_filters(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                         spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.failed, r.n) for r in counts} == {("a", 1, 1), ("a", 17, 2), ("b", 17, 1)}


def test_shapley_sums_follow_from_the_potential():
    random = np.random.default_rng(2)
    counts = random.integers(0, 50, 32)
    values = filter_audit.coalition_values(counts)
    sums = np.zeros(5, np.int64)
    for order in permutations(range(5)):
        done = 0
        for i in order:
            sums[i] += values[done | 1 << i] - values[done]
            done |= 1 << i
    assert (filter_audit.shapley_sums(values) == sums).all()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_over_the_landed_tables(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    near = queries.near_embeddings(spark, tables_dir)
    assert near.columns == ["query_id", "rank", "vec_id", "score"]
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect() if r.embedding}
    for r in near.where("rank in (1, 20)").collect():
        assert r.score == pytest.approx(np.dot(np.array(rows[r.query_id], float), np.array(rows[r.vec_id], float)), abs=1e-12)
    audit = queries.filter_interactions(spark, tables_dir)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    last = audit.where("step = 5").groupBy("part").agg(F.min("kept").alias("low"), F.max("kept").alias("high")).collect()
    assert all(r.low == r.high for r in last)  # what is left does not depend on the order
    assert audit.count() == 600 * docs.select(F.coalesce("source", F.lit(""))).distinct().count()
