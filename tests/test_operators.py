"""Operators checked against brute-force versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from climstar.operators.cleaning import round_measures
from climstar.operators.keys import dense_index


def test_dense_index_is_dense_ordered_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10_000_000), 2_000)
    base = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string")
    expected = {k: i for i, k in enumerate(sorted(keys))}
    for parts in (1, 7, 23):
        got = dense_index(base.repartition(parts), ["k"], "idx", start=0, partitions=parts)
        assert {r.k: r.idx for r in got.collect()} == expected
    shifted = dense_index(base, ["k"], "idx", start=100)
    assert sorted(r.idx for r in shifted.collect()) == list(range(100, 2_100))


def test_dense_index_without_order_gives_each_row_one_key(spark):
    df = spark.range(0, 5_000, numPartitions=9)
    got = [r.idx for r in dense_index(df, [], "idx", start=1).collect()]
    assert sorted(got) == list(range(1, 5_001))


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def test_first_landing_keeps_earliest_values(spark):
    from climstar.operators.series import first_landing
    import datetime as dt
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    feed = spark.createDataFrame([(1, None, t2), (1, 5.0, t1), (2, 7.0, t2)],
                                 "row_index long, v double, ingested_at timestamp")
    got = {r.row_index: (r.v, r.ingested_at) for r in first_landing(feed).collect()}
    assert got == {1: (5.0, t1), 2: (7.0, t2)}
    assert F is not None


def test_measures_with_few_decimals_are_rounded_like_all_others(spark):
    values = [0.0, -0.0, 0.0005, -0.0005, 0.1235, 1.0005, 2.675, -7.1, 21.058, 1e9 + 0.0625, 123456789.123, 4e15 + 0.5, 1e300]
    values += [k / 1000 for k in range(-40000, 40000, 7)] + [k / 10000 for k in range(-40000, 40000, 7)]
    found = round_measures(spark.createDataFrame([(v,) for v in values], "v double"), ["v"]).collect()
    assert [repr(r.v) for r in found] == [
        repr(float(Decimal(repr(v)).quantize(Decimal("0.001"), ROUND_HALF_UP, Context(400))) + 0.0) for v in values]
    odd = spark.createDataFrame([(float("nan"), 1), (float("inf"), 2), (None, 3)], "v double, n int")
    assert [(str(r.v), r.n) for r in round_measures(odd, ["v", "n"]).collect()] == [("nan", 1), ("inf", 2), ("None", 3)]
