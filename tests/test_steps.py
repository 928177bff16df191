"""Single-operator jobs checked against direct computations on the tables."""

from __future__ import annotations

import math
import os

from climstar import steps
from climstar.sources.tables import Sources


def test_marks_advance_over_two_runs(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    feed = Sources(spark, tables_dir).city_temps
    first_at = feed.agg({"ingested_at": "min"}).first()[0]
    first_max = feed.where(feed.ingested_at == first_at).agg({"row_index": "max"}).first()[0]
    rows = sorted(steps.watermark_advance(spark, tables_dir).collect())
    assert [(r.batch_id, r.high_mark, r.previous_mark) for r in rows] == [
        (0, first_max, None), (1, feed.agg({"row_index": "max"}).first()[0], first_max)]
    landed = steps.landing_append(spark, tables_dir)
    assert landed.count() == feed.select("row_index").distinct().count()


def test_dense_row_index_follows_line_order(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    rows = sorted((r.line_no, r.row_index) for r in steps.dense_row_index(spark, tables_dir).collect())
    assert [r[1] for r in rows] == list(range(len(rows)))


def test_group_mean_matches_python(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    feed = Sources(spark, tables_dir).city_temps.collect()
    first = {}
    for r in sorted(feed, key=lambda r: r.ingested_at):
        first.setdefault(r.row_index, r)
    values = {}
    for r in first.values():
        if r.city_id is not None:
            values.setdefault(r.city_id, []).append(r.avg_temp)
    for row in steps.group_mean(spark, tables_dir).collect():
        vals = values[row.city_id]
        if any(v is not None and math.isnan(v) for v in vals):
            assert math.isnan(row.mean_temp)
            continue
        known = [v for v in vals if v is not None]
        if not known:
            assert row.mean_temp is None
        else:
            assert abs(row.mean_temp - sum(known) / len(known)) <= 0.0005 + 1e-9


def test_union_distinct_keeps_exact_names(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    src = Sources(spark, tables_dir)
    want = {r.country for r in src.city_sites.collect() if r.country is not None}
    want |= {r.country for r in src.country_temps.collect() if r.country is not None}
    got = [r.country for r in steps.union_distinct(spark, tables_dir).collect()]
    assert sorted(got) == sorted(want)


def test_identity_key_is_one_to_n(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    ids = sorted(r.temp_id for r in steps.identity_key(spark, tables_dir).select("temp_id").collect())
    assert ids == list(range(1, len(ids) + 1))
