"""Warehouse loads: identity keys, binding by name and restarts."""

from __future__ import annotations

import os

from climstar import jobs


def test_fact_load_gives_identity_keys_one_to_n(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    loaded = jobs.load_warehouse_fact(spark, tables_dir)
    built = jobs.build_temperature_fact(spark, tables_dir)
    ids = sorted(r.temp_id for r in loaded.select("temp_id").collect())
    assert ids == list(range(1, built.count() + 1))
    cols = ["dt", "country_detail_id", "global_detail_id", "city_detail_id"]
    assert (sorted(map(tuple, loaded.select(*cols).collect()), key=repr)
            == sorted(map(tuple, built.select(*cols).collect()), key=repr))


def test_restart_after_any_step_equals_uninterrupted_run(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    rows = jobs.resume_after_failure(spark, tables_dir).collect()
    assert len(rows) == 4 * 6
    assert all(r.matches for r in rows), [r for r in rows if not r.matches]


def test_extraction_lands_each_source_row_once(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    landed = jobs.extract_city_readings(spark, tables_dir)
    total = landed.count()
    assert total == landed.select("row_index").distinct().count()
    assert landed.select("ingested_at").distinct().count() == 1
    glob = jobs.extract_global_readings(spark, tables_dir)
    assert glob.count() == glob.select("dt").distinct().count()
