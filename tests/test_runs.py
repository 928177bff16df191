"""Warehouse runs that meet, loads with bad fields, and the reports after every run."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from climstar.functions.numeric import exact_mean
from climstar.plans.published import publish_by_run, rank_sums
from climstar.plans.rejects import load_with_rejects
from climstar.plans.warehouse import (RefreshState, RunInProgress, SourceTables, StopRun, Warehouse, extraction_runs,
                                      refresh_warehouse, warehouse_summary)
from climstar.sources.csv import stage_table
from climstar.sources.tables import Sources


def sources(spark, data_root) -> SourceTables:
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    return SourceTables(src.city_sites, src.city_temps, src.country_temps, src.global_temps, src.country_names)


def test_of_two_runs_started_together_one_stops(spark, data_root, tmp_path):
    src = sources(spark, data_root)
    batch = next(extraction_runs(src))

    def start(_):
        try:
            return refresh_warehouse(spark, batch, f"{tmp_path}/two")
        except RunInProgress:
            return None

    with ThreadPoolExecutor(2) as pool:
        assert sorted(pool.map(start, range(2)), key=str) == [0, None]
    refresh_warehouse(spark, batch, f"{tmp_path}/one")
    assert (sorted(map(tuple, warehouse_summary(spark, f"{tmp_path}/two").collect()))
            == sorted(map(tuple, warehouse_summary(spark, f"{tmp_path}/one").collect())))


def test_a_claim_ends_with_its_run_unless_the_process_died(spark, tmp_path):
    state = RefreshState(spark, str(tmp_path))
    with pytest.raises(ValueError), state.claim(0):
        with pytest.raises(RunInProgress), state.claim(0):
            pass
        raise ValueError
    left = state.claim(0)
    left.__enter__()  # as if the process had died here
    with pytest.raises(RunInProgress), state.claim(0):
        pass
    with state.claim(0, take_over=True):
        pass


def test_a_restarted_run_goes_on_after_its_last_complete_step(spark, data_root, tmp_path):
    batch = next(extraction_runs(sources(spark, data_root)))
    refresh_warehouse(spark, batch, f"{tmp_path}/whole")
    whole = sorted(map(tuple, warehouse_summary(spark, f"{tmp_path}/whole").collect()))
    # Feeds that have nothing left to give: the restarted run has landed its rows already.
    drained = replace(batch, **{name: getattr(batch, name).limit(0) for name in ("city_temps", "country_temps", "global_temps")})
    for step in ("land", "load"):
        with pytest.raises(StopRun):
            refresh_warehouse(spark, batch, f"{tmp_path}/{step}", stop_after=step)
        refresh_warehouse(spark, drained, f"{tmp_path}/{step}")
        assert sorted(map(tuple, warehouse_summary(spark, f"{tmp_path}/{step}").collect())) == whole
        marks = [RefreshState(spark, f"{tmp_path}/{name}").last().asDict() for name in (step, "whole")]
        assert [m.pop("committed_at") for m in marks] and marks[0] == marks[1]


def test_tables_are_loaded_at_the_same_time(spark, tmp_path, monkeypatch):
    all_started = Barrier(3, timeout=60)
    for step in ("append", "replace"):
        write = getattr(Warehouse, step)
        monkeypatch.setattr(Warehouse, step, lambda self, *args, write=write: (all_started.wait(), write(self, *args)))
    warehouse = Warehouse(spark, f"{tmp_path}/wh")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    tables = {"city_dimension": spark.createDataFrame([("Town", "1.0", "1.0", 1)], "city string, latitude string, longitude string, city_id long"),
              "country_detail": spark.createDataFrame([(5, 1.5, 0.1, 7)], "country_detail_id long, avg_temp double, "
                                                                          "avg_temp_unc double, country_id long"),
              "city_detail": spark.createDataFrame([(1, 6, 2.5, 0.1, 7)], "city_id long, city_detail_id long, avg_temp double, "
                                                                          "avg_temp_unc double, country_id long")}
    for load_id in (0, 1, 1):  # the last load is repeated and replaces only itself
        warehouse.load(tables, load_id)
    assert [warehouse.read(name).count() for name in tables] == [1, 2, 2]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_a_run_reads_only_its_own_extraction(spark, data_root):
    for batch in extraction_runs(sources(spark, data_root)):
        plan = batch.city_temps._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(ingested_at" in plan


def test_rows_that_break_a_limit_are_set_aside(spark, tmp_path):
    # Made-up rows with deliberate faults.
    names = [("A", "1", None), ("A", "1", "Aland"), ("B", None, "x"), ("C", "3", "é" * 129), ("D", "4", "e" * 256), ("E", "five", "")]
    fact = [("2000-01-01 00:00:00", "1", None, "7"), (None, "2", None, "8")]
    tables = {"country_dimension": spark.createDataFrame(names, "country string, country_id string, display_name string"),
              "temperature_fact": spark.createDataFrame(fact, "dt string, country_detail_id string, "
                                                              "global_detail_id string, city_detail_id string")}
    paths = {name: f"{tmp_path}/staged/{name}" for name in tables}
    for name, table in tables.items():
        stage_table(table, paths[name])
    warehouse = Warehouse(spark, f"{tmp_path}/wh")
    found = load_with_rejects(warehouse, paths).collect()
    assert sorted((r.table_name, r.column_name, r.reason, r.row_id, r.value) for r in found) == [
        ("country_dimension", "country_id", "null", None, None),
        ("country_dimension", "country_id", "repeated", 1, "1"),
        ("country_dimension", "country_id", "type", None, "five"),
        ("country_dimension", "display_name", "length", 3, "é" * 129),
        ("temperature_fact", "dt", "null", None, None)]
    assert all("Aland" in r.staged_row for r in found if r.reason == "repeated")
    stored = warehouse.read("country_dimension").collect()
    assert sorted(map(tuple, stored)) == [("A", 1, None), ("D", 4, "e" * 256)]
    assert [(r.temp_id, r.city_detail_id) for r in warehouse.read("temperature_fact").collect()] == [(1, 7)]


def test_reports_after_every_run_follow_from_the_stored_tables(spark, data_root, tmp_path):
    found = publish_by_run(spark, sources(spark, data_root), f"{tmp_path}/p", k=3)
    by_run: dict = {}
    for r in found.collect():
        by_run.setdefault(r.run, {}).setdefault(r.report, {})[r["rank"]] = (r.subject, r.mean_temp, r.readings)
    wh = Warehouse(spark, f"{tmp_path}/p/warehouse")
    details = wh.read("city_detail")
    for run, reports in by_run.items():
        stored = details.where(F.col("load_id") < run)
        mean = exact_mean("avg_temp")
        want = (stored.where("avg_temp is not null and not isnan(avg_temp)").groupBy("city_id")
                .agg(mean.alias("m"), F.count("*").alias("n")).orderBy(F.desc("m"), "city_id").limit(3)
                .select(F.col("city_id").cast("string"), F.round("m", 3).cast("double"), "n").collect())
        assert [reports["city"][i] for i in (1, 2, 3)] == list(map(tuple, want))
    adding = {r.load_id + 1 for t in ("city_detail", "country_detail", "global_detail") for r in
              wh.read(t).select("load_id").distinct().collect()}
    idle = set(by_run) - adding
    assert idle and all(by_run[run] == by_run[run - 1] for run in idle)


def test_ranks_break_ties_by_number_and_name(spark):
    rows = [("city", "10", "4", 2), ("city", "9", "4", 2), ("city", "9", "4", 2), ("country", "b", "1", 1), ("country", "B", "1", 1),
            ("land", "1999", "3", 1), ("land", "2000", "3", 1)]
    sums = spark.createDataFrame(rows, "report string, subject string, t string, readings long").select(
        "report", "subject", F.col("t").cast("decimal(38,12)").alias("total"), F.col("t").cast("double").alias("rough"),
        F.lit(4.0).alias("largest"), "readings")
    found = sorted((r.report, r["rank"], r.subject, r.mean_temp, r.readings) for r in rank_sums(sums, 2).collect())
    assert found == [("city", 1, "9", 2.0, 4), ("city", 2, "10", 2.0, 2), ("country", 1, "B", 1.0, 1),
                     ("country", 2, "b", 1.0, 1), ("land", 1, "1999", 3.0, 1), ("land", 2, "2000", 3.0, 1)]
