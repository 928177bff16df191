"""Histories, staged loads and lossless scoring on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import math
import os

from climstar import jobs
from climstar.plans import cleaning, climate, revisions, warehouse
from climstar.plans.incremental import KeyStore
from climstar.sources import csv

SITES = "city_id long, city string, country string, latitude string, longitude string"


def day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, n, tzinfo=dt.timezone.utc)


def test_snapshot_history_follows_changes_absences_and_returns(spark, tmp_path):
    history = revisions.SnapshotHistory(spark, str(tmp_path))
    a, moved, b = (1, "Ao", "X", "1N", None), (1, "Ao", "X", "2N", None), (2, "Be", "Y", None, "3E")
    for n, rows in enumerate([[a, b, b], [a, b], [moved], [moved, b]], start=1):
        delivery = spark.createDataFrame(rows, SITES)
        history.merge(delivery, day(n))
        history.merge(delivery, day(n))                 # a repeated merge changes nothing
    got = sorted((r.city_id, r.version, r.latitude, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
                 for r in history.read().collect())
    assert got == [(1, 1, "1N", 1, 3, False), (1, 2, "2N", 3, None, True),
                   (2, 1, None, 1, 3, False), (2, 2, None, 4, None, True)]
    assert spark.read.parquet(history.snapshot_path).count() == 2


def test_restated_years_report_only_changed_means(spark):
    first, second, third = day(1), day(2), day(3)
    month = dt.datetime(1990, 1, 1)
    rows = [(1, month, 10.0, 7, first), (2, dt.datetime(1991, 1, 1), 5.0, 7, first),
            (3, month, 12.0, 7, second),                               # revises the first month
            (1, month, 10.0, 7, third), (4, dt.datetime(1991, 2, 1), 5.0, 7, third)]
    feed = spark.createDataFrame([(*r[:3], None, *r[3:]) for r in rows],
                                 "row_index long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, "
                                 "city_id long, ingested_at timestamp")
    sites = spark.createDataFrame([(7, "Ao", "X", "1N", "1E")], SITES)
    got = [tuple(r)[1:] for r in revisions.restated_city_years(feed, sites).collect()]
    assert got == [(7, 1990, 10.0, 12.0, 1, 1)]


def test_staged_text_files_keep_every_value(spark, tmp_path):
    texts = [None, "", " outer ", 'quo"te', "a,b", "line\nbreak\r\nend", "\\N", "\\", "é中", "NaN"]
    rows = [(i, t, v) for i, (t, v) in enumerate(zip(texts, [1.5, None, float("nan"), -0.1, 1e17] * 2))]
    table = spark.createDataFrame(rows, "id long, name string, value double")
    csv.stage_table(table, str(tmp_path / "staged"))
    back = {int(r.id): r for r in csv.read_staged(spark, str(tmp_path / "staged")).collect()}
    for i, text, value in rows:
        assert back[i].name == text
        if value is None:
            assert back[i].value is None
        else:
            assert float(back[i].value) == value or math.isnan(value) and back[i].value == "NaN"


def test_staged_text_replaces_bytes_that_are_not_utf8(spark, tmp_path):
    # Deliberately broken text, made up for this test.
    (tmp_path / "part.csv").write_bytes(b'"name"\n"caf\xe9 one"\n"caf\xc3\xa9 two"\n')
    assert [r.name for r in csv.read_staged(spark, str(tmp_path)).collect()] == ["caf? one", "café two"]


def test_new_display_name_reaches_a_known_country(spark, tmp_path):
    wh = warehouse.Warehouse(spark, str(tmp_path / "warehouse"))
    store = KeyStore(spark, str(tmp_path / "keys"), ["country"], "country_id")
    sites = spark.createDataFrame([(1, "Ao", "X", None, None), (2, "Be", "Y", None, None)], SITES)
    for run, name in enumerate(["Old X", "New X"]):
        lookup = spark.createDataFrame([("X", name)], "country string, full_name string")
        dim = warehouse.store_country_dimension(wh, store, sites, sites.select("country"), lookup, run)
        assert sorted(map(tuple, dim.collect())) == [("X", 0, name), ("Y", 1, None)]


def test_fact_load_fills_all_six_tables(spark, data_root, monkeypatch):
    loaded = []
    monkeypatch.setattr(warehouse.Warehouse, "declare",
                        lambda self, declare=warehouse.Warehouse.declare: (loaded.append(self), declare(self))[1])
    jobs.load_warehouse_fact(spark, os.path.join(data_root, "sf0.001"))
    assert all(loaded[-1].read(name).count() > 0 for name in warehouse.WAREHOUSE_TABLES)


def test_every_current_reading_gets_a_row_in_the_anomaly_model(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    assert (jobs.multivariate_anomaly_model(spark, tables_dir).count()
            == jobs.latest_city_readings(spark, tables_dir).count())


def test_years_with_few_cities_are_counted_exactly(spark):
    feed = spark.range(2000 * 19).selectExpr(
        "id * 7919 AS city_id", "make_timestamp_ntz(CAST(1 + id % 2000 AS int), 1, 1, 0, 0, 0) AS dt")
    counts = climate.approx_reporting_cities_by_year(feed).groupBy("cities").count().collect()
    assert [tuple(r) for r in counts] == [(19, 2000)]


def test_constant_city_series_has_no_correlation(spark):
    months = spark.range(12 * 12).selectExpr(
        "make_timestamp_ntz(CAST(1990 + id DIV 12 AS int), CAST(1 + id % 12 AS int), 1, 0, 0, 0) AS dt", "id")
    series = months.selectExpr("1L AS city_id", "dt", "0.1 * (id % 12) + 0.03D AS avg_temp")
    world = months.selectExpr("dt", "CAST(id AS double) AS land_avg")
    assert [tuple(r) for r in climate.city_global_correlation(series, world).collect()] == [(1, 12, None)]


def test_cleaning_keeps_readings_of_any_size(spark):
    at = day(1)
    rows = [(1, 7, dt.datetime(1990, 1, 1), 1e17, 0.1, at), (2, 7, dt.datetime(1990, 2, 1), None, 0.1, at),
            (3, 8, dt.datetime(1990, 1, 1), 4e30, 0.1, at), (4, 8, dt.datetime(1990, 2, 1), None, 0.1, at)]
    feed = spark.createDataFrame(rows, "row_index long, city_id long, dt timestamp_ntz, avg_temp double, "
                                       "avg_temp_unc double, ingested_at timestamp")
    got = {r.row_index: r.avg_temp for r in cleaning.clean_city_readings(feed).collect()}
    assert got == {1: 1e17, 2: 1e17, 3: 4e30, 4: 4e30}


def test_staged_tables_load_by_header_and_every_column_is_counted(spark, tmp_path):
    tables = {
        "country_dimension": ([("Aland", 1, "Åland"), ("Bland", 2, None), (None, 3, None)],
                              "display_name string, country_id long, country string"),
        "country_detail": ([(5, 1.5, None, 1), (6, 1.5, 0.2, 1), (7, None, 0.2, 2), (8, math.nan, 0.3, 2)],
                           "country_detail_id long, avg_temp double, avg_temp_unc double, country_id long")}
    paths = {name: f"{tmp_path}/staged/{name}" for name in tables}
    for name, (rows, schema) in tables.items():
        csv.stage_table(spark.createDataFrame(rows, schema), paths[name])
    loaded = warehouse.Warehouse(spark, f"{tmp_path}/warehouse")
    found = {tuple(r) for r in warehouse.load_staged_tables(loaded, paths).collect()}
    assert found == {
        ("country_dimension", "display_name", 3, 2, 2), ("country_dimension", "country_id", 3, 3, 3),
        ("country_dimension", "country", 3, 1, 1), ("country_detail", "country_detail_id", 4, 4, 4),
        ("country_detail", "avg_temp", 4, 3, 2), ("country_detail", "avg_temp_unc", 4, 3, 2),
        ("country_detail", "country_id", 4, 4, 2)}
    assert {r.country for r in loaded.read("country_dimension").collect()} == {"Åland", None}
