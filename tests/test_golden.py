"""The cleaning, star schema and reports on a hand-built example whose
results are known row by row."""

from __future__ import annotations

import math

import pytest

import golden
from climstar import jobs
from climstar.plans import cleaning, incremental, reports, star


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_clean_city_readings_fills_rounds_and_drops(spark, golden_dir):
    rows = {r.row_index: r for r in jobs.clean_city_readings(spark, golden_dir).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]          # the NULL city is dropped
    assert (rows[0].avg_temp, rows[0].avg_temp_unc) == (10.0, 0.123)
    assert (rows[1].avg_temp, rows[1].avg_temp_unc) == (15.0, 0.0)   # city mean, zero uncertainty
    assert rows[3].avg_temp is None and rows[3].avg_temp_unc == 0.0  # all-NULL city stays NULL
    assert rows[5].avg_temp == 40.0                                  # unknown city kept here


def test_nan_makes_the_group_mean_nan(spark):
    feed = spark.createDataFrame(
        [(0, golden.month(1), float("nan"), 0.1, 7, golden.FIRST),
         (1, golden.month(2), None, 0.1, 7, golden.FIRST),
         (2, golden.month(3), 1.0, float("nan"), 8, golden.FIRST)], golden.CITY_SCHEMA)
    rows = {r.row_index: r for r in cleaning.clean_city_readings(feed).collect()}
    assert math.isnan(rows[0].avg_temp) and math.isnan(rows[1].avg_temp)
    assert rows[2].avg_temp_unc == 0.0


def test_halves_round_away_from_zero(spark):
    feed = spark.createDataFrame(
        [(0, golden.month(1), 0.1235, 0.0005, 1, golden.FIRST),
         (1, golden.month(2), -0.1235, 2.0005, 1, golden.FIRST)], golden.CITY_SCHEMA)
    rows = {r.row_index: r for r in cleaning.clean_city_readings(feed).collect()}
    assert (rows[0].avg_temp, rows[0].avg_temp_unc) == (0.124, 0.001)
    assert (rows[1].avg_temp, rows[1].avg_temp_unc) == (-0.124, 2.001)


def test_signed_coordinates(spark, golden_dir):
    rows = {r.city_id: r for r in jobs.clean_city_sites(spark, golden_dir).collect()}
    assert (rows[0].latitude, rows[0].longitude) == ("10.50", "20.25")
    assert (rows[1].latitude, rows[1].longitude) == ("-5.00", "-70.10")
    assert (rows[2].latitude, rows[2].longitude) == (None, None)


def test_global_fill_and_ids(spark, golden_dir):
    rows = jobs.build_global_detail(spark, golden_dir).orderBy("global_detail_id").collect()
    assert [r.global_detail_id for r in rows] == [0, 1, 2]
    assert [r.land_avg for r in rows] == [2.0, 5.0, 8.0]
    assert rows[1].land_avg_unc == 0.0


def test_country_dimension_repeats_ids_for_several_display_names(spark, golden_dir):
    rows = sorted((r.country, r.country_id, r.display_name)
                  for r in jobs.build_country_dimension(spark, golden_dir).collect())
    assert rows == [("Aland", 0, "Republic of Aland"), ("Bland", 1, None),
                    ("Cland", 2, "Cland (Commonwealth)"), ("Cland", 2, "Cland, Federal State of")]


def test_fact_has_every_row_shape(spark, golden_dir):
    m = golden.month
    expected = sorted([
        (m(1), 0, 0, 0), (m(1), 0, 0, 4), (m(1), 2, 0, None), (m(1), None, None, 3),
        (m(2), 1, None, 1), (m(3), None, 1, None), (m(3), None, None, 2), (m(4), None, 2, None),
    ], key=repr)
    got = sorted((tuple(r) for r in jobs.build_temperature_fact(spark, golden_dir).collect()), key=repr)
    assert got == expected


def test_reports_do_not_weight_by_fan_out(spark, golden_dir):
    top = jobs.top_countries(spark, golden_dir).collect()
    assert [(r.country, r.mean_temp) for r in top] == [("Aland", 11.0), ("Cland", -3.0)]
    trend = {r.year: r.mean_land_avg for r in jobs.global_trend(spark, golden_dir).collect()}
    assert trend == {2000: 5.0}
    cities = jobs.top_cities(spark, golden_dir).collect()
    assert [(r.rank, r.city_id, r.mean_temp) for r in cities] == [(1, 2, 30.0), (2, 0, 15.0)]


def test_second_batch_is_imputed_with_its_own_mean(spark, tmp_path):
    feed = golden.frames(spark, with_second_batch=True)["city_temps"]
    marks = incremental.LandingArea(spark, str(tmp_path / "landing"), "row_index")
    first = feed.where("row_index <= 6")
    _, mark1 = marks.land(incremental.extract_after_key(first, "row_index", None, golden.FIRST))
    _, mark2 = marks.land(incremental.extract_after_key(feed, "row_index", mark1, golden.SECOND))
    _, mark3 = marks.land(incremental.extract_after_key(feed, "row_index", mark2, golden.SECOND))
    assert (mark1, mark2, mark3) == (6, 8, 8)
    landed = marks.committed()
    assert landed.count() == 9                          # the empty third batch adds nothing
    second = {r.row_index: r.avg_temp for r in cleaning.clean_city_readings(landed, mark1, mark2).collect()}
    assert second == {7: 100.0, 8: 100.0}


def test_refresh_twice_keeps_keys_and_continues_identity(spark, tmp_path):
    from climstar.plans import warehouse
    root = str(tmp_path / "refresh")
    first = golden.frames(spark)
    both = golden.frames(spark, with_second_batch=True)
    src1 = warehouse.SourceTables(first["city_sites"], first["city_temps"], first["country_temps"],
                                  first["global_temps"], first["country_names"])
    src2 = warehouse.SourceTables(both["city_sites"], both["city_temps"], both["country_temps"],
                                  both["global_temps"], both["country_names"])
    assert warehouse.refresh_warehouse(spark, src1, root, run_at=golden.FIRST) == 0
    assert warehouse.refresh_warehouse(spark, src2, root, run_at=golden.SECOND) == 1
    wh = warehouse.Warehouse(spark, f"{root}/warehouse")
    fact = wh.read("temperature_fact").collect()
    ids = sorted(r.temp_id for r in fact)
    assert ids == list(range(1, len(fact) + 1))
    assert len(fact) == 8 + 2                           # two new city readings, alone
    countries = sorted((r.country, r.country_id) for r in wh.read("country_dimension").collect())
    assert [c for c in countries if c[0] == "Aland"] == [("Aland", 0)]
    assert wh.read("city_dimension").count() == 3       # the snapshot is replaced, not appended


def test_empty_batch_still_replaces_clean_output(spark):
    feed = golden.frames(spark)["city_temps"]
    assert cleaning.clean_city_readings(feed, low_mark=100).count() == 0


def test_top_k_reports_on_golden(spark, golden_dir):
    rows = reports.peak_years(cleaning.clean_global_readings(golden.frames(spark)["global_temps"]), 5)
    assert [(r.rank, r.year, r.mean_land_avg) for r in rows.collect()] == [(1, 2000, 5.0)]


def test_star_city_detail_keeps_city_without_country(spark):
    sites = spark.createDataFrame([(0, "Nowhere", None, "1.0N", "1.0E")], golden.SITES_SCHEMA)
    feed = spark.createDataFrame([(0, golden.month(1), 1.0, 0.1, 0, golden.FIRST)], golden.CITY_SCHEMA)
    country = spark.createDataFrame([], golden.COUNTRY_SCHEMA)
    clean_sites = cleaning.clean_city_sites(sites)
    dim = star.build_country_dimension(clean_sites, cleaning.clean_country_readings(country),
                                       spark.createDataFrame([], "country string, full_name string"))
    rows = star.build_city_detail(cleaning.clean_city_readings(feed), clean_sites, dim).collect()
    assert [(r.city_detail_id, r.country_id) for r in rows] == [(0, None)]
