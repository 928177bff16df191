"""Large tables are moved between tasks no more often than a step needs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climstar.operators.keys import dense_index
from climstar.operators.series import first_landing, latest_series
from climstar.plans import incremental
from climstar.plans.cleaning import clean_city_readings
from climstar.plans.models import anomaly_model
from climstar.plans.rejects import split_staged
from climstar.plans.revisions import reconcile_file_with_feed
from climstar.plans.warehouse import audit_columns
from climstar.sources.csv import read_csv_inferred, read_staged, stage_table, write_csv
from climstar.sources.versions import VersionedTable
from climstar.streaming import city_feed

DAY = dt.datetime(2020, 1, 1)


@pytest.fixture
def feed(spark):
    rows = [(i, dt.datetime(1900, 1 + i, 1), float(i) if i else None, 0.1, i % 2, DAY) for i in range(6)]
    return spark.createDataFrame(rows + rows[:2], "row_index long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, "
                                                  "city_id long, ingested_at timestamp")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_moves_the_readings_once(feed):
    series = latest_series(feed, "city_id")
    assert _plan(series).count("Exchange") == 1
    assert series.count() == 5


def test_first_landings_are_dealt_out_before_they_are_grouped(feed):
    landed = first_landing(feed)
    assert "Aggregate" not in _plan(landed).split("Exchange")[1]
    assert landed.count() == 6


def test_filling_a_city_with_its_mean_leaves_the_readings_where_they_lie(feed):
    clean = clean_city_readings(feed)
    assert "Exchange hashpartitioning" not in _plan(clean)
    assert {r.row_index: r.avg_temp for r in clean.collect()} == {0: 3.0, 1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0, 5: 5.0}


def test_rows_without_fault_are_not_moved_to_find_repeated_ids(spark):
    staged = spark.createDataFrame([("1", "5.0", "0.1", "7"), ("1", "6.0", "0.1", "7"), ("2", "7.0", "0.1", "7")],
                                   "country_detail_id string, avg_temp string, avg_temp_unc string, country_id string")
    good, bad = split_staged(staged.coalesce(1), "country_detail")
    assert "hashpartitioning(country_detail_id" not in _plan(good)
    assert sorted(r.avg_temp for r in good.collect()) == ["5.0", "7.0"]
    assert [(r.row_id, r.reason) for r in bad.collect()] == [(1, "repeated")]


def test_checked_rows_are_counted_once_and_the_scan_skips_to_faulty_ones(spark):
    # Made-up rows; ids are compared as they are written.
    rows = [("7", "a"), ("07", "b"), ("8", "c"), ("8", "c"), ("8", "b"), (None, "d"), ("9", None), ("9", "")]
    staged = spark.createDataFrame([("x", *r) for r in rows], "country string, country_id string, display_name string")
    good, bad = split_staged(staged.coalesce(1), "country_dimension")
    assert "Aggregate" not in _plan(good)
    assert "EqualTo(faulty,true)" in _plan(bad)
    assert {(r.country_id, r.display_name) for r in good.collect()} == {("7", "a"), ("07", "b"), ("8", "b"), ("9", None)}
    assert sorted((r.row_id or 0, r.reason) for r in bad.collect()) == [
        (0, "null"), (8, "repeated"), (8, "repeated"), (9, "repeated")]
    nothing = split_staged(staged.limit(0), "country_dimension")
    assert [part.count() for part in nothing] == [0, 0]


def test_loaded_ids_are_counted_in_one_scan(spark, tmp_path):
    rows = [(-1, 0.0, 5), (-64, -0.0, 5), (63, float("nan"), None), (64, float("nan"), None), (64, None, None)]
    spark.createDataFrame(rows, "id long, value double, other long").write.parquet(f"{tmp_path}/loaded")
    table = spark.read.parquet(f"{tmp_path}/loaded")
    audit = audit_columns(table, "loaded")
    assert _plan(audit).count("FileScan parquet") == 2
    assert sorted(map(tuple, audit.collect())) == [
        ("loaded", "id", 5, 5, 4), ("loaded", "other", 5, 2, 1), ("loaded", "value", 5, 4, 2)]
    assert {tuple(r)[2:] for r in audit_columns(table.limit(0), "loaded").collect()} == {(0, 0, 0)}


def test_staged_fields_are_decoded_once(spark, tmp_path):
    # Made-up texts.
    names = ["plain", "", None, "\\N", "\\é", "Århus, \"x\"\n", " "]
    stage_table(spark.createDataFrame([(n,) for n in names], "name string"), f"{tmp_path}/staged")
    staged = read_staged(spark, f"{tmp_path}/staged")
    assert not [line for line in _plan(staged).split("\n") if "substring" in line and "ISO-8859-1" in line]
    assert sorted(r.name or str(r.name) for r in staged.collect()) == sorted(n or str(n) for n in names)


def test_a_landed_batch_is_cleaned_without_another_copy(feed):
    batch = feed.dropDuplicates(["row_index"])
    clean = clean_city_readings(batch, landed_once=True)
    assert "landed-once" not in _plan(clean)
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, clean_city_readings(feed).collect()))


def test_file_names_are_taken_apart_once_for_each_file(spark):
    numbered = dense_index(spark.range(40).repartition(12), ["id"], "n", start=5, partitions=12)
    rows, files = numbered._jdf.queryExecution().optimizedPlan().toString().split("Window", 1)
    assert "regexp_extract" in files, files
    assert "regexp_extract" not in rows
    assert all(r.n == r.id + 5 for r in numbered.collect())


def test_the_anomaly_model_leaves_the_readings_where_they_lie(spark):
    months = [(c, dt.datetime(1990 + m // 12, m % 12 + 1, 1), 10.0 + m % 12 + c + m * 0.01) for c in (1, 2) for m in range(48)]
    series = spark.createDataFrame(months, "city_id long, dt timestamp_ntz, avg_temp double")
    sites = spark.createDataFrame([(1, "A"), (2, "B")], "city_id long, country string")
    country = spark.createDataFrame([], "row_index long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, "
                                        "country string, ingested_at timestamp")
    world = spark.createDataFrame([], "dt timestamp_ntz, land_avg double")
    scored = anomaly_model(series, sites, country, world)
    assert "Exchange hashpartitioning" not in _plan(scored)
    assert [r.model for r in scored.collect()] == ["seasonal"] * 96


def test_written_text_files_are_compressed_and_replace_the_former(spark, tmp_path):
    for rows in (30, 20):
        write_csv(spark.range(rows), f"{tmp_path}/t")
    names = [p.name for p in (tmp_path / "t").glob("part-*")]
    assert names and all(n.endswith(".csv.gz") for n in names)
    assert sorted(r.id for r in read_csv_inferred(spark, f"{tmp_path}/t").collect()) == list(range(20))


def test_readings_with_a_month_of_their_own_stay_where_they_lie(spark, feed):
    revised = feed.where("row_index = 5").withColumns({"row_index": F.lit(9).cast("long"), "avg_temp": F.lit(7.5)})
    series = latest_series(feed.unionByName(revised), "city_id")
    assert "Exchange hashpartitioning" not in _plan(series)
    assert sorted((r.row_index, r.avg_temp) for r in series.collect()) == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (9, 7.5)]


def test_rows_landed_once_stay_where_they_lie(spark, feed):
    later = feed.where("row_index = 3").withColumns({"ingested_at": F.lit(DAY + dt.timedelta(1)), "avg_temp": F.lit(8.5)})
    unnumbered = feed.where("row_index = 4").withColumn("row_index", F.lit(None).cast("long"))
    landed = first_landing(feed.unionByName(later).unionByName(unnumbered).unionByName(unnumbered))
    assert "Exchange hashpartitioning" not in _plan(landed)
    assert {r.row_index: r.avg_temp for r in landed.collect()} == {None: 4.0, 0: None, 1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0, 5: 5.0}
    assert landed.count() == 7


def test_rows_that_lie_by_part_already_are_written_again_without_moving(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    part = (F.col("id") % 3).cast("string")
    first = table.replace_parts(None, spark.range(9), part, None)
    kept = table.read(first, ["1"]).where("id <> 4")
    second = table.replace_parts(first, spark.range(10, 11), part, ["1"], kept=kept)
    assert sorted(r.id for r in table.read(second).collect()) == [0, 1, 2, 3, 5, 6, 7, 8, 10]


def test_months_of_file_and_feed_are_dealt_out_before_they_are_compared(spark, feed):
    lines = spark.createDataFrame([(1, "1900-02-01", "1.5", "0.1", "Town", "Land", "1.0N", "1.0E")],
                                  "line_no long, dt string, avg_temp string, avg_temp_unc string, city string, "
                                  "country string, latitude string, longitude string")
    sites = spark.createDataFrame([(1, "Town", "Land")], "city_id long, city string, country string")
    report = reconcile_file_with_feed(lines, feed, sites)
    dealt = [part for part in _plan(report).split("Exchange") if part.startswith(" hashpartitioning(city") and ", dt" in part[:80]]
    assert len(dealt) == 1 and "Aggregate" not in dealt[0]
    assert [(r.file_only, r.feed_only, r.on_both, r.differing) for r in report.collect()] == [(0, 2, 1, 1)]


def _filled_rows(monkeypatch, module) -> list:
    """The rows that ``module`` hands to the step that fills in means."""
    seen, fill = [], module.impute_group_mean
    monkeypatch.setattr(module, "impute_group_mean", lambda df, *args: seen.append(df) or fill(df, *args))
    return seen


def test_extractions_are_cleaned_where_they_lie(feed, tmp_path, monkeypatch):
    seen = _filled_rows(monkeypatch, incremental)
    clean = incremental.clean_feed_by_batches(feed, str(tmp_path))
    assert "Exchange hashpartitioning" not in _plan(seen[0])
    assert {r.row_index: r.avg_temp for r in clean.collect()} == {0: 3.0, 1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0, 5: 5.0}


def test_a_micro_batch_is_cleaned_where_it_lies(spark, feed, tmp_path, monkeypatch):
    seen = _filled_rows(monkeypatch, city_feed)
    city_feed.clean_batch(spark, feed, 0, str(tmp_path))
    assert "hashpartitioning(row_index" not in _plan(seen[0])
    assert city_feed.read_clean(spark, str(tmp_path)).count() == 6
