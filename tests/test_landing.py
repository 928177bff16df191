"""Landing twice, retrying a batch, and clocks in other zones."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from climstar.plans.incremental import LandingArea, extract_after_date, extract_after_key
from climstar.plans.warehouse import Warehouse

RUN_AT = dt.datetime(2020, 1, 2, 3)


def feed(spark, first: int, last: int):
    return spark.range(first, last + 1).selectExpr(
        "id as row_index", "timestamp_ntz'2000-01-01' as dt", "1.5D as avg_temp", "timestamp'2020-01-01' as ingested_at")


@pytest.fixture
def far_east():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    yield
    os.environ.pop("TZ")
    if before:
        os.environ["TZ"] = before
    time.tzset()


def test_same_extraction_lands_once_and_retry_keeps_previous_mark(spark, tmp_path):
    area = LandingArea(spark, str(tmp_path / "twice"), "row_index")
    for _ in range(2):
        area.land(extract_after_key(feed(spark, 1, 9), "row_index", None, RUN_AT))
    assert area.committed().count() == 9
    area = LandingArea(spark, str(tmp_path / "retry"), "row_index")
    area.land(extract_after_key(feed(spark, 1, 6), "row_index", None, RUN_AT))
    for _ in range(2):
        area.land(extract_after_key(feed(spark, 1, 8), "row_index", 6, RUN_AT), batch_id=1)
    assert [tuple(r)[1:3] for r in area.marks().select("batch_id", "high_mark", "previous_mark")
            .orderBy("batch_id").collect()] == [(6, None), (8, 6)]


def test_marks_and_stamps_do_not_follow_the_local_clock(spark, far_east):
    stamped = extract_after_key(feed(spark, 1, 1), "row_index", None, RUN_AT)
    assert stamped.selectExpr("cast(ingested_at as string)").first()[0] == "2020-01-02 03:00:00"
    measures = ", ".join(f"1D as {c}" for m in ("land_avg", "land_max", "land_min", "land_ocean_avg") for c in (m, f"{m}_unc"))
    months = spark.sql(f"select timestamp_ntz'2000-01-01' as dt, {measures}, timestamp'2020-01-01' as ingested_at")
    assert extract_after_date(months, dt.datetime(2000, 1, 1), RUN_AT).count() == 0


def test_new_rows_are_taken_from_the_source_once(spark, tmp_path):
    feed(spark, 1, 9).write.parquet(f"{tmp_path}/source")
    source = spark.read.parquet(f"{tmp_path}/source")
    batch = extract_after_key(source.unionByName(source), "row_index", 6, RUN_AT)
    assert f"{tmp_path}/source" not in "".join(batch.inputFiles())
    assert batch.count() == batch.where("row_index > 6").select("row_index").distinct().count() > 0


def test_keys_of_a_load_follow_the_highest_of_all_earlier_ones(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/wh")
    fact = spark.range(5).selectExpr("timestamp_ntz'2000-01-01' as dt", "id as country_detail_id",
                                     "id as global_detail_id", "id as city_detail_id")
    for load_id, rows in [(0, 2), (2, 1), (1, 5), (3, 0)]:
        warehouse.load({"temperature_fact": fact.limit(rows)}, load_id)
    assert [warehouse.next_temp_id(n) for n in range(5)] == [1, 3, 8, 8, 8]
