"""Stored tables under change: replaced as a whole, merged part by part, and taken back."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from climstar import jobs
from climstar.plans.current_readings import CurrentReadings, withdraw_extraction
from climstar.sources.files import publish_text
from climstar.sources.tables import Sources
from climstar.sources.versions import Conflict, VersionedTable

FEED = "row_index long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, city_id long, ingested_at timestamp"


def month(year: int, m: int = 1) -> dt.datetime:
    return dt.datetime(year, m, 1)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_replacing_leaves_one_current_version_and_earlier_readers_finish(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    assert table.current() is None
    with pytest.raises(LookupError):
        table.read()
    first = table.replace(spark.range(5))
    earlier = table.read()  # lazy: reads its files only when it is used
    second = table.replace(spark.range(100, 102))
    assert rows_of(table.read()) == [(100,), (101,)] and earlier.count() == 5
    table.discard_before(first)
    assert earlier.count() == 5
    table.discard_before(second)
    assert len(os.listdir(f"{tmp_path}/t/data")) == 1 and table.read().count() == 2
    table.replace(spark.range(0))
    assert table.read().count() == 0 and table.read().columns == ["id"]


def test_stage_outputs_are_replaced_even_by_an_empty_batch(spark, data_root, tmp_path):
    full = os.path.join(data_root, "sf0.001")
    empty = str(tmp_path / "empty")
    for name in ("city_temps", "country_temps", "global_temps", "city_sites", "country_names"):
        getattr(Sources(spark, full), name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    for name in ("clean_city_readings", "clean_country_readings", "clean_global_readings", "clean_city_sites",
                 "snapshot_city_sites", "build_city_dimension"):
        stored = jobs.stored_table(spark, {"build_city_dimension": "city_dimension"}.get(name, name))
        first = getattr(jobs, name)(spark, full)
        rows = first.count()
        assert rows > 0 and stored.read().count() == rows, name
        assert getattr(jobs, name)(spark, full).count() == stored.read().count() == rows, name
        assert getattr(jobs, name)(spark, empty).count() == stored.read().count() == 0, name
        assert first.count() == rows, name


def test_only_one_of_many_creates_a_file(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: publish_text(spark, f"{tmp_path}/log/1", str(i)), range(8)))
    assert won.count(True) == 1
    assert (tmp_path / "log" / "1").read_text() == str(won.index(True))
    assert [n for n in os.listdir(tmp_path / "log") if not n.startswith(".")] == ["1"]


def test_changes_of_parts_do_not_overwrite_each_other(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    part = (F.col("id") % 3).cast("string")
    base = table.replace_parts(None, spark.range(9), part, None)
    changed = table.replace_parts(base, spark.range(30, 31), part, ["0"])
    assert rows_of(table.read()) == sorted([(i,) for i in (1, 2, 4, 5, 7, 8, 30)], key=repr)
    assert {p: changed.parts[p] for p in "12"} == {p: base.parts[p] for p in "12"}
    with pytest.raises(Conflict):
        table.replace_parts(base, spark.range(31, 32), part, ["1"])
    with pytest.raises(ValueError):
        table.replace_parts(changed, spark.range(31, 32), part, ["0"])
    assert table.current() == changed


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merging_one_by_one_equals_merging_at_once(spark, data_root, tmp_path, scale):
    src = Sources(spark, os.path.join(data_root, scale))
    whole = CurrentReadings(spark, f"{tmp_path}/whole")
    whole.merge(src.city_temps, src.city_sites)
    single = CurrentReadings(spark, f"{tmp_path}/single")
    times = sorted(r.t for r in src.city_temps.select(F.unix_micros("ingested_at").alias("t")).distinct().collect())
    for order in (times, times[:1]):  # landing the first extraction again at the end changes nothing
        for t in order:
            version = single.merge(src.city_temps.where(F.unix_micros("ingested_at") == t), src.city_sites)
    assert rows_of(single.read()) == rows_of(whole.read())
    assert version == single.table.current() and version.number < len(times)


def test_merging_rewrites_only_decades_that_change(spark, tmp_path):
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(1, month(1995), 1.0, 0.1, 7, at), (2, month(2001), 2.0, 0.1, 7, at)], FEED)
    sites = spark.createDataFrame([(7,)], "city_id long")
    current = CurrentReadings(spark, f"{tmp_path}/c")
    first = current.merge(feed, sites)
    assert current.merge(feed, sites) == first  # nothing new, nothing written
    late = spark.createDataFrame([(3, month(2002), 3.0, 0.1, 7, at), (1, month(1995), 9.0, 0.1, 7, at + dt.timedelta(1))], FEED)
    second = current.merge(late, sites)
    assert second.parts["199"] == first.parts["199"] and second.parts["200"] != first.parts["200"]
    assert [r[2] for r in rows_of(current.read())] == [1.0, 2.0, 3.0]


def test_withdrawing_restores_what_was_replaced(spark, tmp_path):
    at = [dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    # Made-up readings: the second extraction revises one month, adds one, and lands row 3 first.
    feed = spark.createDataFrame([
        (1, month(2000), 1.0, 0.1, 7, at[0]), (2, month(2001), 2.0, None, 7, at[0]),
        (3, month(2002), 3.0, 0.3, 7, at[1]), (4, month(2000), 9.0, 0.1, 7, at[1]), (5, month(2003), 5.0, 0.1, 7, at[1]),
        (6, month(2001), None, 0.1, 7, at[1]), (3, month(2002), 3.5, 0.3, 7, at[2]), (7, month(2001), 8.0, 0.1, 99, at[2]),
    ], FEED)
    sites = spark.createDataFrame([(7,)], "city_id long")
    current = CurrentReadings(spark, f"{tmp_path}/c")
    current.merge(feed, sites)
    before = rows_of(current.read())
    changed = withdraw_extraction(current, feed, sites)
    assert sorted(map(tuple, changed.collect()), key=lambda r: r[1]) == [
        (7, month(2000), 4, 9.0, 1, 1.0), (7, month(2002), 3, 3.0, 3, 3.5), (7, month(2003), 5, 5.0, None, None)]
    assert [r[1:3] for r in rows_of(current.read())] == [(month(2000), 1.0), (month(2001), 2.0), (month(2002), 3.5)]
    assert withdraw_extraction(current, feed, sites).count() == 0
    current.merge(feed.where(F.col("ingested_at") == F.lit(at[1])), sites)
    assert rows_of(current.read()) == before
    assert withdraw_extraction(current, feed.where(F.col("ingested_at") == F.lit(at[1])), sites).count() == 0
