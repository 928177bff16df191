"""Streams over the city feed give the same tables however its extractions arrive."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from climstar.streaming import city_feed

# Statement of the result, how to start the job, and how to read what it stored.
JOBS = {
    "stream_batch_monitor": (lambda s, w, sites: city_feed.start_batch_monitor(s, f"{w}/out", sites, f"{w}/progress"),
                             city_feed.read_monitor),
    "stream_clean_city_feed": (lambda s, w, sites: city_feed.start_clean_city_feed(s, f"{w}/out", f"{w}/progress"),
                               city_feed.read_clean),
    "stream_city_yearly_means_watermarked": (
        lambda s, w, sites: city_feed.start_yearly_means(s, f"{w}/out", f"{w}/progress"), city_feed.read_yearly_means),
    "stream_record_alerts": (lambda s, w, sites: city_feed.start_record_alerts(s, f"{w}/out", sites, f"{w}/progress"),
                             city_feed.read_alerts),
}


def _feed(spark, rows):
    """Rows of the city feed: row_index, avg_temp and the day of January 2020 on which the extraction landed."""
    return spark.createDataFrame([(i, dt.datetime(1900, 1 + (i or 0) % 12, 1), temp, 0.1, 1, dt.datetime(2020, 1, day))
                                  for i, temp, day in rows], city_feed.FEED_SCHEMA)


def _run(spark, tmp_path, start, extractions):
    for i, rows in enumerate(extractions):
        _feed(spark, rows).write.parquet(f"{tmp_path}/source/{i}")
        query = start(city_feed.read_city_feed(spark, f"{tmp_path}/source"))
        query.awaitTermination()
        # State held by Spark's state store is loaded whole by every restart.
        assert not any(p["stateOperators"] for p in query.recentProgress)


def test_dedupe_passes_each_row_on_once_and_loads_no_state(spark, tmp_path):
    out = f"{tmp_path}/out"
    _run(spark, tmp_path, lambda feed: city_feed.start_dedupe_city_feed(feed, out, f"{tmp_path}/progress"),
         [[(1, 1.0, 1), (2, 2.0, 1), (2, 2.0, 1), (None, 9.0, 1)], [(2, 5.0, 2), (3, 3.0, 2), (None, 8.0, 2)], [(1, 7.0, 3)]])
    stored = lambda: sorted((r.row_index or 0, r.avg_temp, r.ingested_at.day) for r in spark.read.parquet(out).collect())
    assert stored() == [(0, 9.0, 1), (1, 1.0, 1), (2, 2.0, 1), (3, 3.0, 2)]
    city_feed.dedupe_batch(spark, _feed(spark, [(2, 5.0, 2), (3, 3.0, 2), (None, 8.0, 2)]), 1, out)  # a repeated micro-batch
    assert stored() == [(0, 9.0, 1), (1, 1.0, 1), (2, 2.0, 1), (3, 3.0, 2)]


def test_current_table_takes_later_revisions_and_loads_no_state(spark, tmp_path):
    table = city_feed.CurrentCityReadings(spark, f"{tmp_path}/current", spark.createDataFrame([(1,)], "city_id long"))
    _run(spark, tmp_path, lambda feed: city_feed.start_latest_city_readings(feed, table, f"{tmp_path}/progress"),
         [[(1, 1.0, 1), (2, 2.0, 1)], [(13, 5.0, 2), (2, 7.0, 2)], [(1, 8.0, 3), (3, float("nan"), 3)]])
    table.merge(_feed(spark, [(13, 5.0, 2), (2, 7.0, 2)]), 1)  # a repeated micro-batch
    assert sorted((r.dt.month, r.row_index, r.avg_temp) for r in table.read().collect()) == [(2, 13, 5.0), (3, 2, 2.0)]
