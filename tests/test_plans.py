"""Physical plans: cursors reach the scan, no Python in the row path, and no
step over the readings funnels all rows into one partition."""

from __future__ import annotations

import os

import pytest

from climstar import jobs

READING_JOBS = ["clean_city_readings", "clean_country_readings", "latest_city_readings",
                "build_city_detail", "city_yearly_means", "clean_feed_by_batches",
                "batch_quality_summary", "rolling_annual_mean_by_city", "missing_month_gaps",
                "city_anomalies", "dedupe_landed_readings"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.top_countries(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "avg_temp_unc" not in plan.split("ReadSchema:")[1].split("\n")[0]


# Keys whose number of values is bounded by the plan, not by the data: the
# files of a numbered table (dense numbering) and the extraction time (one per run).
BOUNDED_KEYS = ("_task#", "_file#", "ingested_at#")


@pytest.mark.parametrize("name", READING_JOBS)
def test_reading_jobs_stay_in_the_jvm_and_never_use_one_partition(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            # Only a final aggregate over a bounded key may meet in one partition.
            assert "HashAggregate(keys=[" in child, child
            keys = child.split("keys=[", 1)[1].split("]", 1)[0]
            assert keys and all(k.strip().startswith(BOUNDED_KEYS) for k in keys.split(",")), child
