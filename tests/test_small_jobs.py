"""Single-operator jobs over a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from climstar import jobs, steps
from climstar.plans.cleaning import GLOBAL_COLUMNS
from climstar.sources.csv import read_csv_inferred

JAN, FEB, MAR = (dt.datetime(1900, m, 1) for m in (1, 2, 3))
FIRST, LATER = (dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("landed"))
    tables = {
        "country_names": ([("A", "Land of A"), ("B", None)], "country string, full_name string"),
        "city_sites": ([(1, "x", "A", "1.5N", "2.5W")], "city_id long, city string, country string, latitude string, longitude string"),
        "city_temps": ([(1, JAN, 1.0, 0.1, 1, FIRST), (2, FEB, 2.0, 0.1, 1, FIRST), (2, FEB, 2.0, 0.1, 1, FIRST),
                        (2, FEB, 9.0, 0.1, 1, LATER), (3, JAN, None, 0.1, None, LATER)],
                       "row_index long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, city_id long, ingested_at timestamp"),
        "country_temps": ([(5, JAN, 1.0, 0.1, "A", FIRST), (6, FEB, 2.0, 0.1, "A", FIRST), (7, FEB, 3.0, 0.1, "B", FIRST)],
                          "row_index long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, country string, ingested_at timestamp"),
        "global_temps": ([(FEB, *[1.0] * 8, FIRST), (MAR, *[2.0] * 8, FIRST)],
                         f"dt timestamp_ntz, {', '.join(f'{c} double' for c in GLOBAL_COLUMNS)}, ingested_at timestamp"),
        "city_site_snapshots": ([], "city_id long, city string, country string, latitude string, longitude string, delivered_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_columns_are_renamed_and_months_written_out(spark, landed):
    names = steps.project_rename(spark, landed)
    assert names.columns == ["name", "display_name"] and rows(names) == [("A", "Land of A"), ("B", None)]
    assert set(rows(steps.format_timestamp(spark, landed))) == {
        (1, "1900-01-01 00:00:00"), (2, "1900-02-01 00:00:00"), (3, "1900-01-01 00:00:00")}


def test_union_keeps_copies(spark, landed):
    assert sorted(r.row_index for r in steps.union_all(spark, landed).collect()) == [1, 2, 2, 2, 3]


def test_city_mean_is_attached_to_each_first_landing(spark, landed):
    found = steps.join_group_stat(spark, landed).select("row_index", "avg_temp", "city_mean")
    assert rows(found) == [(1, 1.0, 1.5), (2, 2.0, 1.5)]


def test_months_of_either_side_are_kept(spark, landed):
    assert rows(steps.join_full_outer_date(spark, landed)) == sorted(
        [(JAN, 5, None), (FEB, 6, 0), (FEB, 7, 0), (MAR, None, 1)], key=repr)


def test_types_are_inferred_from_the_file(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,name,value\n1,a,1.5\n2,,2\n")
    found = read_csv_inferred(spark, str(tmp_path / "t.csv"))
    assert found.dtypes == [("id", "int"), ("name", "string"), ("value", "double")]
    assert rows(found) == [(1, "a", 1.5), (2, None, 2.0)]


def test_history_without_deliveries_is_empty(spark, landed):
    found = jobs.city_snapshot_history(spark, landed)
    assert found.count() == 0 and found.columns[:2] == ["city_id", "version"] and found.columns[-1] == "is_current"
