"""A tiny hand-built set of landed tables with every corner case of the star
schema: rounding, both fills, an all-NULL city, a second city of one
country, an unknown city, a NULL key, a country without cities, a global
month without country readings and a missing global month.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

FIRST = dt.datetime(2020, 1, 15, 3, 0)
SECOND = dt.datetime(2021, 1, 15, 3, 0)


def month(m: int, year: int = 2000) -> dt.datetime:
    return dt.datetime(year, m, 1)


SITES = [
    (0, "Alpha", "Aland", "10.50N", "20.25E"),
    (1, "Beta", "Bland", "5.00S", "70.10W"),
    (2, "Gamma", "Aland", "12.3n", "45.0"),
]
CITY_TEMPS = [
    (0, month(1), 10.0, 0.1234, 0, FIRST),
    (1, month(2), None, None, 0, FIRST),
    (2, month(3), 20.0, 0.2, 0, FIRST),
    (3, month(1), None, None, 1, FIRST),
    (4, month(1), 30.0, 0.3, 2, FIRST),
    (5, month(1), 40.0, 0.4, 9, FIRST),
    (6, month(1), 50.0, 0.5, None, FIRST),
]
SECOND_BATCH = [
    (7, month(4), 100.0, 0.1, 0, SECOND),
    (8, month(5), None, 0.1, 0, SECOND),
]
COUNTRY_TEMPS = [
    (0, month(1), 8.0, 0.1, "Aland", FIRST),
    (1, month(2), 14.0, 0.1, "Aland", FIRST),
    (2, month(1), -3.0, 0.1, "Cland", FIRST),
]
GLOBAL_TEMPS = [
    (month(1), 2.0, 0.1, 10.0, 0.1, 1.0, 0.1, 12.0, 0.1, FIRST),
    (month(3), None, None, 11.0, 0.1, 2.0, 0.1, 13.0, 0.1, FIRST),
    (month(4), 8.0, 0.1, 12.0, 0.1, 3.0, 0.1, 14.0, 0.1, FIRST),
]
COUNTRY_NAMES = [("Aland", "Republic of Aland"), ("Cland", "Cland (Commonwealth)"),
                 ("Cland", "Cland, Federal State of")]

SITES_SCHEMA = "city_id long, city string, country string, latitude string, longitude string"
CITY_SCHEMA = ("row_index long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, "
               "city_id long, ingested_at timestamp")
COUNTRY_SCHEMA = ("row_index long, dt timestamp_ntz, avg_temp double, avg_temp_unc double, "
                  "country string, ingested_at timestamp")
GLOBAL_SCHEMA = ("dt timestamp_ntz, land_avg double, land_avg_unc double, land_max double, "
                 "land_max_unc double, land_min double, land_min_unc double, land_ocean_avg double, "
                 "land_ocean_avg_unc double, ingested_at timestamp")


def frames(spark: SparkSession, with_second_batch: bool = False) -> dict[str, DataFrame]:
    city = CITY_TEMPS + (SECOND_BATCH if with_second_batch else [])
    return {
        "city_sites": spark.createDataFrame(SITES, SITES_SCHEMA),
        "city_temps": spark.createDataFrame(city, CITY_SCHEMA),
        "country_temps": spark.createDataFrame(COUNTRY_TEMPS, COUNTRY_SCHEMA),
        "global_temps": spark.createDataFrame(GLOBAL_TEMPS, GLOBAL_SCHEMA),
        "country_names": spark.createDataFrame(COUNTRY_NAMES, "country string, full_name string"),
    }


def write_tables(spark: SparkSession, folder: str, with_second_batch: bool = False) -> str:
    """Write the tables as ``<name>.parquet`` below ``folder``."""
    for name, df in frames(spark, with_second_batch).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
