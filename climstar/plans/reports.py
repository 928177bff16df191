"""Warehouse reports: hottest cities and countries, peak years, global trend.

Every mean is the exact decimal mean of the cleaned values that are neither
NULL nor NaN, reported rounded to 3 decimals (halves away from zero) and ranked
on the unrounded value.  Readings are taken from the detail tables, one per
reading, so a reading repeated by the fact's fan-out never weighs more.
Top-k selections use ``orderBy().limit()``, which plans as a per-partition
top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climstar.functions.numeric import exact_mean, is_usable


def _usable(df: DataFrame, col: str) -> DataFrame:
    return df.where(is_usable(col))


def _ranked_top(means: DataFrame, k: int, order: list) -> DataFrame:
    top = means.orderBy(*order).limit(k)
    # k rows at most: a global window over them is a single small task.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def city_means(city_rows: DataFrame) -> DataFrame:
    """Per city: exact mean (decimal) of its usable cleaned readings."""
    return (_usable(city_rows, "avg_temp").groupBy("city_id")
            .agg(exact_mean("avg_temp").alias("mean_exact")))


def top_cities(city_rows: DataFrame, sites: DataFrame, k: int = 5) -> DataFrame:
    """The k hottest cities: rank, city_id, city, country, mean_temp."""
    top = _ranked_top(city_means(city_rows), k,
                      [F.col("mean_exact").desc(), F.col("city_id").asc()])
    names = sites.select("city_id", "city", "country")
    return (top.join(names, on="city_id", how="left")
            .select("rank", "city_id", "city", "country",
                    F.round("mean_exact", 3).cast("double").alias("mean_temp"))
            .orderBy("rank"))


def yearly_means(rows: DataFrame, key: str, with_count: bool = False) -> DataFrame:
    """Per key and calendar year: mean_temp (rounded) and optionally readings."""
    aggs = [F.round(exact_mean("avg_temp"), 3).cast("double").alias("mean_temp")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    return (_usable(rows, "avg_temp")
            .groupBy(key, F.year("dt").cast("int").alias("year"))
            .agg(*aggs))


def top_cities_yearly(city_rows: DataFrame, sites: DataFrame, k: int = 5) -> DataFrame:
    """Yearly means of the k hottest cities: city_id, year, mean_temp."""
    chosen = top_cities(city_rows, sites, k).select("city_id")
    return yearly_means(city_rows.join(chosen, on="city_id", how="left_semi"), "city_id")


def top_countries(country_rows: DataFrame, k: int = 5) -> DataFrame:
    """The k hottest countries from country readings: rank, country, mean_temp."""
    means = (_usable(country_rows, "avg_temp").groupBy("country")
             .agg(exact_mean("avg_temp").alias("mean_exact")))
    top = _ranked_top(means, k, [F.col("mean_exact").desc(), F.col("country").asc()])
    return top.select("rank", "country",
                      F.round("mean_exact", 3).cast("double").alias("mean_temp")).orderBy("rank")


def top_countries_yearly(country_rows: DataFrame, k: int = 5) -> DataFrame:
    """Yearly means of the k hottest countries: country, year, mean_temp."""
    chosen = top_countries(country_rows, k).select("country")
    return yearly_means(country_rows.join(chosen, on="country", how="left_semi"), "country")


def city_yearly_means(city_rows: DataFrame) -> DataFrame:
    """city_id, year, mean_temp, readings for every known city."""
    return yearly_means(city_rows, "city_id", with_count=True)


def country_yearly_means(country_rows: DataFrame) -> DataFrame:
    """country, year, mean_temp, readings for every country."""
    return yearly_means(country_rows, "country", with_count=True)


def decade_means(country_rows: DataFrame) -> DataFrame:
    """country, decade, mean_temp (rounded) over usable cleaned readings."""
    decade = (F.floor(F.year("dt") / 10) * 10).cast("int")
    return (_usable(country_rows, "avg_temp")
            .groupBy("country", decade.alias("decade"))
            .agg(F.round(exact_mean("avg_temp"), 3).alias("mean_dec")))


def decade_means_by_country(country_rows: DataFrame) -> DataFrame:
    """country, decade, mean_temp and change from the previous decade with data.

    The window runs per country over its decades, a few dozen rows each.
    """
    means = decade_means(country_rows)
    prev = F.lag("mean_dec").over(Window.partitionBy("country").orderBy("decade"))
    return means.select("country", "decade",
                        F.col("mean_dec").cast("double").alias("mean_temp"),
                        (F.col("mean_dec") - prev).cast("double").alias("change"))


def country_rank_by_decade(country_rows: DataFrame) -> DataFrame:
    """decade, country, mean_temp, rank (dense, hottest first) per decade."""
    means = decade_means(country_rows)
    rank = F.dense_rank().over(Window.partitionBy("decade").orderBy(F.col("mean_dec").desc()))
    return means.select("decade", "country", F.col("mean_dec").cast("double").alias("mean_temp"),
                        rank.cast("int").alias("rank"))


def global_year_means(clean_global: DataFrame) -> DataFrame:
    """Per calendar year: exact means of land_avg and land_ocean_avg (decimal)."""
    return (clean_global.groupBy(F.year("dt").cast("int").alias("year"))
            .agg(exact_mean("land_avg").alias("land_exact"),
                 exact_mean("land_ocean_avg").alias("ocean_exact")))


def peak_years(clean_global: DataFrame, k: int = 5) -> DataFrame:
    """The k years with the highest mean land temperature: rank, year, mean_land_avg."""
    means = global_year_means(clean_global).where(F.col("land_exact").isNotNull())
    top = _ranked_top(means, k, [F.col("land_exact").desc(), F.col("year").asc()])
    return top.select("rank", "year",
                      F.round("land_exact", 3).cast("double").alias("mean_land_avg")).orderBy("rank")


def peak_year_months(clean_global: DataFrame) -> DataFrame:
    """Monthly land temperature of the hottest year: month, land_avg."""
    year = peak_years(clean_global, 1).select("year")
    rows = clean_global.withColumn("year", F.year("dt").cast("int"))
    return (rows.join(year, on="year", how="left_semi")
            .groupBy(F.month("dt").cast("int").alias("month"))
            .agg(F.round(exact_mean("land_avg"), 3).cast("double").alias("land_avg"))
            .orderBy("month"))


def global_trend(clean_global: DataFrame) -> DataFrame:
    """Yearly global means: year, mean_land_avg, mean_land_ocean_avg."""
    return (global_year_means(clean_global)
            .select("year", F.round("land_exact", 3).cast("double").alias("mean_land_avg"),
                    F.round("ocean_exact", 3).cast("double").alias("mean_land_ocean_avg"))
            .orderBy("year"))


def land_ocean_gap_yearly(clean_global: DataFrame) -> DataFrame:
    """Per year with both: unrounded land and land-and-ocean means and their gap."""
    means = (clean_global.groupBy(F.year("dt").cast("int").alias("year"))
             .agg(F.avg(F.when(is_usable("land_avg"), F.col("land_avg"))).alias("mean_land_avg"),
                  F.avg(F.when(is_usable("land_ocean_avg"), F.col("land_ocean_avg")))
                  .alias("mean_land_ocean_avg")))
    return (means.where(F.col("mean_land_avg").isNotNull() & F.col("mean_land_ocean_avg").isNotNull())
            .withColumn("gap", F.col("mean_land_ocean_avg") - F.col("mean_land_avg")))
