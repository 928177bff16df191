"""Climate analyses over the city series.

Every job here starts from :func:`climstar.operators.series.latest_city_series`
(one latest usable value per known city and month).  After that step a city
holds at most one row per calendar month of the record, so windows partitioned
by city are bounded by the length of the record, however the feed is skewed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climstar.functions.coordinates import latitude_value, longitude_value, signed_coordinate
from climstar.functions.numeric import exact_mean, is_usable, month_index
from climstar.operators.regression import ols_by_group
from climstar.operators.series import latest_series


def _year(c="dt"):
    return F.year(c).cast("int")


def _month(c="dt"):
    return F.month(c).cast("int")


def monthly_climatology(series: DataFrame, from_year: int = 1951, to_year: int = 1980,
                        key: str = "city_id") -> DataFrame:
    """city_id, month, baseline_temp (unrounded mean over the period), years."""
    period = series.where((_year() >= from_year) & (_year() <= to_year))
    return (period.groupBy(key, _month().alias("month"))
            .agg(F.avg("avg_temp").alias("baseline_temp"),
                 F.count(F.lit(1)).alias("years")))


def anomalies(series: DataFrame, from_year: int = 1951, to_year: int = 1980,
              key: str = "city_id") -> DataFrame:
    """city_id (or another ``key``), dt, avg_temp, anomaly against the
    calendar-month baseline of the same series."""
    base = monthly_climatology(series, from_year, to_year, key).select(key, "month", "baseline_temp")
    return (series.withColumn("month", _month())
            .join(base, on=[key, "month"], how="inner")
            .select(key, "dt", "avg_temp",
                    (F.col("avg_temp") - F.col("baseline_temp")).alias("anomaly")))


def gridded_land_anomaly(series: DataFrame, clean_sites: DataFrame, clean_global: DataFrame,
                         cell_degrees: int = 5) -> DataFrame:
    """dt, cities, cells, anomaly, global_anomaly: the mean city anomaly of
    each month, with dense regions kept from outweighing empty ones.

    Cities are averaged within cells of ``cell_degrees``; the month's value is
    the mean of its cells, each weighted by the cosine of its middle latitude
    (its share of the sphere).  Cities without a usable position take no part.
    ``global_anomaly`` is the anomaly of the global series, NULL if it has none.
    """
    def lower_edge(c, last):
        return F.least(F.floor(F.col(c) / cell_degrees) * cell_degrees, F.lit(last - cell_degrees))

    cells = (clean_sites.select("city_id", latitude_value("latitude").alias("lat"),
                                longitude_value("longitude").alias("lon"))
             .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select("city_id", lower_edge("lat", 90).alias("cell_lat"),
                     # The meridians at 180 and -180 are the same line.
                     F.when(F.col("lon") == 180, F.lit(-180))
                     .otherwise(lower_edge("lon", 180)).alias("cell_lon")))
    by_cell = (anomalies(series).join(cells, on="city_id", how="inner")
               .groupBy("dt", "cell_lat", "cell_lon")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("anomaly").alias("value")))
    weight = F.cos(F.radians(F.col("cell_lat") + F.lit(cell_degrees / 2)))
    by_month = by_cell.groupBy("dt").agg(
        F.sum("n").alias("cities"), F.count(F.lit(1)).alias("cells"),
        (F.sum(F.col("value") * weight) / F.sum(weight)).alias("anomaly"))
    world = global_monthly_anomalies(clean_global).select("dt", F.col("anomaly").alias("global_anomaly"))
    return (by_month.join(world, on="dt", how="left")
            .select("dt", "cities", "cells", "anomaly", "global_anomaly"))


def complete_years(series: DataFrame, from_year: int | None = None) -> DataFrame:
    """city_id, year, annual_mean for calendar years with all 12 monthly values."""
    rows = series if from_year is None else series.where(_year() >= from_year)
    return (rows.groupBy("city_id", _year().alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("avg_temp").alias("annual_mean"))
            .where(F.col("n") == 12).drop("n"))


def warming_trend(series: DataFrame, from_year: int = 1900, min_years: int = 10) -> DataFrame:
    """city_id, years, slope_per_decade, mean_temp (plus intercept) per city
    with at least ``min_years`` complete years from ``from_year``."""
    years = complete_years(series, from_year)
    fit = (years.groupBy("city_id")
           .agg(F.count(F.lit(1)).cast("int").alias("years"),
                F.regr_slope("annual_mean", "year").alias("b"),
                F.regr_intercept("annual_mean", "year").alias("a"),
                F.avg("annual_mean").alias("mean_temp")))
    return fit.where(F.col("years") >= min_years)


def warming_trend_by_city(series: DataFrame, from_year: int = 1900, min_years: int = 10) -> DataFrame:
    return warming_trend(series, from_year, min_years).select(
        "city_id", "years", (F.col("b") * 10).alias("slope_per_decade"), "mean_temp")


def trend_forecast_by_city(series: DataFrame, horizon: int = 5, last_year: int = 2019,
                           from_year: int = 1900, min_years: int = 10) -> DataFrame:
    """city_id, year, predicted for the ``horizon`` years after ``last_year``."""
    fit = warming_trend(series, from_year, min_years)
    years = F.explode(F.sequence(F.lit(last_year + 1), F.lit(last_year + horizon))).alias("year")
    return (fit.select("city_id", "a", "b", years)
            .select("city_id", F.col("year").cast("int").alias("year"),
                    (F.col("a") + F.col("b") * F.col("year")).alias("predicted")))


def extreme_months_by_city(series: DataFrame) -> DataFrame:
    """Hottest and coldest month of each city (earliest month on ties)."""
    micros = F.unix_micros(F.col("dt").cast("timestamp"))
    return (series.groupBy("city_id")
            .agg(F.max_by("dt", F.struct(F.col("avg_temp"), -micros)).alias("hottest_dt"),
                 F.max("avg_temp").alias("hottest_temp"),
                 F.min_by("dt", F.struct(F.col("avg_temp"), micros)).alias("coldest_dt"),
                 F.min("avg_temp").alias("coldest_temp")))


def rolling_annual_mean_by_city(series: DataFrame) -> DataFrame:
    """city_id, dt, months, mean_12m: trailing twelve calendar months."""
    w = (Window.partitionBy("city_id").orderBy(month_index("dt"))
         .rangeBetween(-11, 0))
    return series.select("city_id", "dt",
                         F.count(F.lit(1)).over(w).cast("int").alias("months"),
                         F.avg("avg_temp").over(w).alias("mean_12m"))


def record_highs_by_year(series: DataFrame) -> DataFrame:
    """year, records, cities: values above every earlier value of the same
    city and calendar month."""
    w = (Window.partitionBy("city_id", _month()).orderBy("dt")
         .rowsBetween(Window.unboundedPreceding, -1))
    flagged = series.select("city_id", _year().alias("year"),
                            (F.col("avg_temp") > F.max("avg_temp").over(w)).alias("record"))
    return (flagged.where(F.col("record"))
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("city_id").alias("cities")))


def global_monthly_anomalies(clean_global: DataFrame, from_year: int = 1951,
                             to_year: int = 1980) -> DataFrame:
    """dt, land_avg, anomaly against the calendar-month mean of the period."""
    usable = clean_global.where(is_usable("land_avg")).select("dt", "land_avg")
    base = (usable.where((_year() >= from_year) & (_year() <= to_year))
            .groupBy(_month().alias("month")).agg(F.avg("land_avg").alias("baseline")))
    return (usable.withColumn("month", _month())
            .join(base, on="month", how="left")
            .select("dt", "land_avg", (F.col("land_avg") - F.col("baseline")).alias("anomaly")))


def month_means(series: DataFrame) -> DataFrame:
    return (series.groupBy("city_id", _month().alias("month"))
            .agg(F.avg("avg_temp").alias("month_mean")))


def seasonal_amplitude_by_city(series: DataFrame) -> DataFrame:
    """city_id, warmest_month, coldest_month, amplitude for cities with all 12
    calendar-month means."""
    means = month_means(series)
    return (means.groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.max_by("month", F.struct(F.col("month_mean"), -F.col("month"))).alias("warmest_month"),
                 F.min_by("month", F.struct(F.col("month_mean"), F.col("month"))).alias("coldest_month"),
                 (F.max("month_mean") - F.min("month_mean")).alias("amplitude"))
            .where(F.col("n") == 12)
            .select("city_id", F.col("warmest_month").cast("int"),
                    F.col("coldest_month").cast("int"), "amplitude"))


def warmest_city_per_country(series: DataFrame, sites: DataFrame) -> DataFrame:
    """country, city_id, city, mean_temp of the warmest city of each country."""
    means = (series.groupBy("city_id").agg(exact_mean("avg_temp").alias("mean_exact"))
             .join(sites.select("city_id", "city", "country"), on="city_id", how="inner")
             .where(F.col("country").isNotNull()))
    best = (means.groupBy("country")
            .agg(F.max_by(F.struct("city_id", "city", "mean_exact"),
                          F.struct(F.col("mean_exact"), -F.col("city_id"))).alias("w")))
    return best.select("country", "w.city_id", "w.city",
                       F.round("w.mean_exact", 3).cast("double").alias("mean_temp"))


def country_series(country_temps: DataFrame) -> DataFrame:
    """country, dt, country_temp: latest usable reading per country and month."""
    return latest_series(country_temps, "country").select(
        "country", "dt", F.col("avg_temp").alias("country_temp"))


def city_country_gap(series: DataFrame, sites: DataFrame, country_temps: DataFrame) -> DataFrame:
    """city_id, dt, city_temp, country_temp, gap for months where the city's
    country has a value."""
    cities = sites.select("city_id", "country")
    return (series.join(cities, on="city_id", how="inner")
            .join(country_series(country_temps), on=["country", "dt"], how="inner")
            .select("city_id", "dt", F.col("avg_temp").alias("city_temp"), "country_temp",
                    (F.col("avg_temp") - F.col("country_temp")).alias("gap")))


def latitude_band_decade_means(series: DataFrame, sites: DataFrame) -> DataFrame:
    """band, decade, mean_temp, cities, readings by ten-degree latitude band."""
    lat = latitude_value(signed_coordinate("latitude"))
    bands = (sites.select("city_id", lat.alias("lat")).where(F.col("lat").isNotNull())
             .select("city_id", (F.floor(F.col("lat") / 10) * 10).cast("int").alias("band")))
    return (series.join(bands, on="city_id", how="inner")
            .groupBy("band", (F.floor(_year() / 10) * 10).cast("int").alias("decade"))
            .agg(F.avg("avg_temp").alias("mean_temp"),
                 F.countDistinct("city_id").alias("cities"),
                 F.count(F.lit(1)).alias("readings")))


def uncertainty_by_decade(series: DataFrame) -> DataFrame:
    """decade, mean_unc, max_unc, readings over series rows with a usable
    uncertainty (a missing one is not taken as zero)."""
    return (series.where(is_usable("avg_temp_unc"))
            .groupBy((F.floor(_year() / 10) * 10).cast("int").alias("decade"))
            .agg(F.avg("avg_temp_unc").alias("mean_unc"),
                 F.max("avg_temp_unc").alias("max_unc"),
                 F.count(F.lit(1)).alias("readings")))


def global_complete_years(clean_global: DataFrame) -> DataFrame:
    """year, global_mean of land_avg over years with 12 usable months."""
    return (clean_global.where(is_usable("land_avg"))
            .groupBy(_year().alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("land_avg").alias("global_mean"))
            .where(F.col("n") == 12).drop("n"))


def city_global_correlation(series: DataFrame, clean_global: DataFrame,
                            min_years: int = 10) -> DataFrame:
    """city_id, years, correlation of complete-year city and global means."""
    both = complete_years(series).join(global_complete_years(clean_global), on="year", how="inner")
    stats = (both.groupBy("city_id")
             .agg(F.count(F.lit(1)).cast("int").alias("years"),
                  # corr() fails on a constant series where errors are on.
                  F.try_divide(F.covar_pop("annual_mean", "global_mean"),
                               F.stddev_pop("annual_mean") * F.stddev_pop("global_mean")).alias("r"),
                  (F.max("annual_mean") - F.min("annual_mean")).alias("city_range"),
                  (F.max("global_mean") - F.min("global_mean")).alias("global_range")))
    # Equal years can differ by rounding noise, which has no correlation to report.
    noise = 1e-9
    constant = (F.col("city_range") < noise) | (F.col("global_range") < noise)
    return (stats.where(F.col("years") >= min_years)
            .select("city_id", "years", F.when(~constant, F.col("r")).alias("correlation")))


def heat_runs_by_city(series: DataFrame, threshold: float = 2.0, min_months: int = 3,
                      from_year: int = 1951, to_year: int = 1980) -> DataFrame:
    """city_id, run_start, run_end, months, peak_anomaly for runs of at least
    ``min_months`` consecutive months with anomaly above ``threshold``."""
    warm = anomalies(series, from_year, to_year).where(F.col("anomaly") > threshold)
    idx = month_index("dt")
    w = Window.partitionBy("city_id").orderBy("dt")
    runs = warm.withColumn("grp", idx - F.row_number().over(w))
    return (runs.groupBy("city_id", "grp")
            .agg(F.min("dt").alias("run_start"), F.max("dt").alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("months"),
                 F.max("anomaly").alias("peak_anomaly"))
            .where(F.col("months") >= min_months)
            .drop("grp"))


def seasonal_model_by_city(series: DataFrame, min_readings: int = 36) -> DataFrame:
    """Per city: trend plus annual cycle by OLS; readings, trend_per_decade,
    amplitude, rmse (root mean squared residual)."""
    m0 = (_month() - 1).cast("double")
    angle = F.lit(2 * math.pi) * m0 / 12
    # Time is centred on 2000 for conditioning; the slope does not change.
    t = _year().cast("double") - 2000 + m0 / 12
    rows = series.select("city_id", "avg_temp", t.alias("t"), F.cos(angle).alias("c"),
                         F.sin(angle).alias("s"))
    feats = [F.lit(1.0), F.col("t"), F.col("c"), F.col("s")]
    fits = (ols_by_group(rows, ["city_id"], F.col("avg_temp"), feats)
            .where((F.col("n") >= min_readings) & F.col("coef").isNotNull()))
    pred = (F.col("coef")[0] + F.col("coef")[1] * F.col("t") + F.col("coef")[2] * F.col("c")
            + F.col("coef")[3] * F.col("s"))
    resid = (rows.join(fits.select("city_id", "coef"), on="city_id", how="inner")
             .groupBy("city_id")
             .agg(F.sqrt(F.avg(F.pow(F.col("avg_temp") - pred, 2))).alias("rmse")))
    return (fits.join(resid, on="city_id", how="inner")
            .select("city_id", F.col("n").alias("readings"),
                    (F.col("coef")[1] * 10).alias("trend_per_decade"),
                    F.sqrt(F.pow(F.col("coef")[2], 2) + F.pow(F.col("coef")[3], 2)).alias("amplitude"),
                    "rmse"))


def missing_series_months(series: DataFrame) -> DataFrame:
    """city_id, dt of months between a city's first and last value with no value.

    The month list of a city is generated from its span (bounded by the record
    length), then the present months are removed with an anti join.
    """
    span = series.groupBy("city_id").agg(F.min("dt").alias("first"), F.max("dt").alias("last"))
    months = span.select("city_id", F.explode(
        F.sequence(F.col("first"), F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("dt"))
    return months.join(series.select("city_id", "dt"), on=["city_id", "dt"], how="left_anti")


def gap_fill_from_country_model(series: DataFrame, sites: DataFrame, country_temps: DataFrame,
                                min_months: int = 24) -> DataFrame:
    """city_id, dt, filled_temp = a + b * country value, from a per-city OLS of
    the city's values on its country's values over months where both exist."""
    cities = sites.select("city_id", "country")
    countries = country_series(country_temps)
    both = city_country_gap(series, sites, country_temps)
    fit = (both.groupBy("city_id")
           .agg(F.count(F.lit(1)).alias("n"),
                F.var_pop("country_temp").alias("vx"),
                F.regr_slope("city_temp", "country_temp").alias("b"),
                F.regr_intercept("city_temp", "country_temp").alias("a"))
           .where((F.col("n") >= min_months) & (F.col("vx") > 0)))
    missing = missing_series_months(series).join(fit.select("city_id"), on="city_id", how="left_semi")
    return (missing.join(cities, on="city_id", how="inner")
            .join(countries, on=["country", "dt"], how="inner")
            .join(fit.select("city_id", "a", "b"), on="city_id", how="inner")
            .select("city_id", "dt", (F.col("a") + F.col("b") * F.col("country_temp")).alias("filled_temp")))


def outlier_readings(series: DataFrame, min_values: int = 10, threshold: float = 5.0) -> DataFrame:
    """city_id, dt, avg_temp, med, mad, score for values far from the city's
    calendar-month median by the robust z-score ``|v - med| / (1.4826 mad)``.

    Each (city, month) group holds one value per year of the record, so the
    exact median aggregates stay small.
    """
    rows = series.withColumn("month", _month())
    med = (rows.groupBy("city_id", "month")
           .agg(F.count(F.lit(1)).alias("n"), F.percentile("avg_temp", 0.5).alias("med"))
           .where(F.col("n") >= min_values))
    dev = rows.join(med, on=["city_id", "month"], how="inner").withColumn(
        "dev", F.abs(F.col("avg_temp") - F.col("med")))
    mad = dev.groupBy("city_id", "month").agg(F.percentile("dev", 0.5).alias("mad"))
    scored = dev.join(mad, on=["city_id", "month"], how="inner").withColumn(
        "score", F.when(F.col("mad") > 0, F.col("dev") / (F.lit(1.4826) * F.col("mad"))))
    flagged = F.when(F.col("mad") > 0, F.col("score") > threshold).otherwise(F.col("dev") > 0)
    return scored.where(flagged).select("city_id", "dt", "avg_temp", "med", "mad", "score")


def approx_city_quantiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """city_id, readings, median_temp, p95_temp from a quantile sketch
    (rank error at most readings / accuracy)."""
    q = F.percentile_approx("avg_temp", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return (series.groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("city_id", "readings", F.col("q")[0].alias("median_temp"),
                    F.col("q")[1].alias("p95_temp")))


GLOBAL_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def approx_global_percentiles(series: DataFrame, percentiles=GLOBAL_PERCENTILES,
                              accuracy: int = 100000) -> DataFrame:
    """pct, temp over all city values together, from one quantile sketch."""
    qs = F.array(*[F.lit(p / 100.0) for p in percentiles])
    pcts = F.array(*[F.lit(int(p)) for p in percentiles])
    return (series.agg(F.percentile_approx("avg_temp", qs, accuracy).alias("q"))
            .select(F.explode(F.arrays_zip(pcts.alias("pct"), F.col("q").alias("temp"))).alias("z"))
            .select(F.col("z.pct").cast("int").alias("pct"), F.col("z.temp").alias("temp")))


def approx_reporting_cities_by_year(city_temps: DataFrame, rsd: float = 0.005,
                                    exact_below: int = 20) -> DataFrame:
    """year, cities: HyperLogLog estimate of distinct reporting city ids.

    Years with few cities, where one city more or less shows, are counted
    exactly: all whose estimate is below twice ``exact_below``.
    """
    rows = city_temps.where(F.col("city_id").isNotNull()).select("city_id", _year().alias("year"))
    estimates = rows.groupBy("year").agg(F.approx_count_distinct("city_id", rsd).alias("estimate"))
    few = estimates.where(F.col("estimate") < 2 * exact_below).select("year")
    exact = (rows.join(few, on="year", how="left_semi")
             .groupBy("year").agg(F.count_distinct("city_id").alias("exact")))
    return (estimates.join(exact, on="year", how="left")
            .select("year", F.coalesce("exact", "estimate").alias("cities")))
