"""Statistical models over the city series: climate types, change points and
an anomaly model that ties city, country and global temperatures together.

Model fitting runs on Spark: k-means uses Spark ML (k-means|| initialisation,
distributed Lloyd iterations); least-squares fits use per-city sufficient
statistics (see :mod:`climstar.operators.regression`).
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climstar.functions.numeric import is_usable
from climstar.operators.regression import ols_by_group
from climstar.plans.climate import complete_years, country_series
from climstar.session import stored

MONTHS = list(range(1, 13))


def climatology_vectors(series: DataFrame) -> DataFrame:
    """city_id and m1..m12, the city's mean temperature of each calendar month,
    for cities with values in all twelve months."""
    wide = (series.withColumn("month", F.month("dt")).groupBy("city_id")
            .pivot("month", MONTHS).agg(F.avg("avg_temp")))
    wide = wide.select("city_id", *[F.col(str(m)).alias(f"m{m}") for m in MONTHS])
    return wide.dropna(subset=[f"m{m}" for m in MONTHS])


def climate_clusters(series: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """city_id, cluster, annual_mean, amplitude: k-means climate types of the
    twelve-month climatologies (clusters numbered by their centre's annual
    mean, coldest first, so the labels are stable)."""
    # Fitting and labelling read the few rows of vectors, not the readings again.
    vectors = stored(climatology_vectors(series), "climatologies")
    assembled = VectorAssembler(inputCols=[f"m{m}" for m in MONTHS], outputCol="features") \
        .transform(vectors)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="raw_cluster").fit(assembled)
    centres = [(i, float(sum(c)) / len(c)) for i, c in enumerate(model.clusterCenters())]
    order = {i: rank for rank, (i, _) in enumerate(sorted(centres, key=lambda t: (t[1], t[0])))}
    relabel = F.create_map(*[x for i, r in order.items() for x in (F.lit(i), F.lit(r))])
    months = [F.col(f"m{m}") for m in MONTHS]
    return (model.transform(assembled)
            .select("city_id", relabel[F.col("raw_cluster")].cast("int").alias("cluster"),
                    (sum(months) / 12).alias("annual_mean"),
                    (F.greatest(*months) - F.least(*months)).alias("amplitude")))


def warming_changepoints(series: DataFrame, min_years: int = 10) -> DataFrame:
    """city_id, change_year, mean_before, mean_after, shift, score: the split of
    the city's complete-year annual means into an earlier and a later segment
    (each at least ``min_years`` long) with the largest two-sample statistic
    |mean_after - mean_before| * sqrt(n1 * n2 / n).

    A city's annual series is one row per year, so the per-city windows hold
    a few hundred rows at most.
    """
    years = complete_years(series)
    by_year = Window.partitionBy("city_id").orderBy("year")
    upto = by_year.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("city_id")
    cands = years.select(
        "city_id", "year",
        F.count(F.lit(1)).over(upto).alias("n1"),
        F.sum("annual_mean").over(upto).alias("s1"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.sum("annual_mean").over(whole).alias("s"))
    cands = cands.where((F.col("n1") >= min_years) & (F.col("n") - F.col("n1") >= min_years))
    n2 = F.col("n") - F.col("n1")
    before = F.col("s1") / F.col("n1")
    after = (F.col("s") - F.col("s1")) / n2
    scored = cands.select("city_id", "year", before.alias("mean_before"), after.alias("mean_after"),
                          (F.abs(after - before) * F.sqrt(F.col("n1") * n2 / F.col("n"))).alias("score"))
    best = scored.groupBy("city_id").agg(
        F.max_by(F.struct("year", "mean_before", "mean_after", "score"),
                 F.struct(F.col("score"), -F.col("year"))).alias("w"))
    return best.select("city_id", F.col("w.year").alias("change_year"), "w.mean_before", "w.mean_after",
                       (F.col("w.mean_after") - F.col("w.mean_before")).alias("shift"), "w.score")


def anomaly_model(series: DataFrame, sites: DataFrame, country_temps: DataFrame,
                  clean_global: DataFrame, min_months: int = 36) -> DataFrame:
    """Score every reading of ``series`` against its city's normal temperature.

    Each city has up to three linear models: ``full`` (country and global
    temperature of the month, and the season), ``reduced`` (without the
    country) and ``seasonal`` (the season alone).  A reading is scored with
    the first one that its month has the values for and that its city has
    ``min_months`` months to fit.  Where none applies, model, expected,
    residual and score are NULL, so no reading is lost.

    Returns city_id, dt, avg_temp, expected, residual, score (the residual over
    the standard deviation of the city's residuals under that model) and model.
    """
    glob = clean_global.where(is_usable("land_avg")).select("dt", F.col("land_avg").alias("global_temp"))
    angle = F.lit(2 * math.pi) * (F.month("dt") - 1) / 12
    rows = (series.join(sites.select("city_id", "country"), on="city_id", how="left")
            .join(country_series(country_temps), on=["country", "dt"], how="left")
            .join(glob, on="dt", how="left")
            .select("city_id", "dt", "avg_temp", "country_temp", "global_temp",
                    F.cos(angle).alias("c"), F.sin(angle).alias("s")))
    # Three fits and the scoring read the joined readings: build them once.
    rows = stored(rows, "anomaly-model")

    season = [F.lit(1.0), F.col("c"), F.col("s")]
    models = {"full": season + [F.col("global_temp"), F.col("country_temp")],
              "reduced": season + [F.col("global_temp")],
              "seasonal": season}
    scored = rows
    for name, features in models.items():
        complete = rows
        for feature in features[len(season):]:
            complete = complete.where(feature.isNotNull())
        # Stored, like the spreads below, so that Spark knows how small they are and leaves the readings where they lie.
        fits = stored(ols_by_group(complete, ["city_id"], F.col("avg_temp"), features, name)
                      .where(F.col("n") >= min_months).drop("n"), "anomaly-fits")
        scored = scored.join(fits, on="city_id", how="left")
    # A missing coefficient or value makes the whole prediction NULL.
    predictions = {name: sum(F.col(name)[i] * f for i, f in enumerate(features))
                   for name, features in models.items()}
    scored = scored.select(
        "city_id", "dt", "avg_temp", F.coalesce(*predictions.values()).alias("expected"),
        F.coalesce(*[F.when(p.isNotNull(), F.lit(name)) for name, p in predictions.items()]).alias("model"))
    scored = scored.withColumn("residual", F.col("avg_temp") - F.col("expected"))
    spread = stored(scored.groupBy("city_id", "model").agg(F.stddev_pop("residual").alias("sd")), "anomaly-spreads")
    return (scored.join(spread, on=["city_id", "model"], how="left")
            .select("city_id", "dt", "avg_temp", "expected", "residual",
                    F.when(F.col("sd") > 0, F.col("residual") / F.col("sd")).alias("score"), "model"))
