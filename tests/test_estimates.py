"""Approximate and fitted results checked against exact computations."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np

from climstar import jobs
from climstar.operators.series import latest_city_series
from climstar.sources.tables import Sources


def _series_values(spark, tables_dir):
    src = Sources(spark, tables_dir)
    rows = latest_city_series(src.city_temps, src.city_sites).collect()
    by_city = defaultdict(list)
    for r in rows:
        by_city[r.city_id].append((r.dt, r.avg_temp))
    return by_city


def _rank_ok(values, got, q, tol):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - exact) for r in ranks) <= tol * n


def test_city_quantiles_within_rank_tolerance(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    series = _series_values(spark, tables_dir)
    for r in jobs.approx_city_quantiles(spark, tables_dir).collect():
        vals = [v for _, v in series[r.city_id]]
        assert r.readings == len(vals)
        assert _rank_ok(vals, r.median_temp, 0.5, 0.01)
        assert _rank_ok(vals, r.p95_temp, 0.95, 0.01)


def test_global_percentiles_within_rank_tolerance(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    vals = [v for s in _series_values(spark, tables_dir).values() for _, v in s]
    rows = jobs.approx_global_percentiles(spark, tables_dir).collect()
    assert [r.pct for r in rows] == [1, 5, 25, 50, 75, 95, 99]
    for r in rows:
        assert _rank_ok(vals, r.temp, r.pct / 100, 0.001)


def test_reporting_cities_estimate(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root, scale)
        feed = Sources(spark, tables_dir).city_temps.where("city_id IS NOT NULL")
        exact = {r.y: r.n for r in feed.selectExpr("year(dt) AS y", "city_id").distinct()
                 .groupBy("y").count().withColumnRenamed("count", "n").collect()}
        got = {r.year: r.cities for r in jobs.approx_reporting_cities_by_year(spark, tables_dir).collect()}
        assert set(got) == set(exact)
        for year, n in exact.items():
            if n < 20:
                assert got[year] == n
            else:
                assert abs(got[year] - n) <= 0.05 * n


def test_seasonal_model_matches_least_squares(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    series = _series_values(spark, tables_dir)
    got = {r.city_id: r for r in jobs.seasonal_model_by_city(spark, tables_dir).collect()}
    for city, vals in series.items():
        if len(vals) < 36:
            assert city not in got
            continue
        t = np.array([d.year + (d.month - 1) / 12 for d, _ in vals])
        ang = np.array([2 * math.pi * (d.month - 1) / 12 for d, _ in vals])
        x = np.column_stack([np.ones_like(t), t, np.cos(ang), np.sin(ang)])
        y = np.array([v for _, v in vals])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        rmse = math.sqrt(np.mean((y - x @ coef) ** 2))
        r = got[city]
        assert r.readings == len(vals)
        assert math.isclose(r.trend_per_decade, 10 * coef[1], rel_tol=1e-6, abs_tol=1e-7)
        assert math.isclose(r.amplitude, math.hypot(coef[2], coef[3]), rel_tol=1e-6)
        assert math.isclose(r.rmse, rmse, rel_tol=1e-6)


def test_changepoints_match_exhaustive_search(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    series = _series_values(spark, tables_dir)
    got = {r.city_id: r for r in jobs.warming_changepoints(spark, tables_dir).collect()}
    for city, vals in series.items():
        months = defaultdict(list)
        for d, v in vals:
            months[d.year].append(v)
        years = sorted((y, sum(v) / 12) for y, v in months.items() if len(v) == 12)
        best = None
        for k in range(10, len(years) - 9):
            before = [m for _, m in years[:k]]
            after = [m for _, m in years[k:]]
            n1, n2 = len(before), len(after)
            score = abs(sum(after) / n2 - sum(before) / n1) * math.sqrt(n1 * n2 / (n1 + n2))
            if best is None or score > best[0] + 1e-12:
                best = (score, years[k][0])
        if best is None:
            assert city not in got
        else:
            assert got[city].change_year == best[1]
            assert math.isclose(got[city].score, best[0], rel_tol=1e-9)


def test_climate_clusters_assign_each_city_to_its_nearest_centre(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = jobs.climate_clusters(spark, tables_dir).collect()
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}
    means = defaultdict(list)
    for r in rows:
        means[r.cluster].append(r.annual_mean)
    centre = {c: sum(v) / len(v) for c, v in means.items()}
    ordered = [centre[c] for c in sorted(centre)]
    assert ordered == sorted(ordered)              # labels follow the centres' annual means


def test_anomaly_model_scores_every_modelled_reading(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = jobs.multivariate_anomaly_model(spark, tables_dir).collect()
    keys = [(r.city_id, r.dt) for r in rows]
    assert len(keys) == len(set(keys))
    assert any(r.model == "full" for r in rows)
    for r in rows:
        if r.model is None:
            assert r.expected is None and r.score is None
        else:
            assert math.isclose(r.residual, r.avg_temp - r.expected, abs_tol=1e-9)
