"""Named jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the landed tables (``city_temps.parquet``
and so on).  Every job reads whole tables and returns a lazy DataFrame; jobs
that keep state (marks, counters, landed batches, streams) write below the
session's ``spark.checkpoint.dir`` in a folder of their own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.operators import series as series_ops
from climstar.plans import (cleaning, climate, current_readings, feed_audit, geo, incremental, models, normalize,
                            published, rejects, reports, revisions, star, warehouse)
from climstar.plans.current_readings import CurrentReadings
from climstar.session import checkpoint_root, fresh_work_dir, stored
from climstar.sources import csv
from climstar.sources.tables import Sources
from climstar.sources.versions import VersionedTable


# ---------------------------------------------------------------- cleaning

def _written(spark: SparkSession, df: DataFrame, purpose: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a table in a fresh folder and return the table read back."""
    path = f"{fresh_work_dir(spark, purpose)}/{purpose}"
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def _replaced(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the whole of the stored table ``name``, which every run of a
    stage replaces in one place, and return the table."""
    table = stored_table(spark, name)
    return table.read(table.replace(df))


def stored_table(spark: SparkSession, name: str) -> VersionedTable:
    """The table that the stage ``name`` replaces with each run."""
    return VersionedTable(spark, f"{checkpoint_root(spark)}/climstar/stages/{name}")


def _clean_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_country_readings(Sources(spark, tables_dir).country_temps)


def _clean_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_global_readings(Sources(spark, tables_dir).global_temps)


def clean_city_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole city feed as one batch (no previous mark); the clean
    output is replaced by this batch, even when it is empty."""
    return _replaced(spark, cleaning.clean_city_readings(Sources(spark, tables_dir).city_temps),
                     "clean_city_readings")


def clean_country_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole country feed as one batch and replace the clean output."""
    return _replaced(spark, _clean_country(spark, tables_dir), "clean_country_readings")


def clean_global_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole global feed as one batch and replace the clean output."""
    return _replaced(spark, _clean_global(spark, tables_dir), "clean_global_readings")


def clean_city_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed coordinates for the whole city snapshot, replacing the clean copy."""
    return _replaced(spark, cleaning.clean_city_sites(Sources(spark, tables_dir).city_sites),
                     "clean_city_sites")


# ---------------------------------------------------------------- star schema

class StarInputs:
    """Clean tables of one full load and the country dimension built on them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        src = Sources(spark, tables_dir)
        self.sites = src.city_sites
        self.clean_sites = cleaning.clean_city_sites(self.sites)
        self.clean_city = cleaning.clean_city_readings(src.city_temps)
        self.clean_country = cleaning.clean_country_readings(src.country_temps)
        self.global_temps = src.global_temps
        self.lookup = src.country_names
        self._country_dim = None
        self._clean_global = None

    @property
    def clean_global(self) -> DataFrame:
        if self._clean_global is None:
            self._clean_global = cleaning.clean_global_readings(self.global_temps)
        return self._clean_global

    @property
    def country_dim(self) -> DataFrame:
        if self._country_dim is None:
            self._country_dim = star.build_country_dimension(
                self.clean_sites, self.clean_country, self.lookup)
        return self._country_dim

    def city_rows(self) -> DataFrame:
        return star.city_detail_rows(self.clean_city, self.clean_sites, self.country_dim)

    def country_rows(self) -> DataFrame:
        return star.country_detail_rows(self.clean_country, self.country_dim)

    def global_rows(self) -> DataFrame:
        return star.global_detail_rows(self.clean_global, 0)

    def details(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Country, global and city detail rows.  The city rows are not stored
        again: reading the landed rows and filling them in where they lie costs
        less than another copy of the largest table."""
        return stored(self.country_rows(), "country-rows"), self.global_rows(), self.city_rows()

    def fact(self) -> DataFrame:
        return star.build_temperature_fact(*self.details())

    def tables(self) -> dict[str, DataFrame]:
        """The six warehouse tables by name."""
        country, world, city = self.details()
        return {"country_dimension": self.country_dim,
                "city_dimension": star.build_city_dimension(self.clean_sites),
                "country_detail": country.drop("dt"), "city_detail": city.drop("dt"),
                "global_detail": world.drop("dt"),
                "temperature_fact": star.build_temperature_fact(country, world, city)}


def build_country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country ids from a key store (ids and the next free id recorded), with
    display names; the dimension is written and returned."""
    s = StarInputs(spark, tables_dir)
    store = incremental.KeyStore(spark, fresh_work_dir(spark, "country_keys"), ["country"], "country_id")
    keys = store.assign(star.country_names_seen(s.clean_sites, s.clean_country), 0)
    names = s.lookup.select("country", F.col("full_name").alias("display_name"))
    dim = keys.join(names, on="country", how="left").select("country", "country_id", "display_name")
    return _written(spark, dim, "country_dimension")


def build_city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city dimension, replacing the previous one."""
    return _replaced(spark, star.build_city_dimension(StarInputs(spark, tables_dir).clean_sites),
                     "city_dimension")


def build_country_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = StarInputs(spark, tables_dir)
    return _written(spark, star.build_country_detail(s.clean_country, s.country_dim), "country_detail")


def build_city_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = StarInputs(spark, tables_dir)
    return _written(spark, star.build_city_detail(s.clean_city, s.clean_sites, s.country_dim),
                    "city_detail")


def build_global_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global detail numbered from a stored counter (0 when none); the table
    is written and the counter advances by the rows added."""
    root = fresh_work_dir(spark, "global_detail")
    counter = f"{root}/counter"
    detail = star.build_global_detail(StarInputs(spark, tables_dir).clean_global, 0)
    detail.write.mode("overwrite").parquet(f"{root}/global_detail")
    written = spark.read.parquet(f"{root}/global_detail")
    added = written.count()
    if added:
        spark.createDataFrame([(added,)], "next_id long").write.mode("append").parquet(counter)
    return written


def build_temperature_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, StarInputs(spark, tables_dir).fact(), "temperature_fact")


def flatten_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table for dashboards: every fact row with the values behind its ids."""
    s = StarInputs(spark, tables_dir)
    wide = star.flatten_star(*s.details(), s.country_dim, star.build_city_dimension(s.clean_sites))
    return _written(spark, wide, "wide_readings")


# ---------------------------------------------------------------- reports

def _clean_known_cities(src: Sources) -> DataFrame:
    return series_ops.known_cities(cleaning.clean_city_readings(src.city_temps), src.city_sites)


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    return reports.top_cities(_clean_known_cities(src), src.city_sites, 5)


def top_cities_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    # The readings feed both the ranking and the yearly means: write them once.
    readings = stored(_clean_known_cities(src).select("city_id", "dt", "avg_temp"), "ranked-readings")
    return reports.top_cities_yearly(readings, src.city_sites, 5)


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries(_clean_country(spark, tables_dir), 5)


def top_countries_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries_yearly(_clean_country(spark, tables_dir), 5)


def peak_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_years(_clean_global(spark, tables_dir), 5)


def peak_year_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_year_months(_clean_global(spark, tables_dir))


def global_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.global_trend(_clean_global(spark, tables_dir))


def land_ocean_gap_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.land_ocean_gap_yearly(_clean_global(spark, tables_dir))


def city_yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_yearly_means(_clean_known_cities(Sources(spark, tables_dir)))


def country_yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_yearly_means(_clean_country(spark, tables_dir))


def decade_means_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.decade_means_by_country(_clean_country(spark, tables_dir))


def country_rank_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_rank_by_decade(_clean_country(spark, tables_dir))


# ---------------------------------------------------------------- city series analyses

def _series(spark: SparkSession, tables_dir: str):
    src = Sources(spark, tables_dir)
    return series_ops.latest_city_series(src.city_temps, src.city_sites), src


def latest_city_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current table: the latest usable revision per known city and month, after
    merging the extractions that are not in it yet (all of them, as it is new)."""
    src = Sources(spark, tables_dir)
    current = CurrentReadings(spark, fresh_work_dir(spark, "current_readings"))
    return current.read(current.merge(src.city_temps, src.city_sites))


def withdraw_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the current table that change when the last extraction but one is taken back out."""
    src = Sources(spark, tables_dir)
    current = CurrentReadings(spark, fresh_work_dir(spark, "current_readings"))
    current.merge(src.city_temps, src.city_sites)
    return current_readings.withdraw_extraction(current, src.city_temps, src.city_sites)


def city_monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.monthly_climatology(_series(spark, tables_dir)[0])


def city_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.anomalies(_series(spark, tables_dir)[0])


def country_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country reading against its country's 1951-1980 mean of the calendar month."""
    series = series_ops.latest_series(Sources(spark, tables_dir).country_temps, "country")
    return climate.anomalies(series, key="country")


def gridded_land_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-weighted land anomaly of every month from the city feed, beside the global series."""
    series, src = _series(spark, tables_dir)
    return climate.gridded_land_anomaly(series, cleaning.clean_city_sites(src.city_sites),
                                        _clean_global(spark, tables_dir))


def restated_city_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly city means that a later extraction changed after they were published."""
    src = Sources(spark, tables_dir)
    return revisions.restated_city_years(src.city_temps, src.city_sites)


def reconcile_file_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months that the raw city file and the landed feed lack or give differently, per city."""
    src = Sources(spark, tables_dir)
    return revisions.reconcile_file_with_feed(src.city_obs, src.city_temps, src.city_sites)


def city_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every state of each city over the snapshot's deliveries."""
    history = revisions.SnapshotHistory(spark, fresh_work_dir(spark, "city_snapshot_history"))
    return revisions.city_snapshot_history(Sources(spark, tables_dir).city_site_snapshots, history)


def warming_trend_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.warming_trend_by_city(_series(spark, tables_dir)[0])


def trend_forecast_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.trend_forecast_by_city(_series(spark, tables_dir)[0])


def extreme_months_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.extreme_months_by_city(_series(spark, tables_dir)[0])


def rolling_annual_mean_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.rolling_annual_mean_by_city(_series(spark, tables_dir)[0])


def record_highs_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.record_highs_by_year(_series(spark, tables_dir)[0])


def global_monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.global_monthly_anomalies(_clean_global(spark, tables_dir))


def seasonal_amplitude_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.seasonal_amplitude_by_city(_series(spark, tables_dir)[0])


def warmest_city_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, src = _series(spark, tables_dir)
    return climate.warmest_city_per_country(series, src.city_sites)


def city_country_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, src = _series(spark, tables_dir)
    return climate.city_country_gap(series, src.city_sites, src.country_temps)


def latitude_band_decade_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, src = _series(spark, tables_dir)
    return climate.latitude_band_decade_means(series, src.city_sites)


def uncertainty_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.uncertainty_by_decade(_series(spark, tables_dir)[0])


def city_global_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, src = _series(spark, tables_dir)
    return climate.city_global_correlation(series, cleaning.clean_global_readings(src.global_temps))


def heat_runs_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.heat_runs_by_city(_series(spark, tables_dir)[0])


def seasonal_model_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.seasonal_model_by_city(_series(spark, tables_dir)[0])


def gap_fill_from_country_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, src = _series(spark, tables_dir)
    return climate.gap_fill_from_country_model(series, src.city_sites, src.country_temps)


def outlier_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.outlier_readings(_series(spark, tables_dir)[0])


def approx_city_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.approx_city_quantiles(_series(spark, tables_dir)[0])


def approx_global_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.approx_global_percentiles(_series(spark, tables_dir)[0])


def approx_reporting_cities_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.approx_reporting_cities_by_year(Sources(spark, tables_dir).city_temps)


# ---------------------------------------------------------------- feed audits

def dedupe_landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.dedupe_landed_readings(Sources(spark, tables_dir).city_temps)


def watermark_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.watermark_history(Sources(spark, tables_dir).city_temps)


def batch_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    return feed_audit.batch_quality_summary(src.city_temps, src.city_sites)


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.late_arrivals_report(Sources(spark, tables_dir).city_temps)


def revised_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.revised_readings(Sources(spark, tables_dir).city_temps)


def orphan_city_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    return feed_audit.orphan_city_readings(src.city_temps, src.city_sites)


def city_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    return feed_audit.city_coverage_report(src.city_temps, src.city_sites)


def country_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of every country spelling in the country feed, and whether the lookup knows it."""
    src = Sources(spark, tables_dir)
    return feed_audit.country_coverage_report(src.country_temps, src.country_names)


def missing_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.missing_month_gaps(Sources(spark, tables_dir).city_temps)


def country_name_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    return feed_audit.country_name_reconciliation(src.city_sites, src.country_temps, src.country_names)


def coordinate_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.coordinate_faults(Sources(spark, tables_dir).city_sites)


def city_name_ambiguity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit.city_name_ambiguity(Sources(spark, tables_dir).city_sites)


# ---------------------------------------------------------------- raw city file

def validate_city_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw city file into valid lines and quarantine (both written)
    and return the quarantine: line_no, field, bad_value."""
    paths = normalize.split_city_file(Sources(spark, tables_dir).city_obs,
                                      fresh_work_dir(spark, "city_file"))
    return spark.read.parquet(paths["quarantine"])


def normalize_city_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw city file (city and reading tables written) and return the
    indexed readings of the valid lines with their city's attributes."""
    paths = normalize.load_city_file(Sources(spark, tables_dir).city_obs,
                                     fresh_work_dir(spark, "city_file"))
    return normalize.readings_with_cities(spark, paths)


def city_coordinate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.coordinate_history(Sources(spark, tables_dir).city_obs)


# ---------------------------------------------------------------- geography

def nearest_city_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.nearest_city_pairs(Sources(spark, tables_dir).city_sites, 100.0)


def city_neighbour_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.city_neighbour_components(Sources(spark, tables_dir).city_sites, 300.0)


def neighbour_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, src = _series(spark, tables_dir)
    return geo.neighbour_gap_fill(series, src.city_sites, 300.0)


# ---------------------------------------------------------------- incremental runs and warehouse

def _run_time(spark: SparkSession):
    """One wall-clock stamp per job run (UTC, no zone)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def snapshot_city_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole city snapshot, replacing the landed copy; return it."""
    return _replaced(spark, Sources(spark, tables_dir).city_sites, "snapshot_city_sites")


def _extract(spark: SparkSession, batch: DataFrame, purpose: str, cursor: str,
             time_cursor: bool = False) -> DataFrame:
    area = incremental.LandingArea(spark, fresh_work_dir(spark, purpose), cursor, time_cursor)
    bid, _ = area.land(batch)
    return spark.read.parquet(f"{area.data_path}/batch_id={bid}")


def extract_city_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First extraction of the city feed (no mark) into a fresh landing area."""
    src = Sources(spark, tables_dir).city_temps
    batch = incremental.extract_after_key(src, "row_index", None, _run_time(spark))
    return _extract(spark, batch, "extract_city_readings", "row_index")


def extract_country_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First extraction of the country feed (no mark) into a fresh landing area."""
    src = Sources(spark, tables_dir).country_temps
    batch = incremental.extract_after_key(src, "row_index", None, _run_time(spark))
    return _extract(spark, batch, "extract_country_readings", "row_index")


def extract_global_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First extraction of the global feed (no date mark) into a fresh landing area."""
    src = Sources(spark, tables_dir).global_temps
    batch = incremental.extract_after_date(src, None, _run_time(spark))
    return _extract(spark, batch, "extract_global_readings", "dt", time_cursor=True)


def clean_feed_by_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the city feed extraction by extraction; marks and batches are stored."""
    return incremental.clean_feed_by_batches(Sources(spark, tables_dir).city_temps,
                                             fresh_work_dir(spark, "clean_feed_by_batches"))


def country_key_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = Sources(spark, tables_dir)
    store = incremental.KeyStore(spark, fresh_work_dir(spark, "country_keys"), ["country"], "country_id")
    return incremental.country_key_resume(src.city_sites, src.country_temps, store)


def _source_tables(spark: SparkSession, tables_dir: str) -> warehouse.SourceTables:
    src = Sources(spark, tables_dir)
    return warehouse.SourceTables(src.city_sites, src.city_temps, src.country_temps,
                                  src.global_temps, src.country_names)


def load_warehouse_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all six tables into a new, empty warehouse; returns the stored fact
    with its identity keys."""
    wh = warehouse.Warehouse(spark, f"{fresh_work_dir(spark, 'warehouse')}/warehouse")
    wh.load(StarInputs(spark, tables_dir).tables(), 0)
    return wh.read("temperature_fact").drop("load_id")


def _staged_tables(spark: SparkSession, tables_dir: str, root: str) -> dict[str, str]:
    """The six warehouse tables as text files below ``root``: the folder of each."""
    paths = {}
    for name, table in StarInputs(spark, tables_dir).tables().items():
        paths[name] = f"{root}/staged/{name}"
        csv.stage_table(table, paths[name])
    return paths


def load_staged_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the six warehouse tables as text files, load them into a new
    warehouse and count what arrived in every column."""
    root = fresh_work_dir(spark, "staged_load")
    paths = _staged_tables(spark, tables_dir, root)
    return warehouse.load_staged_tables(warehouse.Warehouse(spark, f"{root}/warehouse"), paths)


def load_with_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the six warehouse tables as text, load what keeps the declared
    limits into a new warehouse, and return the rows set aside."""
    root = fresh_work_dir(spark, "checked_load")
    paths = _staged_tables(spark, tables_dir, root)
    return rejects.load_with_rejects(warehouse.Warehouse(spark, f"{root}/warehouse"), paths)


def publish_reports_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standing reports after every run of a warehouse loaded one extraction at a time."""
    return published.publish_by_run(spark, _source_tables(spark, tables_dir), fresh_work_dir(spark, "published"))


def replay_warehouse_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a new warehouse one extraction at a time; what each run added."""
    return warehouse.replay_runs(spark, _source_tables(spark, tables_dir),
                                 fresh_work_dir(spark, "replay"))


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run into a new warehouse; returns the stored fact."""
    root = fresh_work_dir(spark, "refresh")
    warehouse.refresh_warehouse(spark, _source_tables(spark, tables_dir), root)
    wh = warehouse.Warehouse(spark, f"{root}/warehouse")
    return wh.read("temperature_fact").drop("load_id")


def resume_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a refresh after each step in turn, restart it, and compare the
    final warehouse with an uninterrupted run: table, step, rows, matches."""
    return warehouse.verify_resume(spark, _source_tables(spark, tables_dir),
                                   fresh_work_dir(spark, "resume"))


# ---------------------------------------------------------------- models

def climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.climate_clusters(_series(spark, tables_dir)[0])


def warming_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.warming_changepoints(_series(spark, tables_dir)[0])


def multivariate_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    series, src = _series(spark, tables_dir)
    return models.anomaly_model(series, src.city_sites, src.country_temps,
                                cleaning.clean_global_readings(src.global_temps))
