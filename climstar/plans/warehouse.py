"""Warehouse declaration, loading and the incremental refresh run.

The warehouse is six Parquet tables declared in the session catalog.  Every
appended table is partitioned by ``load_id``: a load writes its own partition
with dynamic partition overwrite, so a retried load replaces what a failed
attempt left instead of adding to it.  Columns are bound by name before the
positional ``insertInto`` so that no two id columns can swap.

A refresh is a sequence of steps (land, clean, keys, load, commit).  Each
step writes only folders belonging to its run id and is noted when it is
complete, and the run is committed by writing its state row last.  Restarting
a run that stopped anywhere goes on under the same run id with the first step
that is not complete, from the rows that the run has landed, and ends with the
same warehouse as an uninterrupted run.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climstar.functions.times import instant
from climstar.operators.keys import dense_index
from climstar.plans import cleaning, star
from climstar.plans.incremental import (KeyStore, LandingArea, extract_after_date,
                                        extract_after_key)
from climstar.session import COMPRESSION, stored, together
from climstar.sources.csv import read_staged
from climstar.sources.files import exists, list_names, list_partition_values, publish_text, write_partition

# Warehouse tables in load order, with their columns and types.
WAREHOUSE_TABLES = {
    "country_dimension": [("country", "string"), ("country_id", "bigint"),
                          ("display_name", "string")],
    "city_dimension": [("city", "string"), ("latitude", "string"), ("longitude", "string"),
                       ("city_id", "bigint")],
    "country_detail": [("country_detail_id", "bigint"), ("avg_temp", "double"),
                       ("avg_temp_unc", "double"), ("country_id", "bigint")],
    "city_detail": [("city_id", "bigint"), ("city_detail_id", "bigint"), ("avg_temp", "double"),
                    ("avg_temp_unc", "double"), ("country_id", "bigint")],
    "global_detail": [(c, "double") for c in cleaning.GLOBAL_COLUMNS] + [("global_detail_id", "bigint")],
    "temperature_fact": [("temp_id", "bigint"), ("dt", "timestamp_ntz"),
                         ("country_detail_id", "bigint"), ("global_detail_id", "bigint"),
                         ("city_detail_id", "bigint")],
}
# Replaced by each load: cities follow the present snapshot, and the names of
# all countries follow the present lookup (their ids come from the key store).
SNAPSHOT_TABLES = ("country_dimension", "city_dimension")


# Declared limits: the most bytes of UTF-8 that a text may have, and the id of a
# row, which is never NULL and never repeats.
MOST_BYTES = {"country": 256, "display_name": 256, "city": 256, "latitude": 100, "longitude": 100}
ROW_IDS = {"country_dimension": "country_id", "country_detail": "country_detail_id",
           "city_detail": "city_detail_id", "global_detail": "global_detail_id"}
NEVER_NULL = {**{name: [column] for name, column in ROW_IDS.items()}, "temperature_fact": ["dt"]}


class Warehouse:
    """The six warehouse tables below ``root``, declared in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # One catalog database per warehouse folder unless a name is given.
        self.database = database or "wh_" + hashlib.sha1(self.root.encode()).hexdigest()[:16]

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def declare(self) -> None:
        """Create the database and the six tables if they are absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_database'")
        for name, cols in WAREHOUSE_TABLES.items():
            notes = {c: f" COMMENT 'at most {n} bytes'" for c, n in MOST_BYTES.items()}
            notes |= {c: " COMMENT 'never NULL'" for c in NEVER_NULL.get(name, [])}
            ddl = ", ".join(f"{c} {t}{notes.get(c, '')}" for c, t in cols)
            if name in SNAPSHOT_TABLES:
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({ddl}) "
                               f"USING parquet OPTIONS (compression '{COMPRESSION}') LOCATION '{self.root}/{name}'")
            else:
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({ddl}, load_id bigint) "
                               f"USING parquet OPTIONS (compression '{COMPRESSION}') "
                               f"PARTITIONED BY (load_id) LOCATION '{self.root}/{name}'")
                if exists(self.spark, f"{self.root}/{name}"):
                    self.spark.sql(f"MSCK REPAIR TABLE {self.table(name)}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def _bound(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in WAREHOUSE_TABLES[name]])

    def append(self, name: str, df: DataFrame, load_id: int) -> None:
        """Append ``df`` as load ``load_id`` (replacing a failed attempt of it)."""
        bound = self._bound(name, df).withColumn("load_id", F.lit(load_id).cast("bigint"))
        with self._replacing_one_load():
            bound.write.insertInto(self.table(name), overwrite=True)

    @contextmanager
    def _replacing_one_load(self) -> Iterator[None]:
        """Within the block, an insert replaces only the partitions that it writes."""
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            yield
        finally:
            self.spark.conf.set(key, previous)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a snapshot table."""
        self._bound(name, df).write.insertInto(self.table(name), overwrite=True)

    def next_temp_id(self, load_id: int) -> int:
        """First free identity key for load ``load_id``: after every stored
        key of earlier loads (a failed attempt of this load is ignored)."""
        def top(rows: DataFrame) -> int | None:
            return rows.agg(F.max("temp_id")).collect()[0][0]

        earlier = self.read("temperature_fact").where(F.col("load_id") < F.lit(load_id))
        loads = [int(n) for n in list_partition_values(self.spark, f"{self.root}/temperature_fact", "load_id")
                 if n.isdigit() and int(n) < load_id]
        last = top(earlier.where(F.col("load_id") == max(loads))) if loads else None
        # The last load nearly always has the highest key; the others are only searched for a
        # higher one, which the statistics of their files rule out without reading them.
        higher = top(earlier if last is None else earlier.where(F.col("temp_id") > last))
        return max((t for t in (last, higher) if t is not None), default=0) + 1

    def append_fact(self, fact: DataFrame, load_id: int) -> None:
        """Append fact rows with identity keys continuing after the stored ones."""
        start = self.next_temp_id(load_id)
        keyed = dense_index(fact, [], "temp_id", start=start)
        self.append("temperature_fact", keyed, load_id)


    def load(self, tables: dict[str, DataFrame], load_id: int) -> None:
        """Load the given tables, all at the same time: snapshots are replaced,
        details appended, and fact rows appended with identity keys."""
        self.declare()

        def load_one(name: str) -> None:
            if name in SNAPSHOT_TABLES:
                self.replace(name, tables[name])
            elif name == "temperature_fact":
                self.append_fact(tables[name], load_id)
            else:
                self.append(name, tables[name], load_id)

        # The setting belongs to the session, so it is held until the last of the tables is written.
        with self._replacing_one_load():
            together(self.spark, *[partial(load_one, name) for name in WAREHOUSE_TABLES if name in tables])


def name_countries(keys: DataFrame, country_names: DataFrame) -> DataFrame:
    """country, country_id, display_name: every known country with its present
    display names (one row for each; NULL if it has none)."""
    names = country_names.select("country", F.col("full_name").alias("display_name"))
    return keys.join(names, on="country", how="left").select("country", "country_id", "display_name")


def store_country_dimension(warehouse: Warehouse, store: KeyStore, sites: DataFrame, country_temps: DataFrame,
                            country_names: DataFrame, run_id: int) -> DataFrame:
    """Refresh the stored country dimension: known countries keep their ids,
    new ones continue the counter, and every display name follows the lookup."""
    keys = store.assign(star.country_names_seen(sites, country_temps), run_id)
    warehouse.load({"country_dimension": name_countries(keys, country_names)}, run_id)
    return warehouse.read("country_dimension")


def load_staged_tables(warehouse: Warehouse, paths: dict[str, str], load_id: int = 0) -> DataFrame:
    """Load staged text files (table name -> folder) and audit what arrived.

    Fields are bound to the declared columns by the names in the headers.
    Returns table_name, column_name, rows, non_null, distinct_values, counted
    in the loaded tables.
    """
    warehouse.load({name: read_staged(warehouse.spark, path) for name, path in paths.items()}, load_id)
    audits = [audit_columns(warehouse.read(name).drop("load_id"), name) for name in paths]
    return reduce(DataFrame.unionByName, audits)


def audit_columns(table: DataFrame, name: str) -> DataFrame:
    """table_name, column_name, rows, non_null and distinct_values of each column.

    Whole numbers are counted in one scan, 64 neighbouring values together: ids
    lie about in order, so few counts are moved.  Any other column is counted on
    its own, so only its values are read, held and moved at a time.
    """
    whole = [c for c, kind in table.dtypes if kind == "bigint"]
    value = F.col("value")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int"))
    near = (table.unpivot([], whole, "column_name", "value").groupBy("column_name", F.shiftright(value, 6).alias("near"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(value).alias("non_null"),
                 F.bit_count(F.bit_or(bit)).alias("distinct_values")))
    counts = near.groupBy("column_name").agg(*[F.sum(c).alias(c) for c in ("rows", "non_null", "distinct_values")])
    # An empty table has no counts, but a row for each column.
    named = table.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, whole))).alias("column_name"))
    ids = named.join(counts, on="column_name", how="left").na.fill(0).select(F.lit(name).alias("table_name"), "*")

    def audit(column: str) -> DataFrame:
        return table.select(column).agg(F.count(F.lit(1)).alias("rows"), F.count(column).alias("non_null"),
                                        F.count_distinct(column).alias("distinct_values"))
    audits = [audit(c).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*")
              for c in table.columns if c not in whole]
    return reduce(DataFrame.unionByName, audits, ids)


# ---------------------------------------------------------------- refresh run

STEPS = ("land", "clean", "keys", "load", "commit")


class RunInProgress(RuntimeError):
    """Another refresh of the same warehouse holds or has just finished this run."""


class StopRun(RuntimeError):
    """Raised to stop a refresh after a chosen step (used to test restarts)."""


@dataclass
class SourceTables:
    """The four source feeds and the country lookup of one refresh."""
    city_sites: DataFrame
    city_temps: DataFrame
    country_temps: DataFrame
    global_temps: DataFrame
    country_names: DataFrame


RUN_SCHEMA = ("run_id long, city_mark long, country_mark long, global_mark timestamp_ntz, "
              "next_country_id long, next_global_id long, committed_at timestamp")


class RefreshState:
    """Committed runs of a warehouse refresh: marks and counters per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/runs"

    def last(self):
        if not exists(self.spark, self.path):
            return None
        rows = (self.spark.read.schema(RUN_SCHEMA).parquet(self.path)
                .orderBy(F.col("run_id").desc()).limit(1).collect())
        return rows[0] if rows else None

    @contextmanager
    def claim(self, run_id: int, take_over: bool = False) -> Iterator[None]:
        """Hold ``run_id`` for the time of the ``with`` block, or raise :class:`RunInProgress`.

        A claim ends with its block, also when the run fails.  One that was left
        by a run whose process died needs ``take_over``.
        """
        claims = f"{self.path.rpartition('/')[0]}/claims/{run_id}"
        names = list_names(self.spark, claims)
        attempts = [n for n in names if n.isdigit()]
        if not take_over and any(f"{n}.over" not in names for n in attempts):
            raise RunInProgress(f"run {run_id} is under way; if its process has died, start again with take_over")
        mine = f"{claims}/{len(attempts)}"
        if not publish_text(self.spark, mine, _dt.datetime.now(_dt.timezone.utc).isoformat()):
            raise RunInProgress(f"run {run_id} was started by another process at the same time")
        try:
            last = self.last()
            if last is not None and last["run_id"] >= run_id:
                raise RunInProgress(f"run {run_id} was committed by another process meanwhile")
            yield
        finally:
            publish_text(self.spark, f"{mine}.over", "")

    def commit(self, run_id: int, **values) -> None:
        row = (run_id, values["city_mark"], values["country_mark"], values["global_mark"],
               values["next_country_id"], values["next_global_id"],
               _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
        df = self.spark.createDataFrame([row], RUN_SCHEMA).drop("run_id")
        write_partition(df.coalesce(1), self.path, "run_id", run_id)


def refresh_warehouse(spark: SparkSession, sources: SourceTables, root: str,
                      run_at: _dt.datetime | None = None, stop_after: str | None = None,
                      database: str | None = None, take_over: bool = False) -> int:
    """One incremental run from the landed sources into the warehouse.

    Of several runs started at the same time one goes on and the others raise
    :class:`RunInProgress` before they write anything.  ``take_over`` continues a
    run whose process has died.  See :func:`_refresh` for the steps.
    """
    state = RefreshState(spark, root)
    last = state.last()
    with state.claim(0 if last is None else last["run_id"] + 1, take_over):
        return _refresh(spark, sources, root, state, run_at, stop_after, database)


def _refresh(spark: SparkSession, sources: SourceTables, root: str, state: RefreshState,
             run_at: _dt.datetime | None, stop_after: str | None, database: str | None) -> int:
    """The steps of a refresh.

    Land the city snapshot and the rows above each feed's committed mark,
    clean the new batches, extend the country keys, build dimensions, details
    and fact, append them under this run's load id and commit the run.
    Steps that an earlier attempt of this run completed are not repeated.
    Returns the run id.  ``stop_after`` names a step after which the run
    raises :class:`StopRun`, leaving its partial output behind.
    """
    root = root.rstrip("/")
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    last = state.last()
    run_id = 0 if last is None else last["run_id"] + 1
    city_low = None if last is None else last["city_mark"]
    country_low = None if last is None else last["country_mark"]
    global_low = None if last is None else last["global_mark"]
    next_global = 0 if last is None else last["next_global_id"]

    steps = f"{root}/steps/{run_id}"
    complete = set(list_names(spark, steps))

    def checkpoint(step):
        if step not in complete:
            publish_text(spark, f"{steps}/{step}", "")
        if stop_after == step:
            raise StopRun(f"stopped after {step}")

    # 1. land: snapshot plus the rows above each committed mark.
    landing = f"{root}/landing"
    city_area = LandingArea(spark, f"{landing}/city_temps", "row_index")
    country_area = LandingArea(spark, f"{landing}/country_temps", "row_index")
    global_area = LandingArea(spark, f"{landing}/global_temps", "dt", time_cursor=True)
    if "land" not in complete:
        together(
            spark,
            lambda: write_partition(sources.city_sites, f"{landing}/city_sites", "run_id", run_id),
            lambda: city_area.land(extract_after_key(sources.city_temps, "row_index", city_low, run_at),
                                   batch_id=run_id, landed_at=run_at),
            lambda: country_area.land(extract_after_key(sources.country_temps, "row_index", country_low, run_at),
                                      batch_id=run_id, landed_at=run_at),
            lambda: global_area.land(extract_after_date(sources.global_temps, global_low, run_at),
                                     batch_id=run_id, landed_at=run_at))
    city_high, country_high, global_high = (area.last_mark(before=run_id + 1)[1]
                                            for area in (city_area, country_area, global_area))
    checkpoint("land")

    # 2. clean this run's batches (rows between the previous and the new mark).
    stage = f"{root}/clean"
    if "clean" not in complete:
        sites = spark.read.parquet(f"{landing}/city_sites/run_id={run_id}")
        city_batch = spark.read.parquet(f"{city_area.data_path}/batch_id={run_id}")
        country_batch = spark.read.parquet(f"{country_area.data_path}/batch_id={run_id}")
        global_batch = spark.read.parquet(f"{global_area.data_path}/batch_id={run_id}")
        outputs = {
            "city_sites": lambda: cleaning.clean_city_sites(sites),
            "city_temps": lambda: cleaning.clean_city_readings(city_batch, city_low, city_high, landed_once=True),
            "country_temps": lambda: cleaning.clean_country_readings(country_batch, country_low, country_high,
                                                                     landed_once=True),
            "global_temps": lambda: cleaning.clean_global_readings(global_batch, global_low, global_high),
        }

        def clean_one(name: str) -> None:
            write_partition(outputs[name](), f"{stage}/{name}", "run_id", run_id)

        together(spark, *[partial(clean_one, name) for name in outputs])
    clean = {name: spark.read.parquet(f"{stage}/{name}/run_id={run_id}")
             for name in ("city_sites", "city_temps", "country_temps", "global_temps")}
    checkpoint("clean")

    # 3. country keys: stored names keep their ids, new names continue the counter.
    store = KeyStore(spark, f"{root}/keys/country", ["country"], "country_id")
    if "keys" not in complete:
        store.assign(star.country_names_seen(clean["city_sites"], clean["country_temps"]), run_id, processed_at=run_at)
    keys = store.keys(before_run=run_id + 1)
    next_country = store.next_id(before_run=run_id + 1)
    checkpoint("keys")

    # 4. dimensions, details and fact, appended under this run's load id.
    warehouse = Warehouse(spark, f"{root}/warehouse", database)
    if "load" in complete:
        warehouse.declare()  # this session may not know the tables yet
    else:
        # The details feed their own tables and the fact.  Those of the cities are the
        # clean rows with a country id each, so they are not stored once more.
        country_rows, city_rows, global_rows = together(
            spark,
            lambda: stored(star.country_detail_rows(clean["country_temps"], keys), "country-rows"),
            lambda: star.city_detail_rows(clean["city_temps"], clean["city_sites"], keys),
            lambda: star.global_detail_rows(clean["global_temps"], next_global))
        warehouse.load({
            "country_dimension": name_countries(keys, sources.country_names),
            "city_dimension": star.build_city_dimension(clean["city_sites"]),
            "country_detail": country_rows,
            "city_detail": city_rows,
            "global_detail": global_rows,
            "temperature_fact": star.build_temperature_fact(country_rows, global_rows, city_rows),
        }, run_id)
    checkpoint("load")

    # 5. commit: marks and counters of this run, written last.
    state.commit(run_id, city_mark=city_high, country_mark=country_high, global_mark=global_high,
                 next_country_id=next_country, next_global_id=next_global + clean["global_temps"].count())
    checkpoint("commit")
    return run_id


def extraction_runs(sources: SourceTables) -> Iterator[SourceTables]:
    """The sources of successive runs: run k sees the k-th extraction of each
    reading feed (none if the feed has fewer), and the other tables whole."""
    feeds = {name: getattr(sources, name) for name in ("city_temps", "country_temps", "global_temps")}
    # One value per extraction of the feed's history.
    times = {name: [r.t for r in feed.select(F.unix_micros("ingested_at").alias("t")).distinct()
                    .orderBy("t").collect()] for name, feed in feeds.items()}

    def extraction(name: str, k: int) -> DataFrame:
        micros = times[name][k] if k < len(times[name]) else None
        # A literal on the column itself, so that the scan skips the files of other extractions.
        return feeds[name].where(F.lit(False) if micros is None else F.col("ingested_at") == instant(
            _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=micros)))

    for k in range(max(map(len, times.values()))):
        yield replace(sources, **{name: extraction(name, k) for name in feeds})


def replay_runs(spark: SparkSession, sources: SourceTables, root: str) -> DataFrame:
    """Load an empty warehouse below ``root`` run by run: run k takes the k-th
    extraction of each reading feed (none if the feed has fewer).

    Returns what every run added, counted in the stored tables: run,
    new_countries, country_rows, city_rows, global_rows, fact_rows and
    last_temp_id.
    """
    runs = 0
    for batch in extraction_runs(sources):
        refresh_warehouse(spark, batch, root)
        runs += 1

    wh = Warehouse(spark, f"{root}/warehouse")
    stored = spark.read.parquet(f"{root}/keys/country/keys")
    report = spark.range(runs).select(F.col("id").alias("load_id"))
    counted = {"new_countries": stored.withColumnRenamed("run_id", "load_id"),
               "country_rows": wh.read("country_detail"), "city_rows": wh.read("city_detail"),
               "global_rows": wh.read("global_detail"), "fact_rows": wh.read("temperature_fact")}
    for name, table in counted.items():
        top = [F.max("temp_id").alias("top")] if name == "fact_rows" else []
        added = table.groupBy(F.col("load_id").cast("long").alias("load_id")).agg(F.count(F.lit(1)).alias(name), *top)
        report = report.join(added, on="load_id", how="left")
    # One row per run, so the single window partition stays small.
    so_far = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    return report.select(
        (F.col("load_id") + 1).cast("int").alias("run"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in counted],
        F.max("top").over(so_far).alias("last_temp_id"))


def warehouse_summary(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """table, rows, checksum of each warehouse table (order-independent).

    Identity keys may be given in any order, so the fact's checksum covers
    its other columns plus the range and count of distinct temp_id values.
    """
    wh = Warehouse(spark, f"{root.rstrip('/')}/warehouse", database)
    wh.declare()
    parts = []
    for name, cols in WAREHOUSE_TABLES.items():
        names = [c for c, _ in cols if c != "temp_id"]
        df = wh.read(name)
        digest = F.sum(F.xxhash64(*[F.col(c) for c in names]).cast("decimal(38,0)")).cast("string")
        if name == "temperature_fact":
            digest = F.concat_ws("|", digest, F.min("temp_id").cast("string"),
                                 F.max("temp_id").cast("string"),
                                 F.countDistinct("temp_id").cast("string"))
        parts.append(df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
                            digest.alias("checksum")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verify_resume(spark: SparkSession, sources: SourceTables, root: str,
                  steps=("land", "clean", "keys", "load")) -> DataFrame:
    """Run an uninterrupted refresh, then for each step a refresh stopped after
    it and restarted; compare every warehouse table with the uninterrupted one.

    Returns step, table, rows, expected_rows, matches.
    """
    root = root.rstrip("/")
    run_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    refresh_warehouse(spark, sources, f"{root}/reference_run", run_at=run_at)
    # A few rows that every comparison reads: count the tables once.
    expected = stored(warehouse_summary(spark, f"{root}/reference_run").select(
        "table", F.col("rows").alias("expected_rows"), F.col("checksum").alias("expected_checksum")), "expected-summary")
    results = []
    for step in steps:
        target = f"{root}/stopped_after_{step}"
        try:
            refresh_warehouse(spark, sources, target, run_at=run_at, stop_after=step)
        except StopRun:
            pass
        refresh_warehouse(spark, sources, target, run_at=run_at)
        got = warehouse_summary(spark, target).withColumn("step", F.lit(step))
        results.append(got.join(expected, on="table", how="full"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    matches = ((F.col("rows") == F.col("expected_rows"))
               & (F.col("checksum") == F.col("expected_checksum")))
    return out.select("step", "table", "rows", "expected_rows",
                      F.coalesce(matches, F.lit(False)).alias("matches"))
