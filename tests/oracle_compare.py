"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("city_obs", "city_sites", "city_site_snapshots", "city_temps", "country_temps", "global_temps", "country_names")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


class Result:
    """Column names and rows (plain Python values) of a DuckDB statement."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duckdb_frame(sql: str, tables_dir: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if v is None or v is pd.NaT:
        return ("0null",)
    if isinstance(v, bool):
        return ("5val", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, (list, tuple)):
        return ("4list", tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("3ts", ts.to_pydatetime())
    if v is pd.NA:
        return ("0null",)
    return ("5val", v)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "4list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    # Round numbers for ordering so tiny float differences do not reorder rows.
    parts = []
    for k in row:
        if k[0] == "2num":
            parts.append((k[0], round(k[1], 6)))
        else:
            parts.append((k[0], repr(k[1:])))
    return parts


def compare(spark_df, expected: Result, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Problems found (empty when the results agree as multisets of rows)."""
    cols = list(expected.columns)
    if list(spark_df.columns) != cols:
        return [f"columns differ: {list(spark_df.columns)} vs {cols}"]
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected.rows]
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    g = sorted(got, key=_key)
    e = sorted(exp, key=_key)
    for i, (x, y) in enumerate(zip(g, e)):
        if not all(_close(a, b, rel, abs_) for a, b in zip(x, y)):
            problems.append(f"row {i}: spark {x} vs duckdb {y}")
            if len(problems) > 5:
                break
    return problems
