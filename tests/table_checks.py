"""Input-table folders, rows of made-up input tables, and a comparison of a
Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from tidewater.sources.tables import TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]

FILES = "file_id long, path string, received_at timestamp, size_bytes long, content binary"
SHEET = ("row_no long, location string, lfa string, project string, recorder_type string, recorder_id string, "
         "project_id string, start_date string, end_date string, recording_rate string, port string, file_name string, "
         "lat_dd string, lon_dd string, observed_depth string, units_for_temp string, qaqc string, notes string, "
         "haul_date_start string, haul_date_end string")


def file_row(file_id, path, day, text):
    return file_id, path, dt.datetime(2024, 1, day), len(text), text.encode()


def sheet_row(row_no, pid, port, recorder, start, end, project="CTS trial"):
    row = dict.fromkeys([c.split()[0] for c in SHEET.split(", ")])
    row |= {"row_no": row_no, "project_id": pid, "port": port, "recorder_id": recorder, "project": project,
            "haul_date_start": start, "haul_date_end": end}
    return tuple(row.values())


def tables_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, expected_cols, expected_rows):
    """The DataFrame holds exactly the expected rows (as a multiset)."""
    got_cols = df.columns
    assert got_cols == list(expected_cols), (got_cols, expected_cols)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
