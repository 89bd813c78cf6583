"""Run reference SQL in DuckDB over a data folder and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in Path(folder).glob("*.parquet"):
        con.sql(f"create view {p.stem} as select * from read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "__int__") and not isinstance(v, (str, dt.date)):
        return int(v)
    return v


def compare(spark_df, sql: str, folder: str) -> None:
    cols, expected = duckdb_rows(sql, folder)
    common = [c for c in cols if c in spark_df.columns]
    assert common, "no common columns"
    idx = [cols.index(c) for c in common]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in expected)
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.select(*common).collect())
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"columns {common}\nmissing {list(missing)[:5]}\nextra {list(extra)[:5]}"
