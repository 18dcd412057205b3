"""Comparing a Spark job's rows with a DuckDB statement's rows."""

from __future__ import annotations

import decimal
import math

import duckdb

from innsight.sources.schemas import EXTRACT_TABLES, STAFF_TABLES

TABLES = EXTRACT_TABLES + STAFF_TABLES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (any order), else a summary."""
    cols, ref = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(ref)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    return (f"rows spark={len(got)} sql={len(want)}; only spark: {sorted(gs - ws, key=str)[:limit]}; "
            f"only sql: {sorted(ws - gs, key=str)[:limit]}")
