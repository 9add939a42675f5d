"""Comparison helpers for tests: Spark results against DuckDB SQL or hand-built rows."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb

TABLES = ["p2p_log", "trans_log", "p2p_batch", "scored_transfers"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str, _dt.date)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def assert_same_rows(spark_df, expected_cols, expected_rows, rel=1e-9, abs_tol=1e-9):
    """Same multiset of rows (column by column, doubles within a relative tolerance)."""
    got = spark_df.select(*expected_cols).collect()
    got_rows = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    exp_rows = sorted([tuple(_norm(v) for v in r) for r in expected_rows], key=_key)
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows, expected {len(exp_rows)}"
    for g, e in zip(got_rows, exp_rows):
        for c, gv, ev in zip(expected_cols, g, e):
            if isinstance(gv, float) or isinstance(ev, float):
                assert gv is not None and ev is not None, (c, g, e)
                assert math.isclose(float(gv), float(ev), rel_tol=rel, abs_tol=abs_tol), (c, gv, ev, g, e)
            else:
                assert gv == ev, (c, gv, ev, g, e)
