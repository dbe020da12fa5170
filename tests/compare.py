"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import Counter

import duckdb

from kinfold.sources.tables import INPUT_TABLES


_connections: dict[str, duckdb.DuckDBPyConnection] = {}


def _connection(folder: str) -> duckdb.DuckDBPyConnection:
    """One DuckDB connection per data folder, with the input tables as views."""
    con = _connections.get(folder)
    if con is None:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.create_function("nfkd", lambda v: unicodedata.normalize("NFKD", v), ["VARCHAR"], "VARCHAR")
        for t in INPUT_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _connections[folder] = con
    return con


def duck_steps(folder: str, steps):
    """Run reference steps in order, keeping each step's result as table ref_<query> for later steps."""
    con = _connection(folder)
    done = {r[0] for r in con.execute("SELECT table_name FROM information_schema.tables").fetchall()}
    *deps, (_, final) = steps
    for name, sql in deps:
        if f"ref_{name}" not in done:
            con.execute(f"CREATE TABLE ref_{name} AS {sql}")
    cur = con.execute(final)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duck(folder: str, sql: str):
    cur = _connection(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def assert_same(spark_df, folder: str, sql):
    """`sql` is one statement or a list of reference steps (see reference_steps)."""
    cols, rows = duck(folder, sql) if isinstance(sql, str) else duck_steps(folder, sql)
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    got = rows_of(spark_df, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in reference, {sum(extra.values())} only in Spark; "
        f"e.g. reference {list(missing)[:3]} spark {list(extra)[:3]}"
    )
