"""Shared test helpers: order-free row comparison and DuckDB over landing tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ["traffic_counts", "road_stats", "landing_lines", "education_stats", "education_changes"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duck_rows(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def write_file(path, text, mtime_ns=None):
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)
    if mtime_ns is not None:
        os.utime(path, ns=(mtime_ns, mtime_ns))


def assert_same_as_sql(df, base, sql, label=""):
    """The rows of ``df`` equal those of ``sql`` as multisets, compared inside DuckDB."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    got = df.toPandas()
    con.register("got", got)
    con.execute(f"CREATE TABLE want AS {sql}")
    assert list(got.columns) == [c[0] for c in con.execute("DESCRIBE want").fetchall()], label
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    assert (extra, missing) == (0, 0), f"{label}: {extra} unexpected rows, {missing} missing rows"
