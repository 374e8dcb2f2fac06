"""Compare a DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

import datetime
import math

import duckdb

TABLES = ("corpus_lines", "people_lines", "registry_rows", "feed_messages")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_same(df, con, sql):
    rel = con.sql(sql)
    assert df.columns == rel.columns
    got, expected = rows(df.collect()), rows(rel.fetchall())
    assert len(got) == len(expected)
    assert got == expected
