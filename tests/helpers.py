"""Shared helpers: DuckDB views over a table folder and order-free comparison."""

from __future__ import annotations

import decimal

import duckdb

TABLES = ["members", "forum_posts", "awards", "award_catalog", "dump_lines", "members_later", "awards_later"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return int(value)
    return value


def _nulls_first(row):
    return [(v is not None, v) for v in row]


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_nulls_first)


def sql_rows(con, sql: str):
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_nulls_first)


def assert_matches_sql(df, con, sql: str):
    columns, expected = sql_rows(con, sql)
    assert df.columns == columns
    got = rows_of(df)
    assert got == expected, (
        f"only in Spark: {list(set(got) - set(expected))[:5]}, "
        f"only in SQL: {list(set(expected) - set(got))[:5]}"
    )
