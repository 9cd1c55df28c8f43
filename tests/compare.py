"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "watchlist", "companies", "sentiment_lexicon", "sentiment_modifiers", "fetch_runs",
    "news_pages", "news_corpus", "news_store",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """'' when equal; otherwise a short description of the difference."""
    cols, expected = sql_rows(con, sql)
    if cols != spark_df.columns:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    a, b = bag(spark_rows(spark_df)), bag(expected)
    if a == b:
        return ""
    extra = list((a - b).items())[:limit]
    missing = list((b - a).items())[:limit]
    return f"spark {sum(a.values())} rows, sql {sum(b.values())}; only spark: {extra}; only sql: {missing}"
