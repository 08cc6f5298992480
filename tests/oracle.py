"""Comparing Spark results with reference SQL run in DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "setlist" / "plans" / "sql"
TABLES = ("playlist_summary", "landed_lines", "quality_rules", "contract_columns")


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(normalize(v) for v in r) for r in cur.fetchall()]


def normalize(v):
    """Engine-neutral form: structs as sorted (name, value) tuples, lists as tuples,
    instants as naive UTC, floats rounded."""
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = Counter(s_rows), Counter(d_rows)
    only_spark = list((s - d).elements())[:5]
    only_duck = list((d - s).elements())[:5]
    assert not only_spark and not only_duck, f"spark only: {only_spark}\nduckdb only: {only_duck}"
    return len(s_rows)
