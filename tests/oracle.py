"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import duckdb

FEED_TABLES = ("call_lines", "basket_lines", "pixel_lines", "food_lines", "level_lines", "candidate_lines")


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    return value


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='duckdb-spill-')}'")
    con.execute("SET max_temp_directory_size = '4GB'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return columns, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def assert_same_rows(df, sql: str, tables_dir: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_spark = list((s_count - d_count).items())[:5]
        only_duck = list((d_count - s_count).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} rows from Spark, {len(d_rows)} from DuckDB; "
            f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
    return len(s_rows)
