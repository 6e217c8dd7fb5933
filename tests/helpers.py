"""Comparison helpers for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["order_lines_raw", "csv_drops", "store_txns", "store_products", "store_branches"]


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, tables_dir: str) -> Counter:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    got, want = rows_of(df), duckdb_rows(sql, tables_dir)
    assert got == want, (
        f"only in Spark: {list((got - want).elements())[:5]}\nonly in DuckDB: {list((want - got).elements())[:5]}"
    )


def raw_lines_from_csv(spark, text: str, src_file: str = "drop_001.csv", ingested_at: str = "2017-06-01 08:00:00"):
    """A raw order-line table from a headered CSV text: line numbers from 2, one arrival time."""
    from salestar.sources.tables import ORDER_LINE_FIELDS, ORDER_LINES_RAW_SCHEMA

    records = list(csv.reader(io.StringIO(text.strip("\n"), newline="")))
    when = dt.datetime.fromisoformat(ingested_at)
    rows = []
    for number, record in enumerate(records[1:], start=2):
        rows.append((src_file, number, when, *record, None, None, None))
    assert all(len(r) == 3 + len(ORDER_LINE_FIELDS) + 3 for r in rows)
    return spark.createDataFrame(rows, ORDER_LINES_RAW_SCHEMA)
