"""Declared schemas and readers for the input tables.

Every input is read with a declared schema (no inference), so a drifted
file fails loudly instead of silently changing types, and Parquet scans
only read the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 18 fields of an order-line file, in header order.
ORDER_LINE_FIELDS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
]

# Landing metadata that fixes the source order of raw lines.
SOURCE_ORDER = ["ingested_at", "src_file", "src_line"]

ORDER_LINES_RAW_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in ORDER_LINE_FIELDS]
    + [
        T.StructField("quantity", T.StringType()),
        T.StructField("discount", T.StringType()),
        T.StructField("profit", T.StringType()),
    ]
)

CSV_DROPS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

STORE_TXNS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(14, 2)),
        T.StructField("unit_cost", T.DecimalType(14, 2)),
    ]
)

STORE_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(14, 2)),
        T.StructField("unit_cost", T.DecimalType(14, 2)),
    ]
)

STORE_BRANCHES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

SCHEMAS = {
    "order_lines_raw": ORDER_LINES_RAW_SCHEMA,
    "csv_drops": CSV_DROPS_SCHEMA,
    "store_txns": STORE_TXNS_SCHEMA,
    "store_products": STORE_PRODUCTS_SCHEMA,
    "store_branches": STORE_BRANCHES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema.

    A missing table raises (Spark's ``PATH_NOT_FOUND``) before any work runs.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_order_lines_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines_raw")


def read_csv_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_drops")


def read_store_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(store_txns, store_products, store_branches)."""
    return (
        read_table(spark, tables_dir, "store_txns"),
        read_table(spark, tables_dir, "store_products"),
        read_table(spark, tables_dir, "store_branches"),
    )
