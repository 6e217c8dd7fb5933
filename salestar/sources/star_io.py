"""Readers and writers of the curated star, the quality report and report extracts.

Tables are written with declared types (cast on write) and read back with the
same declared schemas, so a round trip never re-infers a type -- postal codes
stay text with their leading zeros, money stays decimal(14,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": T.StructType(
        [
            T.StructField("date_key", T.IntegerType()),
            T.StructField("full_date", T.DateType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("quarter", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("month_name", T.StringType()),
            T.StructField("week_of_year", T.IntegerType()),
            T.StructField("day_of_week", T.IntegerType()),
            T.StructField("day_name", T.StringType()),
        ]
    ),
    "dim_customer": T.StructType(
        [
            T.StructField("customer_key", T.LongType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("segment", T.StringType()),
        ]
    ),
    "dim_product": T.StructType(
        [
            T.StructField("product_key", T.LongType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("sub_category", T.StringType()),
        ]
    ),
    "dim_location": T.StructType(
        [
            T.StructField("location_key", T.LongType()),
            T.StructField("country", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("postal_code", T.StringType()),
            T.StructField("region", T.StringType()),
        ]
    ),
    "fact_sales": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("order_date_key", T.IntegerType()),
            T.StructField("ship_date_key", T.IntegerType()),
            T.StructField("customer_key", T.LongType()),
            T.StructField("product_key", T.LongType()),
            T.StructField("location_key", T.LongType()),
            T.StructField("ship_mode", T.StringType()),
            T.StructField("sales", T.DecimalType(14, 2)),
        ]
    ),
    "data_quality_report": T.StructType(
        [
            T.StructField(name, T.LongType())
            for name in [
                "source_rows",
                "duplicate_rows_removed",
                "rows_with_required_fields_missing",
                "invalid_sales_rows",
                "invalid_order_dates",
                "final_fact_rows",
                "unique_customers",
                "unique_products",
                "unique_locations",
                "date_dimension_rows",
            ]
        ]
    ),
    "etl_audit": T.StructType(
        [
            T.StructField("audit_id", T.LongType()),
            T.StructField("row_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("details", T.StringType()),
        ]
    ),
}

STAR_TABLES = ["dim_date", "dim_customer", "dim_product", "dim_location", "fact_sales"]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to the declared column names, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, name: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write one curated table with its declared types (CSV gets a header and doubled-quote escaping)."""
    out = conform(df, STAR_SCHEMAS[name]).write.mode(mode)
    if fmt == "csv":
        out.option("header", True).option("escape", '"').csv(path)
    else:
        out.format(fmt).save(path)


def read_curated(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one curated table with its declared schema; a missing table fails."""
    reader = spark.read.schema(STAR_SCHEMAS[name])
    if fmt == "csv":
        return reader.options(header=True, escape='"', multiLine=True).csv(path)
    return reader.format(fmt).load(path)


def write_star(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> None:
    """Overwrite each given table under ``out_dir/<name>``; dimensions before the fact."""
    order = [n for n in STAR_TABLES + ["data_quality_report"] if n in tables]
    for name in order:
        write_table(tables[name], f"{out_dir.rstrip('/')}/{name}", name, fmt)


def read_star_tables(spark: SparkSession, star_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five star tables of ``star_dir`` with declared types."""
    return {name: read_curated(spark, f"{star_dir.rstrip('/')}/{name}", name, fmt) for name in STAR_TABLES}
