"""Jobs over landed CSV files (the csv_drops table): header report, ingest, and CSV-to-star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salestar.plans.star import build_star_from_raw
from salestar.session import output_path, store
from salestar.sources.csv_drops import as_raw_order_lines, header_report, ingest_drops
from salestar.sources.star_io import write_star
from salestar.sources.tables import ORDER_LINE_FIELDS, read_csv_drops


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and header position: the header, its normalised name and the file's status."""
    return header_report(read_csv_drops(spark, tables_dir))


def csv_drop_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of accepted files as the 18 raw order-line fields.

    Rejected files are written with their missing names to the output
    ``rejected-files`` of the input folder.
    """
    lines, rejected = ingest_drops(read_csv_drops(spark, tables_dir))
    store(rejected, output_path(spark, "rejected-files", tables_dir))
    return lines.select("file_name", "record_no", *ORDER_LINE_FIELDS)


def run_csv_drop_star(drops: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Landed files to a written star (dimensions and fact) under ``out_dir``.

    Returns (fact_sales as written, rejected files with their missing names).
    Source order is (landed_at, file_name, record_no).
    """
    lines, rejected = ingest_drops(drops)
    build = build_star_from_raw(as_raw_order_lines(lines))
    write_star(build.star.tables(), out_dir)
    spark = drops.sparkSession
    fact = spark.read.schema(build.star.fact_sales.schema).parquet(f"{out_dir.rstrip('/')}/fact_sales")
    return fact, rejected


def csv_drop_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end run from landed CSV files to the written sales fact."""
    fact, rejected = run_csv_drop_star(read_csv_drops(spark, tables_dir), output_path(spark, "csv-star", tables_dir))
    store(rejected, output_path(spark, "rejected-files", tables_dir))
    return fact
