"""Build the star from the raw order-line table of a tables folder.

The first line of each row_id group feeds the quality counters, the four
dimensions and the fact, so it is written once as a Parquet table in the
shared checkpoint folder; so are the finished dimensions and fact. Reports
then read typed Parquet tables (with pruning and pushdown) instead of
re-running parsing and deduplication, and a lost executor re-reads a table
instead of recomputing the raw scan.

Each of these tables is made when a job first needs it, so jobs over the clean
lines alone build no star. Within one Spark application the star of an unchanged input is built once
and shared by every report that asks for it, as a warehouse run would share
its curated tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salestar.operators.cleaning import clean_lines_with_order, first_parsed_lines, parse_order_lines
from salestar.operators import modeling
from salestar.operators.modeling import FACT_COLS, Star
from salestar.session import checkpoint_dir, input_fingerprint, materialize
from salestar.sources.tables import read_order_lines_raw, table_path


class StarBuild:
    """The star of raw order lines and the frames it is built from, each made and stored when first asked for."""

    def __init__(self, raw: DataFrame):
        self.raw = raw
        self.backtest: dict[str, DataFrame] | None = None

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_order_lines(self.raw)

    @cached_property
    def firsts(self) -> DataFrame:
        return materialize(first_parsed_lines(self.raw), "first-lines")

    @cached_property
    def clean(self) -> DataFrame:
        return clean_lines_with_order(self.firsts)

    @cached_property
    def star(self) -> Star:
        clean = self.clean
        customers = materialize(modeling.dim_customer(clean), "dim-customer")
        products = materialize(modeling.dim_product(clean), "dim-product")
        locations = materialize(modeling.dim_location(clean), "dim-location")
        fact_with_order = materialize(
            modeling.fact_sales(clean, customers, products, locations, keep_order=True), "fact-sales"
        )
        return Star(
            dim_date=materialize(modeling.dim_date(clean), "dim-date"),
            dim_customer=customers,
            dim_product=products,
            dim_location=locations,
            fact_sales=fact_with_order.select(*FACT_COLS),
            fact_with_order=fact_with_order,
        )


def build_star_from_raw(raw: DataFrame) -> StarBuild:
    """Parse, deduplicate, filter and model raw order lines; intermediate tables are materialised when needed."""
    checkpoint_dir(raw.sparkSession)
    return StarBuild(raw)


_BUILDS: dict[tuple, StarBuild] = {}


def load_star(spark: SparkSession, tables_dir: str) -> StarBuild:
    """The star of the order_lines_raw table in ``tables_dir`` (built once per application and input)."""
    path = table_path(tables_dir, "order_lines_raw")
    key = (spark.sparkContext.applicationId, path, input_fingerprint(spark, path))
    if key not in _BUILDS:
        _BUILDS[key] = build_star_from_raw(read_order_lines_raw(spark, tables_dir))
    return _BUILDS[key]
