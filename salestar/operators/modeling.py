"""Star schema: date, customer, product and location dimensions and the sales fact.

Dimensions take their attributes from the first clean line in source order
(``min(struct(source order, attributes))`` per natural id -- a partial
aggregation, so a customer with a large share of all lines costs no more than
any other) and number their rows densely in that order.

Fact key lookups are plain left equi-joins. The date key is computed from the
date itself (``yyyyMMdd``) rather than joined. Customer and product dimensions
grow with the data, so their joins are left to the planner: with AQE on they
become broadcast joins whenever the dimension's runtime size is under the
broadcast threshold, and sort-merge joins (with skew splitting) otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.functions.calendar import calendar_columns, date_key
from salestar.operators.cleaning import (
    PARSED_LINES_SQL,
    clean_lines_with_order,
    first_parsed_lines,
)
from salestar.operators.keys import assign_dense_keys
from salestar.sources.tables import SOURCE_ORDER

LOCATION_COLS = ["country", "city", "state", "postal_code", "region"]

FACT_COLS = [
    "row_id",
    "order_id",
    "order_date_key",
    "ship_date_key",
    "customer_key",
    "product_key",
    "location_key",
    "ship_mode",
    "sales",
]


@dataclass
class Star:
    """The curated star: four dimensions and the sales fact."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    fact_sales: DataFrame
    fact_with_order: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_location": self.dim_location,
            "fact_sales": self.fact_sales,
        }


def first_seen(clean: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """One row per ``keys`` with the source order and ``attrs`` of its first line (partial aggregation)."""
    first = F.min(F.struct(*[F.col(c) for c in SOURCE_ORDER + attrs])).alias("first")
    return clean.groupBy(*keys).agg(first).select(
        *keys, *[F.col(f"first.{c}").alias(c) for c in SOURCE_ORDER + attrs]
    )


def dim_customer(clean: DataFrame) -> DataFrame:
    """One row per customer_id, with first-seen name and segment and a dense key."""
    seen = first_seen(clean, ["customer_id"], ["customer_name", "segment"])
    keyed = assign_dense_keys(seen, SOURCE_ORDER, "customer_key")
    return keyed.select("customer_key", "customer_id", "customer_name", "segment")


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per product_id, with first-seen name, category and sub-category and a dense key."""
    seen = first_seen(clean, ["product_id"], ["product_name", "category", "sub_category"])
    keyed = assign_dense_keys(seen, SOURCE_ORDER, "product_key")
    return keyed.select("product_key", "product_id", "product_name", "category", "sub_category")


def dim_location(clean: DataFrame) -> DataFrame:
    """One row per distinct (country, city, state, postal_code, region); NULL equals NULL."""
    seen = first_seen(clean, LOCATION_COLS, [])
    keyed = assign_dense_keys(seen, SOURCE_ORDER, "location_key")
    return keyed.select("location_key", *LOCATION_COLS)


def observed_dates(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL order and ship dates, in one scan."""
    return (
        clean.select(F.explode(F.array("order_date", "ship_date")).alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """Calendar attributes of every observed date (bounded by the calendar, not the data)."""
    return observed_dates(clean).select(*calendar_columns(F.col("full_date")))


def fact_sales(
    clean: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    keep_order: bool = False,
) -> DataFrame:
    """Each clean line with its five dimension keys; a NULL location part matches its NULL-equal row.

    With ``keep_order`` the source-order columns are kept too (for numbering facts).
    """
    with_customer = clean.join(customers.select("customer_id", "customer_key"), "customer_id", "left")
    with_product = with_customer.join(products.select("product_id", "product_key"), "product_id", "left")
    loc = locations.select("location_key", *[F.col(c).alias(f"loc_{c}") for c in LOCATION_COLS])
    cond = None
    for c in LOCATION_COLS:
        part = with_product[c].eqNullSafe(loc[f"loc_{c}"])
        cond = part if cond is None else cond & part
    with_location = with_product.join(loc, cond, "left")
    return with_location.select(
        "row_id",
        "order_id",
        date_key(F.col("order_date")).alias("order_date_key"),
        date_key(F.col("ship_date")).alias("ship_date_key"),
        "customer_key",
        "product_key",
        "location_key",
        "ship_mode",
        "sales",
        *(SOURCE_ORDER if keep_order else []),
    )


def build_star(clean: DataFrame) -> Star:
    """The whole star from clean lines that carry their source-order columns."""
    customers = dim_customer(clean)
    products = dim_product(clean)
    locations = dim_location(clean)
    ordered = fact_sales(clean, customers, products, locations, keep_order=True)
    return Star(
        dim_date=dim_date(clean),
        dim_customer=customers,
        dim_product=products,
        dim_location=locations,
        fact_sales=ordered.select(*FACT_COLS),
        fact_with_order=ordered,
    )


def clean_lines_from_raw(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(first line per row_id group, clean lines with source order) from raw lines."""
    firsts = first_parsed_lines(raw)
    return firsts, clean_lines_with_order(firsts)


def enrich(star: Star) -> DataFrame:
    """Fact lines widened with order date and first-seen customer, product and location attributes."""
    f = star.fact_sales
    return (
        f.join(star.dim_customer, "customer_key", "inner")
        .join(star.dim_product, "product_key", "inner")
        .join(star.dim_location.select("location_key", "state", "region"), "location_key", "inner")
        .select(
            "row_id",
            "order_id",
            F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd").alias("order_date"),
            "ship_mode",
            "sales",
            "customer_id",
            "customer_name",
            "segment",
            "product_id",
            "product_name",
            "category",
            "sub_category",
            "state",
            "region",
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the star, used by the tests as an oracle. The CTEs
# extend those of the cleaning SQL: cust, prod, loc, dd (dimensions), fact.
# ---------------------------------------------------------------------------

_ORDER = "ingested_at, src_file, src_line"


def _first_seen_sql(name: str, partition: str, cols: str, key: str) -> str:
    return (
        f"{name} AS (SELECT row_number() OVER (ORDER BY {_ORDER}) AS {key}, {cols} FROM "
        f"(SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY {_ORDER}) AS k FROM clean) "
        "WHERE k = 1)"
    )


STAR_SQL = (
    PARSED_LINES_SQL
    + ", "
    + _first_seen_sql("cust", "customer_id", "customer_id, customer_name, segment", "customer_key")
    + ", "
    + _first_seen_sql("prod", "product_id", "product_id, product_name, category, sub_category", "product_key")
    + ", "
    + _first_seen_sql(
        "loc",
        "country, city, state, postal_code, region",
        "country, city, state, postal_code, region",
        "location_key",
    )
    + ", dd AS (SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date, "
    "CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter, "
    "CAST(month(full_date) AS INTEGER) AS month, monthname(full_date) AS month_name, "
    "CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(isodow(full_date) AS INTEGER) AS day_of_week, "
    "dayname(full_date) AS day_name FROM (SELECT order_date AS full_date FROM clean UNION "
    "SELECT ship_date FROM clean WHERE ship_date IS NOT NULL)), "
    "fact AS (SELECT c.row_id, c.order_id, CAST(strftime(c.order_date, '%Y%m%d') AS INTEGER) AS order_date_key, "
    "CAST(strftime(c.ship_date, '%Y%m%d') AS INTEGER) AS ship_date_key, cu.customer_key, pr.product_key, "
    "lo.location_key, c.ship_mode, c.sales FROM clean c "
    "LEFT JOIN cust cu ON c.customer_id = cu.customer_id "
    "LEFT JOIN prod pr ON c.product_id = pr.product_id "
    "LEFT JOIN loc lo ON c.country IS NOT DISTINCT FROM lo.country AND c.city IS NOT DISTINCT FROM lo.city "
    "AND c.state IS NOT DISTINCT FROM lo.state AND c.postal_code IS NOT DISTINCT FROM lo.postal_code "
    "AND c.region IS NOT DISTINCT FROM lo.region)"
)

DIM_DATE_SQL = "WITH " + STAR_SQL + " SELECT * FROM dd"
DIM_CUSTOMER_SQL = "WITH " + STAR_SQL + " SELECT * FROM cust"
DIM_PRODUCT_SQL = "WITH " + STAR_SQL + " SELECT * FROM prod"
DIM_LOCATION_SQL = "WITH " + STAR_SQL + " SELECT * FROM loc"
FACT_SALES_SQL = "WITH " + STAR_SQL + " SELECT * FROM fact"

ENRICHED_SALES_SQL = (
    "WITH "
    + STAR_SQL
    + " SELECT f.row_id, f.order_id, CAST(strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS order_date, "
    "f.ship_mode, f.sales, cu.customer_id, cu.customer_name, cu.segment, pr.product_id, pr.product_name, "
    "pr.category, pr.sub_category, lo.state, lo.region FROM fact f "
    "JOIN cust cu USING (customer_key) JOIN prod pr USING (product_key) JOIN loc lo USING (location_key)"
)
