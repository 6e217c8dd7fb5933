"""Dashboard measures evaluated under slicers.

Slicers are kept as data keyed by dimension: each given slicer filters its
(dimension) table and the fact keeps the rows whose key is in it
(``left_semi`` join), so a measure that must ignore some slicers -- the
customer count sees only the segment slicer, the previous month ignores the
date range -- simply leaves those joins out.

Multi-level datasets use ``GROUPING SETS`` so the fact is scanned and joined
once per dataset, with ``grouping_id`` telling an "all" row from a NULL group.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.functions.calendar import date_key
from salestar.operators.modeling import STAR_SQL, Star
from salestar.operators.reports import ratio


@dataclass(frozen=True)
class Slicers:
    """Dashboard slicers; ``None`` means "do not filter"."""

    start_date: date | None = None
    end_date: date | None = None
    categories: tuple[str, ...] | None = None
    regions: tuple[str, ...] | None = None
    segments: tuple[str, ...] | None = None


def slice_star(star: Star, slicers: Slicers | None = None, use_dates: bool = True) -> DataFrame:
    """Fact rows passing all given slicers; a NULL attribute never matches a given set."""
    s = slicers or Slicers()
    fact = star.fact_sales
    if use_dates and s.start_date is not None:
        fact = fact.where(F.col("order_date_key") >= date_key(F.lit(s.start_date)))
    if use_dates and s.end_date is not None:
        fact = fact.where(F.col("order_date_key") <= date_key(F.lit(s.end_date)))
    if s.categories is not None:
        keep = star.dim_product.where(F.col("category").isin(list(s.categories))).select("product_key")
        fact = fact.join(keep, "product_key", "left_semi")
    if s.regions is not None:
        keep = star.dim_location.where(F.col("region").isin(list(s.regions))).select("location_key")
        fact = fact.join(keep, "location_key", "left_semi")
    if s.segments is not None:
        keep = star.dim_customer.where(F.col("segment").isin(list(s.segments))).select("customer_key")
        fact = fact.join(keep, "customer_key", "left_semi")
    return fact.select(*star.fact_sales.columns)


def kpi_cards(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Sales, orders, dimension customers (segment slicer only), active customers, average order value."""
    s = slicers or Slicers()
    fact = slice_star(star, s)
    facts = fact.agg(
        F.sum("sales").cast("decimal(24,2)").alias("total_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("active_customers"),
    )
    customers = star.dim_customer
    if s.segments is not None:
        customers = customers.where(F.col("segment").isin(list(s.segments)))
    dim_count = customers.agg(F.count_distinct("customer_id").alias("customers"))
    return facts.crossJoin(dim_count).select(
        "total_sales",
        "orders",
        "customers",
        "active_customers",
        ratio(F.col("total_sales"), F.col("orders")).alias("average_order_value"),
    )


def previous_month_sales(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Monthly sales against the whole previous calendar month, growth as a fraction."""
    fact = slice_star(star, slicers, use_dates=False)
    monthly = fact.groupBy((F.col("order_date_key") / 100).cast("int").alias("ym")).agg(
        F.sum("sales").cast("decimal(24,2)").alias("total_sales")
    )
    idx = (F.col("ym") / 100).cast("int") * 12 + F.col("ym") % 100 - 1
    cur = monthly.select("ym", idx.alias("idx"), "total_sales")
    prev = monthly.select((idx + 1).alias("idx"), F.col("total_sales").alias("previous_month_sales"))
    return (
        cur.join(prev, "idx", "left")
        .select(
            (F.col("ym") / 100).cast("int").alias("year"),
            (F.col("ym") % 100).cast("int").alias("month"),
            "total_sales",
            "previous_month_sales",
            F.try_divide(
                (F.col("total_sales") - F.col("previous_month_sales")).cast("double"),
                F.col("previous_month_sales").cast("double"),
            ).alias("mom_sales_growth"),
        )
        .orderBy("year", "month")
    )


def product_sales_share(star: Star) -> DataFrame:
    """Each product's share of its region's sales (product filters removed from the denominator)."""
    per_loc_product = star.fact_sales.groupBy("location_key", "product_key").agg(F.sum("sales").alias("s"))
    by_region = per_loc_product.join(star.dim_location.select("location_key", "region"), "location_key")
    per_region_product = by_region.groupBy("region", "product_key").agg(
        F.sum("s").cast("decimal(24,2)").alias("total_sales")
    )
    region_totals = per_region_product.groupBy("region").agg(
        F.sum("total_sales").cast("decimal(24,2)").alias("region_sales")
    )
    return (
        per_region_product.join(region_totals, "region")
        .join(star.dim_product.select("product_key", "product_id"), "product_key")
        .select(
            "region",
            "product_id",
            "total_sales",
            "region_sales",
            ratio(F.col("total_sales"), F.col("region_sales")).alias("sales_contribution"),
        )
    )


def _label(gid: Column, names: list[str]) -> Column:
    """Map grouping_id() of single-column grouping sets to the column's name."""
    expr = F.lit(None).cast("string")
    n = len(names)
    for i, name in enumerate(names):
        # grouping_id has bit (n-1-i) cleared when column i is grouped.
        gid_value = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        expr = F.when(gid == gid_value, F.lit(name)).otherwise(expr)
    return expr


def executive_overview(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Headline measures overall and by order month, region and segment; an empty slice has the overall row only.

    Lines are first summed to one row for each order, customer, day and place,
    which is what the distinct counts then work on.
    """
    sliced = slice_star(star, slicers).groupBy("order_id", "customer_key", "order_date_key", "location_key")
    orders = sliced.agg(F.sum("sales").alias("sales"))
    month = F.format_string("%04d-%02d", (F.col("order_date_key") / 10000).cast("int"), (F.col("order_date_key") / 100).cast("int") % 100)
    joined = (
        orders.join(star.dim_location.select("location_key", "region"), "location_key")
        .join(star.dim_customer.select("customer_key", "segment"), "customer_key")
        .withColumn("month", month)
    )
    headline = [
        F.sum("sales").cast("decimal(24,2)").alias("total_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("active_customers"),
    ]
    groups = [F.col("month"), F.col("region"), F.col("segment")]
    by_group = joined.groupingSets([[g] for g in groups], *groups).agg(F.grouping_id().alias("gid"), *headline)
    label = _label(F.col("gid"), ["month", "region", "segment"])
    value = F.when(F.col("gid") == 3, F.col("month")).when(F.col("gid") == 5, F.col("region")).otherwise(F.col("segment"))
    measures = ["total_sales", "orders", "active_customers"]
    overall = orders.agg(*headline).select(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("group_value"), *measures)
    pages = overall.union(by_group.select(label.alias("grouping"), value.alias("group_value"), *measures))
    return pages.withColumn("average_order_value", ratio(F.col("total_sales"), F.col("orders")))


def product_overview(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Sales by category and by (category, sub-category), with shares of all sliced sales."""
    fact = slice_star(star, slicers)
    per_product = fact.groupBy("product_key").agg(F.sum("sales").alias("s"))
    joined = per_product.join(star.dim_product.select("product_key", "category", "sub_category"), "product_key")
    levels = joined.rollup("category", "sub_category").agg(
        F.sum("s").cast("decimal(24,2)").alias("total_sales"),
        F.grouping_id().alias("gid"),
    )
    grand = fact.agg(F.sum("sales").alias("grand"))
    return (
        levels.where(F.col("gid") != 3)
        .crossJoin(F.broadcast(grand))
        .select(
            F.when(F.col("gid") == 1, F.lit("category")).otherwise(F.lit("sub_category")).alias("level"),
            "category",
            "sub_category",
            "total_sales",
            ratio(F.col("total_sales"), F.col("grand")).alias("share"),
        )
    )


def customer_region_overview(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Sales and orders by segment, by region and by (region, state)."""
    fact = slice_star(star, slicers)
    joined = fact.join(star.dim_customer.select("customer_key", "segment"), "customer_key").join(
        star.dim_location.select("location_key", "region", "state"), "location_key"
    )
    out = fact.sparkSession.sql(
        """
        SELECT grouping_id(segment, region, state) AS gid, segment, region, state,
               CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales,
               count(DISTINCT order_id) AS orders
        FROM {joined}
        GROUP BY GROUPING SETS ((segment), (region), (region, state))
        """,
        joined=joined,
    )
    gid = F.col("gid")
    return out.select(
        F.when(gid == 3, F.lit("segment")).when(gid == 5, F.lit("region")).otherwise(F.lit("region_state")).alias("level"),
        "segment",
        "region",
        "state",
        "total_sales",
        "orders",
    )


def executive_summary(star: Star) -> DataFrame:
    """One row, also for an empty fact: headline measures plus the best region and best category by sales."""
    fact = star.fact_sales
    head = fact.agg(
        F.sum("sales").cast("decimal(24,2)").alias("total_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    )
    best_region = (
        fact.groupBy("location_key")
        .agg(F.sum("sales").alias("s"))
        .join(star.dim_location.select("location_key", "region"), "location_key")
        .groupBy("region")
        .agg(F.sum("s").alias("s"))
        .orderBy(F.desc("s"), F.asc("region"))
        .limit(1)
        .select(F.col("region").alias("best_region"))
    )
    best_category = (
        fact.groupBy("product_key")
        .agg(F.sum("sales").alias("s"))
        .join(star.dim_product.select("product_key", "category"), "product_key")
        .groupBy("category")
        .agg(F.sum("s").alias("s"))
        .orderBy(F.desc("s"), F.asc("category"))
        .limit(1)
        .select(F.col("category").alias("best_category"))
    )
    return (
        head.join(best_region, F.lit(True), "left")
        .join(best_category, F.lit(True), "left")
        .select(
            "total_sales",
            "orders",
            "customers",
            ratio(F.col("total_sales"), F.col("orders")).alias("average_order_value"),
            "best_region",
            "best_category",
        )
    )


# ---------------------------------------------------------------------------
# Approximate measures for very large facts.
# ---------------------------------------------------------------------------


def approx_monthly_customers(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct buyers and orders per order month."""
    return star.fact_sales.groupBy(
        F.format_string(
            "%04d-%02d",
            (F.col("order_date_key") / 10000).cast("int"),
            (F.col("order_date_key") / 100).cast("int") % 100,
        ).alias("month")
    ).agg(
        F.approx_count_distinct("customer_key", rsd).alias("customers_estimate"),
        F.approx_count_distinct("order_id", rsd).alias("orders_estimate"),
    )


def approx_sales_percentiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category (exact line count)."""
    joined = star.fact_sales.join(star.dim_product.select("product_key", "category"), "product_key")
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "category",
        "lines",
        F.col("q")[0].cast("decimal(14,2)").alias("p50"),
        F.col("q")[1].cast("decimal(14,2)").alias("p90"),
        F.col("q")[2].cast("decimal(14,2)").alias("p99"),
    )


def heavy_customers(star: Star, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all fact lines, with their line counts.

    Counting lines per customer is a partial aggregation (map-side combine),
    so the exact counts cost one shuffle of one row per customer per task;
    the threshold comes from a one-row total joined by broadcast.
    """
    per_customer = star.fact_sales.groupBy("customer_key").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = star.fact_sales.agg(F.count(F.lit(1)).alias("n"))
    return (
        per_customer.crossJoin(F.broadcast(total))
        .where(F.col("lines_estimate") >= F.col("n") * F.lit(share))
        .join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
        .select("customer_id", "lines_estimate")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests as an oracle (no slicers).
# ---------------------------------------------------------------------------

_W = "WITH " + STAR_SQL + " "

SLICED_FACT_SQL = _W + "SELECT * FROM fact"

KPI_CARDS_SQL = (
    _W
    + "SELECT CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales, count(DISTINCT order_id) AS orders, "
    "(SELECT count(DISTINCT customer_id) FROM cust) AS customers, count(DISTINCT customer_key) AS active_customers, "
    "CASE WHEN count(DISTINCT order_id) > 0 THEN CAST(CAST(sum(sales) AS DECIMAL(24,2)) AS DOUBLE) / count(DISTINCT order_id) END "
    "AS average_order_value FROM fact"
)

PREVIOUS_MONTH_SALES_SQL = (
    _W
    + ", m AS (SELECT order_date_key // 100 AS ym, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales FROM fact GROUP BY 1), "
    "mi AS (SELECT ym, (ym // 100) * 12 + ym % 100 - 1 AS idx, total_sales FROM m) "
    "SELECT CAST(a.ym // 100 AS INTEGER) AS year, CAST(a.ym % 100 AS INTEGER) AS month, a.total_sales, "
    "b.total_sales AS previous_month_sales, CASE WHEN b.total_sales <> 0 THEN "
    "CAST(a.total_sales - b.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) END AS mom_sales_growth "
    "FROM mi a LEFT JOIN mi b ON b.idx = a.idx - 1"
)

PRODUCT_SALES_SHARE_SQL = (
    _W
    + ", rp AS (SELECT l.region, p.product_id, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales FROM fact f "
    "JOIN loc l USING (location_key) JOIN prod p USING (product_key) GROUP BY 1, 2), "
    "rt AS (SELECT region, CAST(sum(total_sales) AS DECIMAL(24,2)) AS region_sales FROM rp GROUP BY 1) "
    "SELECT rp.region, rp.product_id, rp.total_sales, rt.region_sales, CASE WHEN rt.region_sales <> 0 THEN "
    "CAST(rp.total_sales AS DOUBLE) / CAST(rt.region_sales AS DOUBLE) END AS sales_contribution "
    "FROM rp JOIN rt ON rp.region IS NOT DISTINCT FROM rt.region"
)

_EXEC_J = (
    "j AS (SELECT f.*, strftime(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS month, "
    "l.region, c.segment FROM fact f JOIN loc l USING (location_key) JOIN cust c USING (customer_key))"
)

EXECUTIVE_OVERVIEW_SQL = (
    _W
    + ", "
    + _EXEC_J
    + ", a AS (SELECT 'all' AS grouping, CAST(NULL AS VARCHAR) AS group_value, sales, order_id, customer_key FROM j "
    "UNION ALL SELECT 'month', month, sales, order_id, customer_key FROM j "
    "UNION ALL SELECT 'region', region, sales, order_id, customer_key FROM j "
    "UNION ALL SELECT 'segment', segment, sales, order_id, customer_key FROM j) "
    "SELECT grouping, group_value, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales, count(DISTINCT order_id) AS orders, "
    "count(DISTINCT customer_key) AS active_customers, CAST(CAST(sum(sales) AS DECIMAL(24,2)) AS DOUBLE) / "
    "count(DISTINCT order_id) AS average_order_value FROM a GROUP BY 1, 2"
)

PRODUCT_OVERVIEW_SQL = (
    _W
    + ", j AS (SELECT f.sales, p.category, p.sub_category FROM fact f JOIN prod p USING (product_key)), "
    "tot AS (SELECT sum(sales) AS grand FROM fact), "
    "a AS (SELECT 'category' AS level, category, CAST(NULL AS VARCHAR) AS sub_category, sales FROM j "
    "UNION ALL SELECT 'sub_category', category, sub_category, sales FROM j) "
    "SELECT level, category, sub_category, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales, "
    "CAST(CAST(sum(sales) AS DECIMAL(24,2)) AS DOUBLE) / CAST(max(tot.grand) AS DOUBLE) AS share "
    "FROM a CROSS JOIN tot GROUP BY 1, 2, 3"
)

CUSTOMER_REGION_OVERVIEW_SQL = (
    _W
    + ", j AS (SELECT f.sales, f.order_id, c.segment, l.region, l.state FROM fact f JOIN cust c USING (customer_key) "
    "JOIN loc l USING (location_key)), "
    "a AS (SELECT 'segment' AS level, segment, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS state, sales, order_id FROM j "
    "UNION ALL SELECT 'region', NULL, region, NULL, sales, order_id FROM j "
    "UNION ALL SELECT 'region_state', NULL, region, state, sales, order_id FROM j) "
    "SELECT level, segment, region, state, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales, "
    "count(DISTINCT order_id) AS orders FROM a GROUP BY 1, 2, 3, 4"
)

EXECUTIVE_SUMMARY_SQL = (
    _W
    + ", br AS (SELECT l.region FROM fact f JOIN loc l USING (location_key) GROUP BY 1 "
    "ORDER BY sum(sales) DESC, l.region LIMIT 1), "
    "bc AS (SELECT p.category FROM fact f JOIN prod p USING (product_key) GROUP BY 1 "
    "ORDER BY sum(sales) DESC, p.category LIMIT 1) "
    "SELECT CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales, count(DISTINCT order_id) AS orders, "
    "count(DISTINCT customer_key) AS customers, CAST(CAST(sum(sales) AS DECIMAL(24,2)) AS DOUBLE) / "
    "count(DISTINCT order_id) AS average_order_value, (SELECT region FROM br) AS best_region, "
    "(SELECT category FROM bc) AS best_category FROM fact"
)


# ---------------------------------------------------------------------------
# Named measures by any dimension attributes.
# ---------------------------------------------------------------------------

_ATTRIBUTES = {
    "dim_customer": ("customer_key", ["customer_id", "customer_name", "segment"]),
    "dim_product": ("product_key", ["product_id", "product_name", "category", "sub_category"]),
    "dim_location": ("location_key", ["country", "city", "state", "postal_code", "region"]),
}
_PRODUCT_ATTRIBUTES = set(_ATTRIBUTES["dim_product"][1])
MEASURES = ("total_sales", "orders", "active_customers", "average_order_value", "sales_contribution")


def _with_attributes(star: Star, fact: DataFrame, by: list[str]) -> DataFrame:
    out = fact
    for table, (key, attrs) in _ATTRIBUTES.items():
        wanted = [a for a in by if a in attrs]
        if wanted:
            out = out.join(getattr(star, table).select(key, *wanted), key)
    if "month" in by:
        out = out.withColumn(
            "month",
            F.format_string(
                "%04d-%02d",
                (F.col("order_date_key") / 10000).cast("int"),
                (F.col("order_date_key") / 100).cast("int") % 100,
            ),
        )
    return out


def measures(
    star: Star, names: tuple[str, ...] = MEASURES, by: tuple[str, ...] = (), slicers: Slicers | None = None
) -> DataFrame:
    """Named measures of the sliced fact, grouped by dimension attributes (and ``month``).

    total_sales, orders (distinct order_id), active_customers (distinct
    customer_key), average_order_value (sales / orders, NULL without orders)
    and sales_contribution (sales / sales of the same group with the product
    attributes removed, as a fraction).
    """
    unknown = set(names) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")
    keys = list(by)
    fact = _with_attributes(star, slice_star(star, slicers), keys)
    grouped = fact.groupBy(*keys).agg(
        F.sum("sales").cast("decimal(24,2)").alias("total_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("active_customers"),
    )
    out = grouped.withColumn("average_order_value", ratio(F.col("total_sales"), F.col("orders")))
    if "sales_contribution" in names:
        outer = [k for k in keys if k not in _PRODUCT_ATTRIBUTES]
        totals = grouped.groupBy(*outer).agg(F.sum("total_sales").alias("_outer_sales"))
        if outer:
            renamed = totals.withColumnsRenamed({k: f"_o_{k}" for k in outer})
            cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in outer])
            out = out.join(renamed, cond, "left").drop(*[f"_o_{k}" for k in outer])
        else:
            out = out.crossJoin(F.broadcast(totals))
        out = out.withColumn("sales_contribution", ratio(F.col("total_sales"), F.col("_outer_sales")))
    return out.select(*keys, *names)



GROUPING = ("year", "month", "region", "segment", "category")


def _match(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` with the other columns of ``right``, whose ``keys`` are unique; NULL matches NULL."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.lit(True))
    return left.join(renamed, same, "left").drop(*[f"_{k}" for k in keys])


def measures_by_grouping(
    star: Star,
    by: tuple[str, ...] = GROUPING,
    first_month: int | None = None,
    last_month: int | None = None,
    slicers: Slicers | None = None,
) -> DataFrame:
    """All seven sales measures for each combination of ``by`` with facts in the period.

    ``by`` may name order ``year``, ``quarter`` and ``month`` and any customer,
    product or location attributes. The months, such as 202103, are inclusive
    and default to all with facts; the date slicers are not used.

    ``customers`` counts the customer dimension under the segments slicer alone,
    ``previous_month_sales`` is what the row would hold if every fact were dated
    one month later, and ``sales_contribution`` divides by the sales of all
    products. Division by zero gives NULL.
    """
    slicers, keys = slicers or Slicers(), list(by)
    key = F.col("order_date_key")
    index = (F.floor(key / 10000) * 12 + F.floor(key / 100) % 100 - 1).cast("int")
    first, last = star.fact_sales.agg(F.min(index), F.max(index)).first()
    first = first if first_month is None else first_month // 100 * 12 + first_month % 100 - 1
    last = last if last_month is None else last_month // 100 * 12 + last_month % 100 - 1
    dates = {
        "year": F.floor(F.col("_index") / 12).cast("int"),
        "quarter": (F.floor(F.col("_index") % 12 / 3) + 1).cast("int"),
        "month": (F.col("_index") % 12 + 1).cast("int"),
    }

    def sales(group: list[str], chosen: Slicers, months_later: int = 0) -> DataFrame:
        fact = slice_star(star, chosen, use_dates=False).withColumn("_index", index + months_later)
        fact = fact.filter(F.col("_index").between(F.lit(first), F.lit(last)))
        fact = _with_attributes(star, fact, [k for k in group if k not in dates])
        total = F.sum("sales").cast("decimal(24,2)").alias("total_sales")
        return fact.withColumns({k: dates[k] for k in group if k in dates}).groupBy(*group).agg(total, F.count_distinct("order_id").alias("orders"))

    personal = [k for k in keys if k in _ATTRIBUTES["dim_customer"][1]]
    people = star.dim_customer
    if slicers.segments is not None:
        people = people.filter(F.col("segment").isin(list(slicers.segments)))
    outer = [k for k in keys if k not in _PRODUCT_ATTRIBUTES]
    rows = sales(keys, slicers)
    rows = _match(rows, people.groupBy(*personal).agg(F.count("*").alias("customers")), personal)
    rows = _match(rows, sales(keys, slicers, 1).select(*keys, F.col("total_sales").alias("previous_month_sales")), keys)
    rows = _match(rows, sales(outer, replace(slicers, categories=None)).select(*outer, F.col("total_sales").alias("all_products")), outer)
    growth = ratio(F.col("total_sales") - F.col("previous_month_sales"), F.col("previous_month_sales"))
    return rows.select(
        *keys,
        "total_sales",
        "orders",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        ratio(F.col("total_sales"), F.col("orders")).alias("average_order_value"),
        "previous_month_sales",
        growth.alias("mom_sales_growth"),
        ratio(F.col("total_sales"), F.col("all_products")).alias("sales_contribution"),
    )


MEASURES_BY_GROUPING_SQL = (
    "WITH "
    + STAR_SQL
    + ", lines AS (SELECT order_date_key // 10000 * 12 + order_date_key // 100 % 100 - 1 AS i, region, segment, category, sales, order_id "
    "FROM fact JOIN cust USING (customer_key) JOIN prod USING (product_key) JOIN loc USING (location_key)), "
    "now AS (SELECT i, region, segment, category, sum(sales) AS s, count(DISTINCT order_id) AS orders FROM lines GROUP BY ALL), "
    "whole AS (SELECT i, region, segment, sum(sales) AS s FROM lines GROUP BY ALL), "
    "people AS (SELECT segment, count(*) AS n FROM cust GROUP BY 1) "
    "SELECT CAST(a.i // 12 AS INTEGER) AS year, CAST(a.i % 12 + 1 AS INTEGER) AS month, a.region, a.segment, a.category, "
    "CAST(a.s AS DECIMAL(24,2)) AS total_sales, a.orders, people.n AS customers, CAST(a.s AS DOUBLE) / a.orders AS average_order_value, "
    "CAST(b.s AS DECIMAL(24,2)) AS previous_month_sales, CASE WHEN b.s <> 0 THEN CAST(a.s - b.s AS DOUBLE) / CAST(b.s AS DOUBLE) END AS mom_sales_growth, "
    "CASE WHEN w.s <> 0 THEN CAST(a.s AS DOUBLE) / CAST(w.s AS DOUBLE) END AS sales_contribution FROM now a "
    "LEFT JOIN now b ON b.i = a.i - 1 AND b.region IS NOT DISTINCT FROM a.region AND b.segment IS NOT DISTINCT FROM a.segment "
    "AND b.category IS NOT DISTINCT FROM a.category "
    "LEFT JOIN whole w ON w.i = a.i AND w.region IS NOT DISTINCT FROM a.region AND w.segment IS NOT DISTINCT FROM a.segment "
    "LEFT JOIN people ON people.segment IS NOT DISTINCT FROM a.segment"
)
