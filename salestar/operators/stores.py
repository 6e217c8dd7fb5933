"""The store chain's profit model: store fact, measures, rankings and demand series.

Transactions are deduplicated by transaction_id (copies are identical, so
``dropDuplicates`` keeps an equal row whichever it picks); the product list
(400 rows) and the store list (60 rows) are fixed-size tables, joined with a
left join so unknown stores or products keep their transactions.

Revenue is quantity x unit price and profit quantity x (price - cost), with
the transaction's own price and cost; a NULL quantity gives NULL revenue and
profit, which sums skip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.operators.forecasting import calendar_features, holdout_size
from salestar.operators.reports import ratio

MONEY = "decimal(35,2)"


def store_fact(txns: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per transaction_id with store and product attributes, revenue and profit."""
    unique = txns.dropDuplicates(["transaction_id"])
    joined = unique.join(
        branches.select("store_id", "store_name", "region", "city"), "store_id", "left"
    ).join(products.select("product_id", "product_name", "category"), "product_id", "left")
    q = F.col("quantity")
    return joined.select(
        "transaction_id",
        "order_date",
        "store_id",
        "store_name",
        "region",
        "city",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "unit_cost",
        (q * F.col("unit_price")).cast("decimal(25,2)").alias("revenue"),
        (q * (F.col("unit_price") - F.col("unit_cost"))).cast("decimal(25,2)").alias("profit"),
    )


def _sums() -> list[Column]:
    return [
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("profit").cast(MONEY).alias("profit"),
        F.sum("quantity").cast("bigint").alias("units"),
    ]


def store_kpis(fact: DataFrame) -> DataFrame:
    """Revenue, profit, units, orders, average order value and profit margin."""
    return fact.agg(
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("profit").cast(MONEY).alias("total_profit"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count_distinct("transaction_id").alias("orders"),
    ).select(
        "total_revenue",
        "total_profit",
        "units_sold",
        "orders",
        ratio(F.col("total_revenue"), F.col("orders")).alias("average_order_value"),
        ratio(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin"),
    )


def store_monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly revenue, profit, units and orders."""
    return (
        fact.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(*_sums(), F.count_distinct("transaction_id").alias("orders"))
        .orderBy("month")
    )


def store_category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, profit and units per category; unknown products and NULL categories form one group."""
    return fact.groupBy("category").agg(*_sums())


def top_store_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue (NULL revenue last, ties by product_id)."""
    return (
        fact.groupBy("product_id")
        .agg(F.first("product_name", ignorenulls=True).alias("product_name"), F.sum("revenue").cast(MONEY).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc("product_id"))
        .limit(k)
    )


def _rank_by_revenue() -> Column:
    # Ranks run over one row per product or store (fixed-size lists), so an
    # unpartitioned window is bounded here.
    return F.when(
        F.col("revenue").isNotNull(),
        F.rank().over(Window.orderBy(F.desc_nulls_last("revenue"))),
    ).cast("int")


def product_profitability(fact: DataFrame) -> DataFrame:
    """Revenue, profit, units and revenue rank per product."""
    per_product = fact.groupBy("product_id").agg(
        F.first("product_name", ignorenulls=True).alias("product_name"),
        F.first("category", ignorenulls=True).alias("category"),
        *_sums(),
    )
    return per_product.select("*", _rank_by_revenue().alias("revenue_rank"))


def product_monthly_trend(fact: DataFrame) -> DataFrame:
    """Monthly revenue, profit and units per product."""
    return fact.groupBy("product_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(*_sums())


def category_contribution(fact: DataFrame) -> DataFrame:
    """Each category's share of all revenue."""
    per_category = fact.groupBy("category").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    total = fact.agg(F.sum("revenue").alias("total"))
    return per_category.crossJoin(F.broadcast(total)).select(
        "category", "revenue", ratio(F.col("revenue"), F.col("total")).alias("revenue_share")
    )


def store_performance(fact: DataFrame) -> DataFrame:
    """Revenue, profit, units and revenue rank per store."""
    per_store = fact.groupBy("store_id").agg(
        F.first("store_name", ignorenulls=True).alias("store_name"),
        F.first("region", ignorenulls=True).alias("region"),
        *_sums(),
    )
    return per_store.select("*", _rank_by_revenue().alias("revenue_rank"))


def store_region_comparison(fact: DataFrame) -> DataFrame:
    """Stores, revenue, profit, units and orders per region (unknown stores form one NULL region)."""
    return fact.groupBy("region").agg(
        F.count_distinct("store_id").alias("stores"),
        *_sums(),
        F.count_distinct("transaction_id").alias("orders"),
    )


def store_quality_report(txns: DataFrame, products: DataFrame, branches: DataFrame) -> DataFrame:
    """Source rows, duplicates, missing quantities, unknown products and stores, final fact rows."""
    unique = txns.dropDuplicates(["transaction_id"])
    flagged = unique.join(
        products.select("product_id", F.lit(True).alias("known_product")), "product_id", "left"
    ).join(branches.select("store_id", F.lit(True).alias("known_store")), "store_id", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("quantity").isNull()).alias("missing_quantity"),
        F.count_if(F.col("known_product").isNull()).alias("unknown_products"),
        F.count_if(F.col("known_store").isNull()).alias("unknown_stores"),
    )
    source = txns.agg(F.count(F.lit(1)).alias("source_rows"))
    return source.crossJoin(counts).select(
        "source_rows",
        (F.col("source_rows") - F.col("distinct_rows")).alias("duplicate_rows_removed"),
        F.col("missing_quantity").cast("bigint"),
        F.col("unknown_products").cast("bigint"),
        F.col("unknown_stores").cast("bigint"),
        F.col("distinct_rows").alias("final_fact_rows"),
    )


def product_daily_units(fact: DataFrame) -> DataFrame:
    """Dense daily units and transactions per product over the calendar of all transactions.

    The calendar is bounded by the date range; each product row is expanded
    over it with a generator, which is exactly the output's size.
    """
    per_day = fact.groupBy("product_id", "order_date").agg(
        F.sum("quantity").alias("u"), F.count_distinct("transaction_id").alias("t")
    )
    bounds = fact.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    products = fact.select("product_id").distinct()
    grid = products.crossJoin(F.broadcast(bounds)).select(
        "product_id", F.explode(F.sequence("lo", "hi")).alias("order_date")
    )
    return grid.join(per_day, ["product_id", "order_date"], "left").select(
        "product_id",
        "order_date",
        F.coalesce(F.col("u"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("t"), F.lit(0)).cast("bigint").alias("transactions"),
    )


def product_demand_features(fact: DataFrame) -> DataFrame:
    """Per-product forecast features of daily units (first 28 calendar days dropped)."""
    units = product_daily_units(fact).select("product_id", "order_date", F.col("units").cast("double").alias("units"))
    return calendar_features(units, "units", keys=("product_id",))


def shared_holdout(features: DataFrame) -> DataFrame:
    """Mark the last h = min(30, max(7, D // 5)) distinct dates as the shared test period."""
    dates = features.select("order_date").distinct()
    stats = dates.agg(F.count(F.lit(1)).alias("d"), F.max("order_date").alias("last")).first()
    d = int(stats["d"])
    if d < 8:
        raise ValueError("product demand backtest needs at least 36 calendar days")
    h = holdout_size(d)
    return features.withColumn("is_test", F.col("order_date") >= F.date_sub(F.lit(stats["last"]), h - 1))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests as an oracle.
# ---------------------------------------------------------------------------

STORE_FACT_CTE = (
    "sf AS (SELECT t.transaction_id, t.order_date, t.store_id, b.store_name, b.region, b.city, t.product_id, "
    "p.product_name, p.category, t.quantity, t.unit_price, t.unit_cost, "
    "CAST(t.quantity * t.unit_price AS DECIMAL(25,2)) AS revenue, "
    "CAST(t.quantity * (t.unit_price - t.unit_cost) AS DECIMAL(25,2)) AS profit "
    "FROM (SELECT DISTINCT * FROM store_txns) t LEFT JOIN store_branches b USING (store_id) "
    "LEFT JOIN store_products p USING (product_id))"
)
_S = "WITH " + STORE_FACT_CTE + " "
_SUMS = (
    "CAST(sum(revenue) AS DECIMAL(35,2)) AS revenue, CAST(sum(profit) AS DECIMAL(35,2)) AS profit, "
    "CAST(sum(quantity) AS BIGINT) AS units"
)

STORE_FACT_SQL = _S + "SELECT * FROM sf"

STORE_KPIS_SQL = (
    _S
    + ", k AS (SELECT CAST(sum(revenue) AS DECIMAL(35,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(35,2)) AS total_profit, "
    "CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT transaction_id) AS orders FROM sf) "
    "SELECT *, CASE WHEN orders <> 0 THEN CAST(total_revenue AS DOUBLE) / orders END AS average_order_value, "
    "CASE WHEN total_revenue <> 0 THEN CAST(total_profit AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS profit_margin FROM k"
)

STORE_MONTHLY_TREND_SQL = (
    _S + "SELECT strftime(order_date, '%Y-%m') AS month, " + _SUMS + ", count(DISTINCT transaction_id) AS orders FROM sf GROUP BY 1"
)

STORE_CATEGORY_REVENUE_SQL = _S + "SELECT category, " + _SUMS + " FROM sf GROUP BY 1"

TOP_STORE_PRODUCTS_SQL = (
    _S
    + "SELECT product_id, max(product_name) AS product_name, CAST(sum(revenue) AS DECIMAL(35,2)) AS revenue FROM sf "
    "GROUP BY 1 ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10"
)

PRODUCT_PROFITABILITY_SQL = (
    _S
    + ", pp AS (SELECT product_id, max(product_name) AS product_name, max(category) AS category, "
    + _SUMS
    + " FROM sf GROUP BY 1) SELECT *, CASE WHEN revenue IS NOT NULL THEN CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) END "
    "AS revenue_rank FROM pp"
)

PRODUCT_MONTHLY_TREND_SQL = _S + "SELECT product_id, strftime(order_date, '%Y-%m') AS month, " + _SUMS + " FROM sf GROUP BY 1, 2"

CATEGORY_CONTRIBUTION_SQL = (
    _S
    + ", t AS (SELECT sum(revenue) AS total FROM sf) SELECT category, CAST(sum(revenue) AS DECIMAL(35,2)) AS revenue, "
    "CASE WHEN max(t.total) <> 0 THEN CAST(CAST(sum(revenue) AS DECIMAL(35,2)) AS DOUBLE) / CAST(max(t.total) AS DOUBLE) END "
    "AS revenue_share FROM sf CROSS JOIN t GROUP BY 1"
)

STORE_PERFORMANCE_SQL = (
    _S
    + ", sp AS (SELECT store_id, max(store_name) AS store_name, max(region) AS region, "
    + _SUMS
    + " FROM sf GROUP BY 1) SELECT *, CASE WHEN revenue IS NOT NULL THEN CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) END "
    "AS revenue_rank FROM sp"
)

STORE_REGION_COMPARISON_SQL = (
    _S
    + "SELECT region, count(DISTINCT store_id) AS stores, "
    + _SUMS
    + ", count(DISTINCT transaction_id) AS orders FROM sf GROUP BY 1"
)

STORE_QUALITY_REPORT_SQL = (
    "WITH u AS (SELECT DISTINCT * FROM store_txns) SELECT (SELECT count(*) FROM store_txns) AS source_rows, "
    "(SELECT count(*) FROM store_txns) - count(*) AS duplicate_rows_removed, "
    "count(*) FILTER (WHERE quantity IS NULL) AS missing_quantity, "
    "count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM store_products)) AS unknown_products, "
    "count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM store_branches)) AS unknown_stores, "
    "count(*) AS final_fact_rows FROM u"
)

PRODUCT_DAILY_UNITS_SQL = (
    _S
    + ", cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM sf), "
    "pd AS (SELECT product_id, order_date, sum(quantity) AS u, count(DISTINCT transaction_id) AS t FROM sf GROUP BY 1, 2) "
    "SELECT p.product_id, cal.order_date, CAST(coalesce(pd.u, 0) AS BIGINT) AS units, CAST(coalesce(pd.t, 0) AS BIGINT) AS transactions "
    "FROM (SELECT DISTINCT product_id FROM sf) p CROSS JOIN cal LEFT JOIN pd ON pd.product_id = p.product_id AND pd.order_date = cal.order_date"
)
