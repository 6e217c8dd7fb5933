"""Sales reports over the star.

Where a measure is additive (sums), the fact is first aggregated by its
surrogate key and only the aggregated rows are joined to the dimension, so
the join input is one row per key instead of one per fact line. Distinct
counts are not additive, so reports with ``orders`` or ``customers`` join
before aggregating; Spark plans the distinct counts as a partial aggregation
on (group, order_id) followed by a final count.

Windows without a partition run only over monthly totals (a few hundred rows).
Totals used as denominators are one-row aggregates cross-joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestar.functions.calendar import key_to_date
from salestar.functions.cleaning import clean_text, parse_amount
from salestar.operators.modeling import STAR_SQL, Star


def _total_sales() -> Column:
    return F.sum("sales").cast("decimal(24,2)").alias("total_sales")


def _orders() -> Column:
    return F.count_distinct("order_id").alias("orders")


def _customers() -> Column:
    return F.count_distinct("customer_key").alias("customers")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))



def daily_sales(star: Star) -> DataFrame:
    """Sales, orders, buyers and average order value per order day (days with facts only)."""
    per_day = star.fact_sales.groupBy("order_date_key").agg(_total_sales(), _orders(), _customers())
    d = key_to_date(F.col("order_date_key"))
    return per_day.select(
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        "total_sales",
        "orders",
        "customers",
        ratio(F.col("total_sales"), F.col("orders")).alias("average_order_value"),
    )


def product_performance(star: Star) -> DataFrame:
    """Sales and distinct orders per product, best sellers first."""
    per_product = star.fact_sales.groupBy("product_key").agg(_total_sales(), _orders())
    return (
        per_product.join(star.dim_product, "product_key")
        .select("product_id", "product_name", "category", "sub_category", "total_sales", "orders")
        .orderBy(F.desc("total_sales"), F.asc("product_id"))
    )


def customer_performance(star: Star) -> DataFrame:
    """Sales, orders and last order date per customer, best customers first (NULL attributes kept)."""
    per_customer = star.fact_sales.groupBy("customer_key").agg(
        _total_sales(), _orders(), F.max("order_date_key").alias("last_key")
    )
    return (
        per_customer.join(star.dim_customer, "customer_key")
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "total_sales",
            "orders",
            key_to_date(F.col("last_key")).alias("last_order_date"),
        )
        .orderBy(F.desc("total_sales"), F.asc("customer_id"))
    )


def region_performance(star: Star) -> DataFrame:
    """Sales, orders and buyers per (region, state); a NULL state is its own group."""
    joined = star.fact_sales.join(star.dim_location.select("location_key", "region", "state"), "location_key")
    return (
        joined.groupBy("region", "state")
        .agg(_total_sales(), _orders(), _customers())
        .orderBy(F.desc("total_sales"), F.asc("region"), F.asc_nulls_last("state"))
    )


def _monthly(star: Star, extra: list[Column] | None = None) -> DataFrame:
    return star.fact_sales.groupBy(
        (F.col("order_date_key") / 100).cast("int").alias("ym")
    ).agg(_total_sales(), *(extra or []))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole for money amounts, rounded half away from zero to 2 places; NULL when whole is 0.

    Whole cents are divided as integers, so nothing is rounded twice. ``whole`` is not negative.
    """
    cents = F.abs(part * 100).cast("decimal(30,0)")
    base = F.nullif((whole * 100).cast("decimal(30,0)"), F.lit(0).cast("decimal(30,0)"))
    hundredths = F.call_function("div", cents * 20000 + base, base * 2)
    return F.when(part < 0, -hundredths).otherwise(hundredths) / F.lit(100.0)


def monthly_sales(star: Star) -> DataFrame:
    """Monthly sales, orders and buyers with unrounded growth over the previous month that has facts."""
    m = _monthly(star, [_orders(), _customers()])
    prev = F.lag("total_sales").over(Window.orderBy("ym"))
    return m.select(
        F.format_string("%04d-%02d", (F.col("ym") / 100).cast("int"), F.col("ym") % 100).alias("month"),
        "total_sales",
        "orders",
        "customers",
        F.try_divide((F.col("total_sales") - prev).cast("double") * 100.0, prev.cast("double")).alias(
            "mom_growth_pct"
        ),
    ).orderBy("month")


def monthly_growth(star: Star) -> DataFrame:
    """Month-over-month growth in percent, rounded half away from zero to 2 places."""
    m = _monthly(star)
    prev = F.lag("total_sales").over(Window.orderBy("ym"))
    return (
        m.select("ym", F.col("total_sales").alias("sales"), prev.alias("previous_month_sales"))
        .select(
            (F.col("ym") / 100).cast("int").alias("year"),
            (F.col("ym") % 100).cast("int").alias("month"),
            "sales",
            "previous_month_sales",
            percent(F.col("sales") - F.col("previous_month_sales"), F.col("previous_month_sales")).alias("mom_growth_pct"),
        )
        .orderBy("year", "month")
    )


def running_sales(star: Star) -> DataFrame:
    """Monthly sales with a running total across years."""
    m = _monthly(star)
    running = F.sum("total_sales").over(
        Window.orderBy("ym").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return m.select(
        (F.col("ym") / 100).cast("int").alias("year"),
        (F.col("ym") % 100).cast("int").alias("month"),
        F.col("total_sales").alias("monthly_sales"),
        running.cast("decimal(38,2)").alias("running_sales"),
    ).orderBy("year", "month")


def category_region_sales(star: Star) -> DataFrame:
    """Sales and orders per (category, region) of the dimensions."""
    joined = star.fact_sales.join(star.dim_product.select("product_key", "category"), "product_key").join(
        star.dim_location.select("location_key", "region"), "location_key"
    )
    return (
        joined.groupBy("category", "region")
        .agg(_total_sales(), _orders())
        .orderBy(F.desc("total_sales"), "category", "region")
    )


def product_totals(star: Star) -> DataFrame:
    """Per product_key sales total joined to the product dimension."""
    return star.fact_sales.groupBy("product_key").agg(_total_sales()).join(star.dim_product, "product_key")


def top_products_per_category(star: Star, k: int = 5) -> DataFrame:
    """Products ranked by sales within their category; rank <= k keeps ties."""
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("total_sales")))
    return (
        product_totals(star)
        .select("category", "product_id", "product_name", "total_sales", rank.alias("category_rank"))
        .where(F.col("category_rank") <= k)
        .orderBy("category", "category_rank", "product_id")
    )


def top_products_by_name(star: Star, k: int = 10) -> DataFrame:
    """The k product names with the highest sales; ids sharing a name merge."""
    return (
        product_totals(star)
        .groupBy("product_name")
        .agg(F.sum("total_sales").cast("decimal(24,2)").alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc("product_name"))
        .limit(k)
    )


def region_sales(star: Star) -> DataFrame:
    """Total sales per region, largest first."""
    per_location = star.fact_sales.groupBy("location_key").agg(_total_sales())
    return (
        per_location.join(star.dim_location.select("location_key", "region"), "location_key")
        .groupBy("region")
        .agg(F.sum("total_sales").cast("decimal(24,2)").alias("total_sales"))
        .orderBy(F.desc("total_sales"), "region")
    )


def customer_contribution(star: Star) -> DataFrame:
    """Each customer's sales and rounded percent share of all sales."""
    per_customer = star.fact_sales.groupBy("customer_key").agg(_total_sales())
    grand = star.fact_sales.agg(F.sum("sales").alias("grand_total"))
    return (
        per_customer.join(star.dim_customer, "customer_key")
        .crossJoin(F.broadcast(grand))
        .select(
            "customer_id",
            "customer_name",
            "total_sales",
            percent(F.col("total_sales"), F.col("grand_total")).alias("sales_contribution_pct"),
        )
        .orderBy(F.desc("total_sales"), "customer_id")
    )


def customer_rfm_scores(star: Star) -> DataFrame:
    """Recency, frequency and value of each customer with facts, each with a score from 1 to 5.

    A score counts the customers with a strictly worse value. Customers are
    first counted per value, so the running count passes over different values
    and not over customers.
    """
    per_customer = star.fact_sales.groupBy("customer_key").agg(
        F.max("order_date_key").alias("last_key"), _orders(), _total_sales()
    )
    latest = star.fact_sales.agg(key_to_date(F.max("order_date_key")).alias("latest"))
    rfm = per_customer.crossJoin(F.broadcast(latest)).select(
        "customer_key",
        F.datediff("latest", key_to_date(F.col("last_key"))).alias("recency_days"),
        "orders",
        "total_sales",
    )
    n = rfm.agg(F.count("*").alias("n"))
    for value, score, worst_first in [
        ("recency_days", "recency_score", F.desc("recency_days")),
        ("orders", "frequency_score", F.asc("orders")),
        ("total_sales", "value_score", F.asc("total_sales")),
    ]:
        before = Window.orderBy(worst_first).rowsBetween(Window.unboundedPreceding, -1)
        worse = rfm.groupBy(value).agg(F.count("*").alias("same")).select(value, F.coalesce(F.sum("same").over(before), F.lit(0)).alias("worse"))
        scores = worse.crossJoin(F.broadcast(n)).select(value, (F.expr("5 * worse div n") + 1).cast("int").alias(score))
        rfm = rfm.join(scores, value)
    columns = ["customer_id", "recency_days", "orders", "total_sales", "recency_score", "frequency_score", "value_score"]
    return rfm.join(star.dim_customer, "customer_key").select(*columns)


def product_affinity(star: Star) -> DataFrame:
    """Pairs of products that share an order, with support, confidence and lift.

    An order has few lines, so joining an order's products to themselves stays
    near the size of the fact.
    """
    items = star.fact_sales.select("order_id", "product_key").distinct().join(star.dim_product.select("product_key", "product_id"), "product_key")
    items = items.select("order_id", "product_id")
    sizes = items.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = star.fact_sales.agg(F.count_distinct("order_id").alias("n"))
    a, b = items.withColumnRenamed("product_id", "product_a"), items.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    together = F.col("orders_together")
    return (
        pairs.join(sizes.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(sizes.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(total))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            ratio(together, F.col("n")).alias("support"),
            ratio(together, F.col("orders_a")).alias("confidence_a_b"),
            ratio(together, F.col("orders_b")).alias("confidence_b_a"),
            ratio(together * F.col("n"), F.col("orders_a") * F.col("orders_b")).alias("lift"),
        )
    )


def ship_mode_sales(star: Star) -> DataFrame:
    """Orders, sales and mean line value per ship mode (case-sensitive)."""
    return (
        star.fact_sales.groupBy("ship_mode")
        .agg(_orders(), _total_sales(), F.count(F.lit(1)).alias("lines"))
        .select(
            "ship_mode",
            "orders",
            "total_sales",
            ratio(F.col("total_sales"), F.col("lines")).alias("average_line_sales"),
        )
        .orderBy(F.desc("total_sales"), "ship_mode")
    )



def shipping_times(clean: DataFrame) -> DataFrame:
    """Clean lines per ship mode and days from order to shipping, with the share shipped within that time.

    Lines without a ship date have NULL days and no share.
    """
    days = F.datediff("ship_date", "order_date").alias("days_to_ship")
    counts = clean.groupBy("ship_mode", days).agg(F.count("*").alias("lines"))
    mode = Window.partitionBy("ship_mode", F.col("days_to_ship").isNull())
    so_far = F.sum("lines").over(mode.orderBy("days_to_ship"))
    share = F.when(F.col("days_to_ship").isNotNull(), ratio(so_far, F.sum("lines").over(mode)))
    return counts.withColumn("shipped_share", share).orderBy("ship_mode", "days_to_ship")


def discount_profitability(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Sales, profit, margin and loss-making lines per category and discount.

    Discount and profit are no part of the star, so they are taken from the raw
    line that each clean line was made of. The margin is over the sales of
    lines with a known profit; a missing or malformed discount is NULL.
    """
    line = ["src_file", "src_line"]
    extra = raw.select(
        *line,
        parse_amount(clean_text(F.col("discount")), "decimal(9,4)").alias("discount"),
        parse_amount(clean_text(F.col("profit")), "decimal(18,4)").alias("profit"),
    ).dropDuplicates(line)
    known_sales = F.sum(F.when(F.col("profit").isNotNull(), F.col("sales")))
    return (
        clean.select(*line, "category", "sales")
        .join(extra, line)
        .groupBy("category", "discount")
        .agg(
            F.count("*").alias("lines"),
            _total_sales(),
            F.sum("profit").cast("decimal(28,4)").alias("total_profit"),
            ratio(F.sum("profit"), known_sales).alias("profit_margin"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
        )
        .orderBy("category", "discount")
    )


def _month_number(ym: Column) -> Column:
    """A yyyyMM number as a count of months, so consecutive months differ by 1."""
    return (ym / 100).cast("int") * 12 + ym % 100


def customer_cohort_retention(star: Star) -> DataFrame:
    """Share of each first-order month's customers who buy in each month since (offset 0 included).

    Distinct (customer, month) pairs are formed with a partial aggregation,
    each customer's first month is the minimum of its pairs, and the pairs
    are then counted per (cohort, offset) -- no per-customer lists.
    """
    ym = (F.col("order_date_key") / 100).cast("int")
    pairs = star.fact_sales.select("customer_key", ym.alias("ym")).distinct()
    first = pairs.groupBy("customer_key").agg(F.min("ym").alias("cohort"))
    active = pairs.join(first, "customer_key").select(
        "cohort",
        (_month_number(F.col("ym")) - _month_number(F.col("cohort"))).cast("int").alias("month_offset"),
        "customer_key",
    )
    counts = active.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    label = F.format_string("%04d-%02d", (F.col("cohort") / 100).cast("int"), F.col("cohort") % 100)
    return (
        counts.join(sizes, "cohort")
        .select(
            label.alias("cohort_month"),
            "month_offset",
            "customers",
            "cohort_customers",
            ratio(F.col("customers"), F.col("cohort_customers")).alias("retention"),
        )
        .orderBy("cohort_month", "month_offset")
    )

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests as an oracle.
# ---------------------------------------------------------------------------

_W = "WITH " + STAR_SQL + " "
_TS = "CAST(sum(sales) AS DECIMAL(24,2))"
_ORD = "CAST(count(DISTINCT order_id) AS BIGINT)"
_CUS = "CAST(count(DISTINCT customer_key) AS BIGINT)"
_MONTHLY = (
    "mo AS (SELECT CAST(order_date_key // 100 AS INTEGER) AS ym, "
    + _TS
    + " AS total_sales, "
    + _ORD
    + " AS orders, "
    + _CUS
    + " AS customers FROM fact GROUP BY 1)"
)

DAILY_SALES_SQL = (
    _W
    + "SELECT d.full_date, d.year, d.month, d.month_name, "
    + _TS
    + " AS total_sales, "
    + _ORD
    + " AS orders, "
    + _CUS
    + " AS customers, CAST("
    + _TS
    + " AS DOUBLE) / "
    + _ORD
    + " AS average_order_value FROM fact f JOIN dd d ON f.order_date_key = d.date_key GROUP BY 1, 2, 3, 4"
)

PRODUCT_PERFORMANCE_SQL = (
    _W
    + "SELECT p.product_id, p.product_name, p.category, p.sub_category, "
    + _TS
    + " AS total_sales, "
    + _ORD
    + " AS orders FROM fact f JOIN prod p USING (product_key) GROUP BY 1, 2, 3, 4"
)

CUSTOMER_PERFORMANCE_SQL = (
    _W
    + "SELECT c.customer_id, c.customer_name, c.segment, "
    + _TS
    + " AS total_sales, "
    + _ORD
    + " AS orders, max(d.full_date) AS last_order_date FROM fact f JOIN cust c USING (customer_key) "
    "JOIN dd d ON f.order_date_key = d.date_key GROUP BY 1, 2, 3"
)

REGION_PERFORMANCE_SQL = (
    _W
    + "SELECT l.region, l.state, "
    + _TS
    + " AS total_sales, "
    + _ORD
    + " AS orders, "
    + _CUS
    + " AS customers FROM fact f JOIN loc l USING (location_key) GROUP BY 1, 2"
)

MONTHLY_SALES_SQL = (
    _W
    + ", "
    + _MONTHLY
    + " SELECT printf('%04d-%02d', ym // 100, ym % 100) AS month, total_sales, orders, customers, "
    "CASE WHEN lag(total_sales) OVER (ORDER BY ym) <> 0 THEN "
    "CAST(total_sales - lag(total_sales) OVER (ORDER BY ym) AS DOUBLE) * 100.0 / "
    "CAST(lag(total_sales) OVER (ORDER BY ym) AS DOUBLE) END AS mom_growth_pct FROM mo"
)

MONTHLY_GROWTH_SQL = (
    _W
    + ", "
    + _MONTHLY
    + ", mg AS (SELECT ym, total_sales AS sales, lag(total_sales) OVER (ORDER BY ym) AS prev FROM mo) "
    "SELECT CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month, sales, "
    "prev AS previous_month_sales, CASE WHEN prev <> 0 THEN "
    "CAST(round(CAST(sales - prev AS DECIMAL(38,10)) * 100 / prev, 2) AS DOUBLE) END AS mom_growth_pct FROM mg"
)

RUNNING_SALES_SQL = (
    _W
    + ", "
    + _MONTHLY
    + " SELECT CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month, total_sales AS monthly_sales, "
    "CAST(sum(total_sales) OVER (ORDER BY ym) AS DECIMAL(38,2)) AS running_sales FROM mo"
)

CATEGORY_REGION_SALES_SQL = (
    _W
    + "SELECT p.category, l.region, "
    + _TS
    + " AS total_sales, "
    + _ORD
    + " AS orders FROM fact f JOIN prod p USING (product_key) JOIN loc l USING (location_key) GROUP BY 1, 2"
)

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    _W
    + ", pt AS (SELECT p.category, p.product_id, p.product_name, "
    + _TS
    + " AS total_sales FROM fact f JOIN prod p USING (product_key) GROUP BY 1, 2, 3), "
    "r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS category_rank FROM pt) "
    "SELECT * FROM r WHERE category_rank <= 5"
)

TOP_PRODUCTS_BY_NAME_SQL = (
    _W
    + "SELECT p.product_name, "
    + _TS
    + " AS total_sales FROM fact f JOIN prod p USING (product_key) GROUP BY 1 "
    "ORDER BY total_sales DESC, product_name ASC LIMIT 10"
)

REGION_SALES_SQL = (
    _W + "SELECT l.region, " + _TS + " AS total_sales FROM fact f JOIN loc l USING (location_key) GROUP BY 1"
)

CUSTOMER_CONTRIBUTION_SQL = (
    _W
    + ", tot AS (SELECT sum(sales) AS grand FROM fact) "
    "SELECT c.customer_id, c.customer_name, "
    + _TS
    + " AS total_sales, CASE WHEN max(tot.grand) <> 0 THEN CAST(round(CAST(sum(sales) AS DECIMAL(38,10)) * 100 / max(tot.grand), 2) AS DOUBLE) END "
    "AS sales_contribution_pct FROM fact f JOIN cust c USING (customer_key) CROSS JOIN tot GROUP BY 1, 2"
)

SHIP_MODE_SALES_SQL = (
    _W
    + "SELECT ship_mode, "
    + _ORD
    + " AS orders, "
    + _TS
    + " AS total_sales, CAST("
    + _TS
    + " AS DOUBLE) / count(*) AS average_line_sales FROM fact GROUP BY 1"
)

CUSTOMER_COHORT_RETENTION_SQL = (
    _W
    + ", pairs AS (SELECT DISTINCT customer_key, order_date_key // 100 AS ym FROM fact), "
    "firsts AS (SELECT customer_key, min(ym) AS cohort FROM pairs GROUP BY 1), "
    "sizes AS (SELECT cohort, count(*) AS cohort_customers FROM firsts GROUP BY 1), "
    "act AS (SELECT f.cohort, CAST((p.ym // 100) * 12 + p.ym % 100 - ((f.cohort // 100) * 12 + f.cohort % 100) AS INTEGER) "
    "AS month_offset, count(*) AS customers FROM pairs p JOIN firsts f USING (customer_key) GROUP BY 1, 2) "
    "SELECT printf('%04d-%02d', a.cohort // 100, a.cohort % 100) AS cohort_month, a.month_offset, a.customers, "
    "s.cohort_customers, CAST(a.customers AS DOUBLE) / CAST(s.cohort_customers AS DOUBLE) AS retention "
    "FROM act a JOIN sizes s USING (cohort)"
)

CUSTOMER_RFM_SCORES_SQL = (
    _W
    + ", r AS (SELECT c.customer_id, (SELECT max(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE) FROM fact) - "
    "max(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE) AS d, "
    + _ORD
    + " AS orders, "
    + _TS
    + " AS total_sales FROM fact f JOIN cust c USING (customer_key) GROUP BY 1) "
    "SELECT customer_id, CAST(d AS INTEGER) AS recency_days, orders, total_sales, "
    + ", ".join(
        f"CAST(1 + 5 * (rank() OVER (ORDER BY {key}) - 1) // count(*) OVER () AS INTEGER) AS {name}"
        for key, name in [("d DESC", "recency_score"), ("orders", "frequency_score"), ("total_sales", "value_score")]
    )
    + " FROM r"
)

SHIPPING_TIMES_SQL = (
    _W
    + ", n AS (SELECT ship_mode, CAST(ship_date - order_date AS INTEGER) AS days_to_ship, count(*) AS lines FROM clean GROUP BY 1, 2) "
    "SELECT n.*, CASE WHEN days_to_ship IS NOT NULL THEN CAST((SELECT sum(m.lines) FROM n m WHERE m.ship_mode = n.ship_mode AND "
    "m.days_to_ship <= n.days_to_ship) AS DOUBLE) / (SELECT count(*) FROM clean c WHERE c.ship_mode = n.ship_mode AND c.ship_date IS NOT NULL) "
    "END AS shipped_share FROM n"
)

DISCOUNT_PROFITABILITY_SQL = (
    _W
    + ", extra AS (SELECT DISTINCT src_file, src_line, TRY_CAST(trim(discount) AS DECIMAL(9,4)) AS discount, "
    "TRY_CAST(trim(profit) AS DECIMAL(18,4)) AS profit FROM order_lines_raw) "
    "SELECT category, discount, count(*) AS lines, "
    + _TS
    + " AS total_sales, sum(profit) AS total_profit, CASE WHEN sum(sales) FILTER (WHERE profit IS NOT NULL) <> 0 THEN "
    "CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) FILTER (WHERE profit IS NOT NULL) AS DOUBLE) END AS profit_margin, "
    "count(*) FILTER (WHERE profit < 0) AS loss_lines FROM clean JOIN extra USING (src_file, src_line) GROUP BY 1, 2"
)

PRODUCT_AFFINITY_SQL = (
    _W
    + ", items AS (SELECT DISTINCT order_id, product_id FROM fact JOIN prod USING (product_key)), "
    "sizes AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1), total AS (SELECT count(DISTINCT order_id) AS n FROM fact), "
    "pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS k FROM items a JOIN items b "
    "ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2) "
    "SELECT product_a, product_b, k AS orders_together, sa.n AS orders_a, sb.n AS orders_b, k / total.n AS support, "
    "k / sa.n AS confidence_a_b, k / sb.n AS confidence_b_a, CAST(k * total.n AS DOUBLE) / (sa.n * sb.n) AS lift "
    "FROM pairs JOIN sizes sa ON product_a = sa.product_id JOIN sizes sb ON product_b = sb.product_id CROSS JOIN total"
)


def sales_anomalies(star: Star, days: int = 28, spreads: int = 3) -> DataFrame:
    """Daily sales per region and category against the ``days`` days before.

    A day is unusual if it differs from their mean by more than ``spreads``
    standard deviations. That is decided in whole cents, so no rounding can tip
    it. Days without facts count as zero; the first ``days`` days have no row.
    """
    places, products = star.dim_location.select("location_key", "region"), star.dim_product.select("product_key", "category")
    facts = star.fact_sales.join(places, "location_key").join(products, "product_key")
    daily = facts.groupBy("region", "category", "order_date_key").agg(F.sum("sales").alias("sales"))
    edges = star.fact_sales.agg(key_to_date(F.min("order_date_key")).alias("first"), key_to_date(F.max("order_date_key")).alias("last"))
    pairs = daily.select("region", "category").distinct()
    calendar = pairs.crossJoin(F.broadcast(edges)).withColumn("order_date", F.explode(F.sequence("first", "last")))  # one row of edges
    known = daily.select(F.col("region").alias("r"), F.col("category").alias("c"), key_to_date(F.col("order_date_key")).alias("d"), "sales")
    same = F.col("region").eqNullSafe(F.col("r")) & F.col("category").eqNullSafe(F.col("c")) & (F.col("order_date") == F.col("d"))
    series = calendar.join(known, same, "left").withColumn("cents", (F.coalesce("sales", F.lit(0)) * 100).cast("decimal(18,0)"))
    before = Window.partitionBy("region", "category").orderBy("order_date").rowsBetween(-days, -1)
    series = series.withColumns(
        {"total": F.sum("cents").over(before), "squares": F.sum(F.col("cents") * F.col("cents")).over(before).cast("decimal(38,0)")}
    ).where(F.datediff("order_date", "first") >= days)
    n = F.lit(days).cast("decimal(4,0)")
    # days * (days - 1) times the variance, and days times the difference from the mean.
    scatter = (n * F.col("squares") - F.col("total") * F.col("total")).cast("decimal(38,0)")
    gap = (n * F.col("cents") - F.col("total")).cast("decimal(19,0)")
    return series.select(
        "order_date",
        "region",
        "category",
        (F.col("cents") / 100).cast("decimal(24,2)").alias("sales"),
        (F.col("total").cast("double") / (100 * days)).alias("expected_sales"),
        (F.sqrt(scatter.cast("double") / (days * (days - 1))) / 100).alias("spread"),
        (gap * gap * F.lit(days - 1) > scatter * F.lit(spreads * spreads * days)).alias("is_unusual"),
    )


SALES_ANOMALIES_SQL = (
    "WITH "
    + STAR_SQL
    + ", placed AS (SELECT lo.region, pr.category, strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE AS d, sales "
    "FROM fact JOIN loc lo USING (location_key) JOIN prod pr USING (product_key)), "
    "days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d, min(d) AS first FROM placed), "
    "s AS (SELECT days.d, first, p.region, p.category, coalesce(sum(f.sales), 0) AS sales FROM days "
    "CROSS JOIN (SELECT DISTINCT region, category FROM placed) p LEFT JOIN placed f ON f.d = days.d AND f.region = p.region AND f.category = p.category GROUP BY ALL), "
    "w AS (SELECT *, avg(sales) OVER b AS mean, stddev_samp(sales) OVER b AS sd FROM s "
    "WINDOW b AS (PARTITION BY region, category ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) "
    "SELECT d AS order_date, region, category, CAST(sales AS DECIMAL(24,2)) AS sales, mean AS expected_sales, sd AS spread, "
    "abs(sales - mean) > 3 * sd + 1e-9 AS is_unusual FROM w WHERE d >= first + 28"
)
