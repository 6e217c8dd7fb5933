"""Customers over time: versions of their attributes, recent activity, and erasure of those long gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestar.functions.cleaning import clean_text, parse_date
from salestar.operators.activity import active_in, trailing_periods, write_activity
from salestar.operators.cleaning import PARSED_LINES_SQL
from salestar.plans.star import build_star_from_raw, load_star
from salestar.plans.warehouse import run_star_etl
from salestar.session import materialize, output_path, scratch_path, store
from salestar.sources.tables import read_order_lines_raw

# -- versions of attributes ----------------------------------------------------------


def attribute_history(clean: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Versions of ``attributes`` per ``key``, from the clean lines, with their period of validity.

    Of the lines that arrive at one time the last in source order counts. A
    version starts where the attributes differ from those before; NULL is a
    value. Lines are summed up per key and arrival before anything is sorted, so
    a customer with very many lines has one row for each arrival.
    """
    last = F.max(F.struct("src_file", "src_line", F.struct(*attributes).alias("state"))).alias("last")
    states = clean.groupBy(key, "ingested_at").agg(last).select(key, "ingested_at", "last.state")
    in_time = Window.partitionBy(key).orderBy("ingested_at")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    versions = states.withColumn("changed", changed).where("changed")
    return versions.select(
        key,
        F.row_number().over(in_time).alias("version"),
        "state.*",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_time).alias("valid_to"),
    )


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the versions of all customers and products; returns those of the customers."""
    clean = load_star(spark, tables_dir).clean
    products = attribute_history(clean, "product_id", ["product_name", "category", "sub_category"])
    store(products, output_path(spark, "product-history", tables_dir))
    customers = attribute_history(clean, "customer_id", ["customer_name", "segment"])
    return store(customers, output_path(spark, "customer-history", tables_dir))


CUSTOMER_HISTORY_SQL = (
    "WITH "
    + PARSED_LINES_SQL
    + ", s AS (SELECT customer_id, ingested_at, customer_name, segment FROM clean "
    "QUALIFY row_number() OVER (PARTITION BY customer_id, ingested_at ORDER BY src_file DESC, src_line DESC) = 1), "
    "v AS (SELECT *, lag(customer_id) OVER w IS NULL OR customer_name IS DISTINCT FROM lag(customer_name) OVER w "
    "OR segment IS DISTINCT FROM lag(segment) OVER w AS starts FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at)) "
    "SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_name, segment, ingested_at AS valid_from, "
    "lead(ingested_at) OVER w AS valid_to FROM v WHERE starts WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at)"
)


# -- recent activity -------------------------------------------------------------------


def trailing_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers and orders of the 7, 28 and 365 days up to each day, per region and overall."""
    star, path = load_star(spark, tables_dir).star, scratch_path(spark, "activity")
    write_activity(star, path)
    found = active_in(spark, path, trailing_periods(star, [7, 28, 365]))
    return found.select(F.col("last_day").alias("order_date"), "region", "window_days", "customers_estimate", "orders_estimate")


# -- erasure ---------------------------------------------------------------------------

ERASED = "erased"


def erase_customers(raw: DataFrame, days: int = 365) -> DataFrame:
    """``raw`` order lines without the identity of customers whose last order is over ``days`` days old.

    Age counts from the latest order date of all lines. On every line of such a
    customer the name becomes ``erased`` and the id a random one that begins
    with ``erased-``, the same on all its lines; nothing ties it to the old id
    once the session's intermediate tables are deleted. Lines without a
    customer lose their name when they are that old themselves. All other
    values stay as they are, and a second run changes nothing.
    """
    lines = raw.withColumns({"_id": clean_text(F.col("customer_id")), "_date": parse_date(clean_text(F.col("order_date")))})
    latest = materialize(lines.groupBy("_id").agg(F.max("_date").alias("latest")), "latest-orders")
    newest = latest.agg(F.max("latest")).first()[0]
    limit = F.date_sub(F.lit(newest).cast("date"), days)
    gone = latest.where(F.col("_id").isNotNull() & (F.col("latest") < limit) & ~F.startswith("_id", F.lit(f"{ERASED}-")))
    new_ids = materialize(gone.select("_id", F.concat(F.lit(f"{ERASED}-"), F.uuid()).alias("_new_id")), "erased-customers")
    nameless = F.col("_id").isNull() & (F.col("_date") < limit)
    return (
        lines.join(new_ids, "_id", "left")
        .withColumn("customer_name", F.when(F.col("_new_id").isNotNull() | nameless, ERASED).otherwise(F.col("customer_name")))
        .withColumn("customer_id", F.coalesce("_new_id", "customer_id"))
        .select(*raw.columns)
    )


def customer_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order lines without customers who stopped buying, and the star built from them; returns the lines."""
    path = output_path(spark, "erased", tables_dir)
    lines = store(erase_customers(read_order_lines_raw(spark, tables_dir)), f"{path}/order_lines_raw")
    run_star_etl(build_star_from_raw(lines), f"{path}/star").collect()
    return lines
