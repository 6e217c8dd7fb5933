"""Distinct buyers and orders of any period, answered from stored sketches.

A sketch stands for the distinct customers (or orders) of some days, and two
sketches merge into that of their days together. Sketches are stored for every
start day and every length of 1, 2, 4, ... days. Days may count twice in a
merge, so two stored sketches that overlap cover any period, however long, and
the fact is never read again. Their number depends on the days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.functions.calendar import key_to_date
from salestar.operators.modeling import Star

#: 2^14 registers estimate within 0.8 % in one standard deviation.
SKETCH_BITS = 14
LONGEST_DAYS = 512

_COLUMNS = "region string, start date, customers binary, orders binary, days int"


def write_activity(star: Star, path: str, longest: int = LONGEST_DAYS) -> None:
    """Write the sketches per region and start day below ``path``, for lengths up to ``longest`` days."""
    places = star.dim_location.select("location_key", "region")
    facts = star.fact_sales.select("order_date_key", "location_key", "customer_key", "order_id").join(places, "location_key")
    sketches = [F.hll_sketch_agg(c, SKETCH_BITS).alias(name) for c, name in (("customer_key", "customers"), ("order_id", "orders"))]
    rows = facts.groupBy("region", key_to_date(F.col("order_date_key")).alias("start")).agg(*sketches)
    spark, days = rows.sparkSession, 1
    while True:
        rows.write.mode("overwrite").parquet(f"{path}/days={days}")
        if 2 * days > longest:
            return
        stored = spark.read.schema(_COLUMNS.rsplit(",", 1)[0]).parquet(f"{path}/days={days}")
        starts = F.explode(F.array("start", F.date_sub("start", days)))
        merged = [F.hll_union_agg(c).alias(c) for c in ("customers", "orders")]
        rows = stored.select("region", starts.alias("start"), "customers", "orders").groupBy("region", "start").agg(*merged)
        days *= 2


def active_in(spark: SparkSession, path: str, periods: DataFrame) -> DataFrame:
    """Estimates for ``periods`` (region, first_day, last_day): adds customers_estimate and orders_estimate.

    Region NULL stands for all regions together: who buys in two of them counts
    once. Other columns of ``periods`` stay, and equal rows become one. A period
    without facts has zeros; one too long for two sketches is an error.
    """
    length = F.datediff("last_day", "first_day") + 1
    days = F.pow(2.0, F.floor(F.log2(length))).cast("int")
    checked = F.when(length < 2 * LONGEST_DAYS, days).otherwise(F.raise_error(F.lit("the period is too long for the stored sketches")))
    parts = periods.withColumn("days", checked)
    parts = parts.withColumn("start", F.explode(F.array("first_day", F.expr("date_sub(last_day, days - 1)"))))
    stored = spark.read.schema(_COLUMNS).parquet(path).withColumnRenamed("region", "of_region")
    stored = stored.withColumn("region", F.explode(F.array("of_region", F.lit(None))))
    same = parts["region"].eqNullSafe(stored["region"]) & (parts["days"] == stored["days"]) & (parts["start"] == stored["start"])
    found = parts.join(stored, same, "left").groupBy(*[parts[c] for c in periods.columns])
    merged = {c: F.hll_sketch_estimate(F.hll_union_agg(c)) for c in ("customers", "orders")}
    return found.agg(*[F.coalesce(estimate, F.lit(0)).alias(f"{c}_estimate") for c, estimate in merged.items()])


def trailing_periods(star: Star, windows: list[int]) -> DataFrame:
    """For every day of the calendar, region (NULL: all) and window: the days that end with it."""
    regions = star.fact_sales.select("location_key").distinct().join(star.dim_location, "location_key").select("region").distinct()
    names = [r["region"] for r in regions.collect()]  # a handful
    edges = star.fact_sales.agg(key_to_date(F.min("order_date_key")).alias("first"), key_to_date(F.max("order_date_key")).alias("last"))
    days = edges.where("first is not null").select("first", F.explode(F.sequence("first", "last")).alias("last_day"))
    rows = days.withColumn("region", F.explode(F.array(*map(F.lit, names), F.lit(None).cast("string"))))
    rows = rows.withColumn("window_days", F.explode(F.array(*map(F.lit, windows))))
    start = F.greatest("first", F.expr("date_sub(last_day, window_days - 1)"))
    return rows.select("region", start.alias("first_day"), "last_day", "window_days")
