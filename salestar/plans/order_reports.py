"""Order-line jobs over a tables folder: cleaning, star tables, reports, measures, forecasts.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.operators import cleaning, forecasting, measures, modeling, reports
from salestar.operators.modeling import STAR_SQL
from salestar.plans.star import load_star
from salestar.session import output_path, scratch_path, store
from salestar.sources.tables import ORDER_LINE_FIELDS


# -- cleaning -----------------------------------------------------------------


def clean_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid order lines that become the sales fact."""
    return load_star(spark, tables_dir).clean.select(*ORDER_LINE_FIELDS)


def quarantine_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines set aside, with the first reason each was rejected, as written to the quarantine table."""
    build = load_star(spark, tables_dir)
    return store(cleaning.quarantine_order_lines(build.parsed, build.firsts), output_path(spark, "quarantine", tables_dir))


def conflicting_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent lines whose content differs from the kept line of their row_id."""
    build = load_star(spark, tables_dir)
    return cleaning.conflicting_resends(build.raw, build.firsts)


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines and their sales by days between order date and arrival."""
    build = load_star(spark, tables_dir)
    lag = F.datediff(F.to_date("ingested_at"), F.col("order_date")).cast("int")
    return (
        build.clean.groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(24,2)").alias("sales"))
        .orderBy("lag_days")
    )



def sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which sales of a category in a region depart from the four weeks before."""
    return reports.sales_anomalies(load_star(spark, tables_dir).star)


def late_line_impact(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Per order month: clean sales, and the part that arrived more than ``late_days`` after the order date.

    Lines arriving that late restate a month that reporting may already have
    closed; ``late_share`` sizes the restatement.
    """
    clean = load_star(spark, tables_dir).clean
    lag = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    late = lag > late_days
    return (
        clean.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").cast("decimal(24,2)").alias("total_sales"),
            F.count_if(late).alias("late_lines"),
            F.coalesce(F.sum(F.when(late, F.col("sales"))), F.lit(0)).cast("decimal(24,2)").alias("late_sales"),
        )
        .withColumn("late_share", reports.ratio(F.col("late_sales"), F.col("total_sales")))
        .orderBy("month")
    )

# -- star tables --------------------------------------------------------------


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_star(spark, tables_dir).star.dim_date


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_star(spark, tables_dir).star.dim_customer


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_star(spark, tables_dir).star.dim_product


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_star(spark, tables_dir).star.dim_location


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_star(spark, tables_dir).star.fact_sales


def enriched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.enrich(load_star(spark, tables_dir).star)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row defect counters and table sizes of the ETL run."""
    build = load_star(spark, tables_dir)
    return quality_report_of(build)


def quality_report_of(build) -> DataFrame:
    star = build.star
    sizes = (
        star.fact_sales.agg(F.count(F.lit(1)).alias("final_fact_rows"))
        .crossJoin(star.dim_customer.agg(F.count(F.lit(1)).alias("unique_customers")))
        .crossJoin(star.dim_product.agg(F.count(F.lit(1)).alias("unique_products")))
        .crossJoin(star.dim_location.agg(F.count(F.lit(1)).alias("unique_locations")))
        .crossJoin(star.dim_date.agg(F.count(F.lit(1)).alias("date_dimension_rows")))
    )
    return cleaning.quality_counters(build.firsts).crossJoin(sizes)


# -- reports ------------------------------------------------------------------


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_sales(load_star(spark, tables_dir).star)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_performance(load_star(spark, tables_dir).star)


def customer_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_performance(load_star(spark, tables_dir).star)


def region_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_performance(load_star(spark, tables_dir).star)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_sales(load_star(spark, tables_dir).star)


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_growth(load_star(spark, tables_dir).star)


def running_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.running_sales(load_star(spark, tables_dir).star)


def category_region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_region_sales(load_star(spark, tables_dir).star)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_per_category(load_star(spark, tables_dir).star)


def top_products_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_by_name(load_star(spark, tables_dir).star)


def region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_sales(load_star(spark, tables_dir).star)


def customer_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_contribution(load_star(spark, tables_dir).star)


def ship_mode_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ship_mode_sales(load_star(spark, tables_dir).star)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(load_star(spark, tables_dir).star)


# -- dashboard measures -------------------------------------------------------


def sliced_fact(spark: SparkSession, tables_dir: str, slicers: measures.Slicers | None = None) -> DataFrame:
    return measures.slice_star(load_star(spark, tables_dir).star, slicers)


def kpi_cards(spark: SparkSession, tables_dir: str, slicers: measures.Slicers | None = None) -> DataFrame:
    return measures.kpi_cards(load_star(spark, tables_dir).star, slicers)


def previous_month_sales(spark: SparkSession, tables_dir: str, slicers: measures.Slicers | None = None) -> DataFrame:
    return measures.previous_month_sales(load_star(spark, tables_dir).star, slicers)


def product_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.product_sales_share(load_star(spark, tables_dir).star)


def measures_by_grouping(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """All sales measures by year, month, region, segment and category, or as chosen."""
    return measures.measures_by_grouping(load_star(spark, tables_dir).star, **choices)


def executive_overview(spark: SparkSession, tables_dir: str, slicers: measures.Slicers | None = None) -> DataFrame:
    return measures.executive_overview(load_star(spark, tables_dir).star, slicers)


def product_overview(spark: SparkSession, tables_dir: str, slicers: measures.Slicers | None = None) -> DataFrame:
    return measures.product_overview(load_star(spark, tables_dir).star, slicers)


def customer_region_overview(
    spark: SparkSession, tables_dir: str, slicers: measures.Slicers | None = None
) -> DataFrame:
    return measures.customer_region_overview(load_star(spark, tables_dir).star, slicers)


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.executive_summary(load_star(spark, tables_dir).star)


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.approx_monthly_customers(load_star(spark, tables_dir).star)


def approx_sales_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.approx_sales_percentiles(load_star(spark, tables_dir).star)


def approx_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.heavy_customers(load_star(spark, tables_dir).star)


# -- forecasting ----------------------------------------------------------------


def daily_sales_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.daily_sales_series(load_star(spark, tables_dir).star.fact_sales)


def forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.forecast_features(load_star(spark, tables_dir).star.fact_sales)


def forecast_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = forecasting.forecast_features(load_star(spark, tables_dir).star.fact_sales)
    return forecasting.chronological_split(features).select("order_date", "sales", "is_test")



def run_forecast_backtest(fact: DataFrame, out_dir: str | None = None, **params) -> dict[str, DataFrame]:
    """Backtest the boosted-tree forecaster of total daily sales.

    Writes ``sales_forecast`` and ``forecast_metrics`` under ``out_dir`` when
    given. The least leaf size is chosen on the training days. The split rows
    are checkpointed so the 400 training rounds read materialised rows; fewer
    than 36 series days raise ``ValueError``.
    """
    split = forecasting.chronological_split(forecasting.forecast_features(fact)).checkpoint(eager=True)
    leaf = forecasting.choose_leaf_share(split.where("not is_test"))
    forecast = forecasting.backtest(split, label="sales", **{"minWeightFractionPerNode": leaf, **params}).checkpoint(eager=True)
    metrics = forecasting.forecast_metrics(forecast, "sales")
    if out_dir is not None:
        forecast.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/sales_forecast")
        metrics.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/forecast_metrics")
    return {"forecast": forecast, "metrics": metrics}


def _written_backtest(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The backtest of the star's fact, written once per star build and shared by the forecast jobs."""
    build = load_star(spark, tables_dir)
    if build.backtest is None:
        build.backtest = run_forecast_backtest(build.star.fact_sales, scratch_path(spark, "forecast"))
    return build.backtest


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day-ahead backtest rows: order_date, sales, predicted_sales, absolute_error."""
    return _written_backtest(spark, tables_dir)["forecast"]


def forecast_overview(spark: SparkSession, tables_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Forecast page: test rows, actual and forecast sales, MAE and RMSE over a period."""
    forecast = _written_backtest(spark, tables_dir)["forecast"]
    return forecasting.forecast_overview(forecast, start_date, end_date)


def sales_forecast_ahead(spark: SparkSession, tables_dir: str, days: int = 30, **params) -> DataFrame:
    """Forecast of total daily sales for the days after the last order date, as written to its table."""
    ahead = forecasting.forecast_ahead(load_star(spark, tables_dir).star.fact_sales, days, **params)
    return store(ahead, output_path(spark, "sales-forecast-ahead", tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and value scores of every customer."""
    return reports.customer_rfm_scores(load_star(spark, tables_dir).star)


def shipping_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days orders wait for shipping, per ship mode."""
    return reports.shipping_times(load_star(spark, tables_dir).clean)


def discount_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What discounts cost: sales, profit and losses per category and discount."""
    build = load_star(spark, tables_dir)
    return reports.discount_profitability(build.clean, build.raw)


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together in the same orders."""
    return reports.product_affinity(load_star(spark, tables_dir).star)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests as an oracle.
# ---------------------------------------------------------------------------

ARRIVAL_LAG_PROFILE_SQL = (
    "WITH "
    + STAR_SQL
    + " SELECT CAST(CAST(ingested_at AS DATE) - order_date AS INTEGER) AS lag_days, count(*) AS lines, "
    "CAST(sum(sales) AS DECIMAL(24,2)) AS sales FROM clean GROUP BY 1"
)

QUALITY_REPORT_SQL = (
    "WITH "
    + STAR_SQL
    + " SELECT (SELECT count(*) FROM p) AS source_rows, (SELECT count(*) FROM p) - (SELECT count(*) FROM f) "
    "AS duplicate_rows_removed, (SELECT count(*) FROM f WHERE "
    + " OR ".join(f"{c} IS NULL" for c in cleaning.REQUIRED_FIELDS)
    + ") AS rows_with_required_fields_missing, (SELECT count(*) FROM f WHERE sales < 0) AS invalid_sales_rows, "
    "(SELECT count(*) FROM f WHERE order_date IS NULL) AS invalid_order_dates, (SELECT count(*) FROM fact) "
    "AS final_fact_rows, (SELECT count(*) FROM cust) AS unique_customers, (SELECT count(*) FROM prod) AS "
    "unique_products, (SELECT count(*) FROM loc) AS unique_locations, (SELECT count(*) FROM dd) AS date_dimension_rows"
)

LATE_LINE_IMPACT_SQL = (
    "WITH "
    + STAR_SQL
    + ", l AS (SELECT strftime(order_date, '%Y-%m') AS month, sales, "
    "CAST(ingested_at AS DATE) - order_date > 30 AS late FROM clean) "
    "SELECT month, count(*) AS lines, CAST(sum(sales) AS DECIMAL(24,2)) AS total_sales, "
    "count(*) FILTER (WHERE late) AS late_lines, CAST(coalesce(sum(sales) FILTER (WHERE late), 0) AS DECIMAL(24,2)) AS late_sales, "
    "CASE WHEN sum(sales) <> 0 THEN CAST(CAST(coalesce(sum(sales) FILTER (WHERE late), 0) AS DECIMAL(24,2)) AS DOUBLE) / "
    "CAST(CAST(sum(sales) AS DECIMAL(24,2)) AS DOUBLE) END AS late_share FROM l GROUP BY 1"
)
