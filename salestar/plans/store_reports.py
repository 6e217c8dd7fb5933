"""Store-chain jobs over a tables folder (store_txns, store_products, store_branches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.operators import forecasting, stores
from salestar.session import checkpoint_dir, input_fingerprint, output_path, scratch_path, store
from salestar.sources.tables import read_store_tables, table_path


_FACTS: dict[tuple, DataFrame] = {}


def load_store_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated, attributed store fact, written once per application and input."""
    inputs = [table_path(tables_dir, n) for n in ("store_txns", "store_products", "store_branches")]
    key = (spark.sparkContext.applicationId, *[(p, input_fingerprint(spark, p)) for p in inputs])
    if key not in _FACTS:
        _FACTS[key] = store(stores.store_fact(*read_store_tables(spark, tables_dir)), output_path(spark, "store-fact", tables_dir))
    return _FACTS[key]


def store_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store fact as written."""
    return load_store_fact(spark, tables_dir)


def store_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.store_kpis(load_store_fact(spark, tables_dir))


def store_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.store_monthly_trend(load_store_fact(spark, tables_dir))


def store_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.store_category_revenue(load_store_fact(spark, tables_dir))


def top_store_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.top_store_products(load_store_fact(spark, tables_dir))


def product_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.product_profitability(load_store_fact(spark, tables_dir))


def product_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.product_monthly_trend(load_store_fact(spark, tables_dir))


def category_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.category_contribution(load_store_fact(spark, tables_dir))


def store_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.store_performance(load_store_fact(spark, tables_dir))


def store_region_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.store_region_comparison(load_store_fact(spark, tables_dir))


def store_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.store_quality_report(*read_store_tables(spark, tables_dir))


def product_daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.product_daily_units(load_store_fact(spark, tables_dir))


def product_demand_backtest_tables(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, **params
) -> dict[str, DataFrame]:
    """Pooled boosted-tree backtest of daily units per product.

    Returns ``forecast`` (one row per product and test date), ``gaps`` (per
    product actual vs predicted units and mean absolute error) and
    ``metrics`` (pooled mae, rmse, test_rows), and writes them under
    ``out_dir`` when given. The feature table is checkpointed so the many
    training passes read materialised rows.
    """
    checkpoint_dir(spark)
    features = stores.product_demand_features(load_store_fact(spark, tables_dir))
    split = stores.shared_holdout(features).checkpoint(eager=True)
    forecast = forecasting.backtest(split, label="units", keys=("product_id",), **params).checkpoint(eager=True)
    gaps = forecast.groupBy("product_id").agg(
        F.sum("units").alias("actual_units"),
        F.sum("predicted_units").alias("predicted_units"),
        (F.sum("predicted_units") - F.sum("units")).alias("gap"),
        F.avg("absolute_error").alias("mae"),
    )
    tables = {"forecast": forecast, "gaps": gaps, "metrics": forecasting.forecast_metrics(forecast, "units")}
    if out_dir is not None:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/demand_{name}")
    return tables


def product_demand_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted daily units per product on the shared holdout."""
    return product_demand_backtest_tables(spark, tables_dir, scratch_path(spark, "demand"))["forecast"]
