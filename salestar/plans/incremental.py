"""Incremental star load: merge arriving drop files into the star in arrival order.

State lives in path-based Parquet tables under ``state_dir``, each but ``seen``
split into ``run=<n>`` folders:

* ``applied``  -- files applied by the run (src_file, ingested_at);
* ``seen``     -- every row_id met so far, valid or not (``salestar.operators.key_history``);
* ``dim_*``    -- new dimension rows (existing rows keep their keys and first-seen attributes);
* ``fact``     -- new facts;
* ``_runs``    -- one marker per finished run, written last.

A run takes the next pending files in ascending (ingested_at, src_file),
finds the first line of each row_id group among them (minimum source order),
drops groups whose row_id was seen in an earlier run, and appends what is
new. Because files are taken in source order, this gives exactly the star a
single build over all lines would give, whatever the number of runs.

A run writes only into its own ``run=<n>`` folders (overwrite mode) and reads
only finished runs, so a run interrupted before its marker is simply redone
by the next call: no file is applied twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.functions.calendar import calendar_columns
from salestar.operators.cleaning import clean_lines_with_order, first_parsed_lines
from salestar.operators.key_history import add_keys, read_keys
from salestar.operators.keys import assign_dense_keys
from salestar.operators.lookup import new_keys_only
from salestar.operators.modeling import FACT_COLS, FACT_SALES_SQL, LOCATION_COLS, first_seen, fact_sales, observed_dates
from salestar.session import checkpoint_dir, materialize, path_exists, scratch_path
from salestar.sources.star_io import STAR_SCHEMAS
from salestar.sources.tables import SOURCE_ORDER, read_order_lines_raw

_ORDER_FIELDS = [
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
]

SEEN_SCHEMA = T.StructType([T.StructField("row_id", T.LongType())])

STATE_SCHEMAS = {
    "applied": T.StructType([T.StructField("src_file", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType())]),
    "dim_customer": T.StructType(STAR_SCHEMAS["dim_customer"].fields + _ORDER_FIELDS),
    "dim_product": T.StructType(STAR_SCHEMAS["dim_product"].fields + _ORDER_FIELDS),
    "dim_location": T.StructType(STAR_SCHEMAS["dim_location"].fields + _ORDER_FIELDS),
    "dim_date": STAR_SCHEMAS["dim_date"],
    "fact": STAR_SCHEMAS["fact_sales"],
}


def _run_path(state_dir: str, name: str, run: int | None = None) -> str:
    base = f"{state_dir.rstrip('/')}/{name}"
    return base if run is None else f"{base}/run={run}"


def finished_runs(spark: SparkSession, state_dir: str) -> list[int]:
    path = _run_path(state_dir, "_runs")
    if not path_exists(spark, path):
        return []
    runs = spark.read.schema("marker int, run int").option("basePath", path).parquet(path)
    return sorted(r["run"] for r in runs.select("run").distinct().collect())


def read_state(spark: SparkSession, state_dir: str, name: str, runs: list[int]) -> DataFrame:
    """Rows of a state table from finished runs."""
    schema = T.StructType(STATE_SCHEMAS[name].fields + [T.StructField("run", T.IntegerType())])
    path = _run_path(state_dir, name)
    if not runs or not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("run")
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    return rows.where(F.col("run").isin(runs)).drop("run")


def _new_dimension_rows(
    clean: DataFrame, existing: DataFrame, keys: list[str], attrs: list[str], key_col: str
) -> DataFrame:
    """First-seen rows of natural keys not yet in the dimension, numbered after its largest key."""
    seen = first_seen(clean, keys, attrs)
    cond = reduce(lambda a, b: a & b, [seen[k].eqNullSafe(existing[k]) for k in keys])
    fresh = seen.join(existing, cond, "left_anti")
    start = (existing.agg(F.max(key_col)).first()[0] or 0) + 1
    keyed = assign_dense_keys(fresh, SOURCE_ORDER, key_col, start=start)
    return keyed.select(key_col, *keys, *attrs, *SOURCE_ORDER)


def apply_next_files(raw: DataFrame, state_dir: str, max_files: int | None = None) -> int:
    """Apply the next pending drop files (at most ``max_files``); returns how many were applied."""
    spark = raw.sparkSession
    checkpoint_dir(spark)
    runs = finished_runs(spark, state_dir)
    run = (max(runs) + 1) if runs else 0
    applied = read_state(spark, state_dir, "applied", runs)
    files = raw.select("src_file", "ingested_at").distinct().join(applied.select("src_file"), "src_file", "left_anti")
    ordered = files.orderBy("ingested_at", "src_file")
    if max_files is not None:
        ordered = ordered.limit(max_files)
    batch_files = materialize(ordered, "incremental-files")
    n = batch_files.count()
    if n == 0:
        return 0

    # The run's files are contiguous in arrival order: the ingested_at range lets the scan skip
    # row groups by their statistics; the semi-join keeps exactly the run's files.
    lo, hi = batch_files.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    window = raw.where(F.col("ingested_at").between(F.lit(lo), F.lit(hi)))
    run_files = batch_files.select("src_file")
    lines = window.join(run_files, "src_file", "left_semi")
    firsts = materialize(first_parsed_lines(lines), "incremental-first-lines")
    seen = read_keys(spark, _run_path(state_dir, "seen"), run, SEEN_SCHEMA)
    new_groups = materialize(
        new_keys_only(firsts.where(F.col("row_id").isNotNull()), seen, ["row_id"]), "incremental-new-groups"
    )
    clean = clean_lines_with_order(new_groups)

    customers_old = read_state(spark, state_dir, "dim_customer", runs)
    products_old = read_state(spark, state_dir, "dim_product", runs)
    locations_old = read_state(spark, state_dir, "dim_location", runs)
    dates_old = read_state(spark, state_dir, "dim_date", runs)
    customers_new = _new_dimension_rows(clean, customers_old, ["customer_id"], ["customer_name", "segment"], "customer_key")
    products_new = _new_dimension_rows(
        clean, products_old, ["product_id"], ["product_name", "category", "sub_category"], "product_key"
    )
    locations_new = _new_dimension_rows(clean, locations_old, LOCATION_COLS, [], "location_key")
    dates_new = (
        observed_dates(clean)
        .join(dates_old.select("full_date"), "full_date", "left_anti")
        .select(*calendar_columns(F.col("full_date")))
    )

    writes = {
        "dim_customer": customers_new,
        "dim_product": products_new,
        "dim_location": locations_new,
        "dim_date": dates_new,
    }
    for name, df in writes.items():
        df.select(*STATE_SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(_run_path(state_dir, name, run))
    customers = customers_old.unionByName(read_state_one(spark, state_dir, "dim_customer", run))
    products = products_old.unionByName(read_state_one(spark, state_dir, "dim_product", run))
    locations = locations_old.unionByName(read_state_one(spark, state_dir, "dim_location", run))
    facts = fact_sales(clean, customers, products, locations).select(*FACT_COLS)
    facts.write.mode("overwrite").parquet(_run_path(state_dir, "fact", run))
    # Row ids of the run that were seen before are already in the history; the new groups add the rest.
    add_keys(new_groups.select("row_id"), _run_path(state_dir, "seen"), run)
    batch_files.write.mode("overwrite").parquet(_run_path(state_dir, "applied", run))
    spark.createDataFrame([(1,)], "marker int").write.mode("overwrite").parquet(_run_path(state_dir, "_runs", run))
    return n


def read_state_one(spark: SparkSession, state_dir: str, name: str, run: int) -> DataFrame:
    return spark.read.schema(STATE_SCHEMAS[name]).parquet(_run_path(state_dir, name, run))


def run_incremental_load(raw: DataFrame, state_dir: str, files_per_run: int | None = None) -> int:
    """Apply runs until no file is pending; returns the number of runs made."""
    runs = 0
    while apply_next_files(raw, state_dir, files_per_run):
        runs += 1
    return runs


def current_star(spark: SparkSession, state_dir: str) -> dict[str, DataFrame]:
    """The star as of the last finished run."""
    runs = finished_runs(spark, state_dir)
    return {
        "dim_date": read_state(spark, state_dir, "dim_date", runs),
        "dim_customer": read_state(spark, state_dir, "dim_customer", runs).select(*STAR_SCHEMAS["dim_customer"].fieldNames()),
        "dim_product": read_state(spark, state_dir, "dim_product", runs).select(*STAR_SCHEMAS["dim_product"].fieldNames()),
        "dim_location": read_state(spark, state_dir, "dim_location", runs).select(*STAR_SCHEMAS["dim_location"].fieldNames()),
        "fact_sales": read_state(spark, state_dir, "fact", runs),
    }


def incremental_star_load(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Apply the drop files of order_lines_raw in about ``runs`` runs; return the final fact."""
    raw = read_order_lines_raw(spark, tables_dir)
    n_files = raw.select("src_file").distinct().count()
    state_dir = scratch_path(spark, "incremental")
    run_incremental_load(raw, state_dir, files_per_run=max(1, -(-n_files // runs)))
    return current_star(spark, state_dir)["fact_sales"]


# Reference SQL (DuckDB): the final fact equals the one-shot build's fact.
INCREMENTAL_STAR_LOAD_SQL = FACT_SALES_SQL
