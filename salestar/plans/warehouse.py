"""Warehouse jobs: write the star, dashboard extracts, validated loads, audit, layout, views, JDBC.

Jobs that write take an explicit output folder. The ``(spark, tables_dir)``
entry points write below the shared folder of ``spark.checkpoint.dir``, where a
rerun for the same input overwrites its star and extracts.
"""

from __future__ import annotations

import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.functions.calendar import key_to_date
from salestar.operators import quality, reports
from salestar.operators.keys import assign_dense_keys
from salestar.operators.modeling import STAR_SQL, Star
from salestar.plans.order_reports import quality_report_of
from salestar.plans.star import StarBuild, build_star_from_raw, load_star
from salestar.session import materialize, output_path, scratch_path
from salestar.sources.csv_files import read_quoted_order_csv
from salestar.sources.star_io import (
    STAR_SCHEMAS,
    STAR_TABLES,
    conform,
    read_curated,
    read_star_tables,
    write_star,
)
from salestar.sources.tables import SOURCE_ORDER

AUDIT_EVENT = "FACT_INSERT"
AUDIT_DETAILS = "Sales fact inserted by ETL/load process"

OUTPUT_TABLES = STAR_TABLES + ["data_quality_report"]


def _row_counts(spark: SparkSession, frames: dict[str, DataFrame], name_col: str) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(name_col), "rows") for n, df in frames.items()]
    return reduce(DataFrame.unionByName, counts)


# -- star ETL -----------------------------------------------------------------


def run_star_etl(build: StarBuild, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite the five star tables and the quality report under ``out_dir``.

    Returns (table_name, rows) counted on the written tables.
    """
    spark = build.raw.sparkSession
    tables = dict(build.star.tables())
    tables["data_quality_report"] = quality_report_of(build)
    write_star(tables, out_dir, fmt)
    written = {n: read_curated(spark, f"{out_dir.rstrip('/')}/{n}", n, fmt) for n in OUTPUT_TABLES}
    return _row_counts(spark, written, "table_name")


def star_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines to the written star and quality report; one row per written table."""
    return run_star_etl(load_star(spark, tables_dir), output_path(spark, "star", tables_dir))


def csv_path_etl(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Order-line CSV files below ``path`` to the written star and quality report under ``out_dir``.

    Lines count in order of file name and position. Returns the written fact with
    its written dimensions, one row per fact. No file, or a missing column, fails
    the job before anything is written.
    """
    raw = read_quoted_order_csv(spark, path).withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    run_star_etl(build_star_from_raw(raw), out_dir).collect()
    star = curated_star(spark, out_dir)
    facts = star.fact_sales.join(star.dim_customer, "customer_key").join(star.dim_product, "product_key").join(star.dim_location, "location_key")
    dated = facts.withColumns({"order_date": key_to_date(F.col("order_date_key")), "ship_date": key_to_date(F.col("ship_date_key"))})
    columns = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_key", "customer_id", "customer_name", "segment"]
    columns += ["product_key", "product_id", "product_name", "category", "sub_category"]
    return dated.select(*columns, "location_key", "country", "city", "state", "postal_code", "region", "sales")


# -- dashboard extracts ---------------------------------------------------------


def curated_star(spark: SparkSession, star_dir: str) -> Star:
    """The star as read back from written tables, with declared types."""
    t = read_star_tables(spark, star_dir)
    return Star(t["dim_date"], t["dim_customer"], t["dim_product"], t["dim_location"], t["fact_sales"])


def write_bi_extracts(star: Star, out_dir: str) -> DataFrame:
    """Overwrite the four dashboard extracts as headered CSV folders; one summary row per extract."""
    spark = star.fact_sales.sparkSession
    extracts = {
        "bi_monthly_sales": reports.monthly_sales(star),
        "bi_product_performance": reports.product_performance(star),
        "bi_customer_performance": reports.customer_performance(star).drop("last_order_date"),
        "bi_region_performance": reports.region_performance(star),
    }
    summaries = []
    for name, df in extracts.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
        back = spark.read.schema(df.schema).options(header=True, escape='"', multiLine=True).csv(path)
        summaries.append(
            back.agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"),
            ).select(F.lit(name).alias("extract"), "rows", "total_sales")
        )
    return reduce(DataFrame.unionByName, summaries)


def bi_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the star, read it back typed, write the four extracts."""
    base = output_path(spark, "bi", tables_dir)
    run_star_etl(load_star(spark, tables_dir), f"{base}/star").collect()
    return write_bi_extracts(curated_star(spark, f"{base}/star"), f"{base}/extracts")


# -- validated warehouse load -----------------------------------------------------

WAREHOUSE_TABLES = STAR_TABLES + ["etl_audit"]

# Warehouse tables: the star's schemas, with the fact's surrogate sales_key first.
WAREHOUSE_SCHEMAS = dict(STAR_SCHEMAS)
WAREHOUSE_SCHEMAS["fact_sales"] = T.StructType(
    [T.StructField("sales_key", T.LongType())] + STAR_SCHEMAS["fact_sales"].fields
)


LOADS = "load_id string, batch string, last_sales_key bigint"


def _ddl(name: str, schemas: dict = STAR_SCHEMAS) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas[name].fields)


def create_warehouse(spark: SparkSession, database: str, location: str) -> None:
    """Create the warehouse database, its six Parquet tables and the list of finished loads if absent.

    Rows carry the id of their load. They count only once the load is listed,
    which is the last thing that a load writes. The list also has the last
    sales_key given so far, and the name of a batch that must not be loaded twice.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    columns = {name: f"{_ddl(name, WAREHOUSE_SCHEMAS)}, load_id string" for name in WAREHOUSE_TABLES}
    for name, ddl in {**columns, "loads": LOADS}.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet LOCATION '{location.rstrip('/')}/{name}'")


def read_warehouse(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The rows that finished loads have written to a warehouse table."""
    return spark.table(f"{database}.{name}").join(spark.table(f"{database}.loads"), "load_id", "left_semi").drop("load_id")


def last_sales_key(spark: SparkSession, database: str) -> int:
    """The largest sales_key that finished loads have given, 0 before the first."""
    return spark.table(f"{database}.loads").agg(F.max("last_sales_key")).first()[0] or 0


def audit_rows(facts_with_keys: DataFrame) -> DataFrame:
    """One FACT_INSERT event per inserted fact; audit_id is the fact's sales_key.

    ``current_timestamp()`` is evaluated once per query, so every row of one
    load carries the same event time.
    """
    return facts_with_keys.select(
        F.col("sales_key").alias("audit_id"),
        "row_id",
        F.lit(AUDIT_EVENT).alias("event_type"),
        F.current_timestamp().alias("event_time"),
        F.lit(AUDIT_DETAILS).alias("details"),
    )


def load_warehouse(star: Star, database: str, location: str) -> DataFrame:
    """Validate new rows, alone and against the existing ones, then append dimensions, facts (new sales_key) and audit rows.

    Any violation -- including a row_id already loaded -- refuses the whole
    load before anything is written. A load that stops half-way leaves nothing
    that ``read_warehouse`` shows, and can be repeated. Returns (table_name,
    status, rows_written, violations).
    """
    spark = star.fact_sales.sparkSession
    create_warehouse(spark, database, location)
    existing = {n: read_warehouse(spark, database, n) for n in WAREHOUSE_TABLES}
    new = star.tables()
    checked = {n: conform(new[n], STAR_SCHEMAS[n]) for n in STAR_TABLES}
    found = {r["table_name"]: int(r["violations"]) for r in quality.new_row_violations(existing, checked).collect()}
    violations = {n: found.get(n, 0) for n in STAR_TABLES}
    violations["etl_audit"] = 0
    if any(violations.values()):
        rows = [(n, "refused", 0, violations[n]) for n in WAREHOUSE_TABLES]
        return spark.createDataFrame(rows, "table_name string, status string, rows_written bigint, violations bigint")

    load_id = F.lit(uuid.uuid4().hex).alias("load_id")
    max_key = last_sales_key(spark, database)
    ordered = star.fact_with_order if star.fact_with_order is not None else star.fact_sales
    keyed = materialize(assign_dense_keys(ordered, SOURCE_ORDER, "sales_key", start=max_key + 1), "keyed-facts")
    frames = {n: conform(new[n], STAR_SCHEMAS[n]) for n in ["dim_date", "dim_customer", "dim_product", "dim_location"]}
    frames["fact_sales"] = conform(keyed, WAREHOUSE_SCHEMAS["fact_sales"])
    frames["etl_audit"] = conform(audit_rows(keyed), STAR_SCHEMAS["etl_audit"])
    written = {name: frame.count() for name, frame in frames.items()}
    for name, frame in frames.items():
        frame.select("*", load_id).write.insertInto(f"{database}.{name}")
    finished = spark.range(1).select(load_id, F.lit(None).cast("string"), F.lit(max_key + written["fact_sales"]))
    finished.write.insertInto(f"{database}.loads")
    rows = [(n, "loaded", written[n], 0) for n in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, status string, rows_written bigint, violations bigint")


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star of ``tables_dir`` into a new, empty warehouse."""
    database = f"retail_{uuid.uuid4().hex[:10]}"
    return load_warehouse(load_star(spark, tables_dir).star, database, scratch_path(spark, "warehouse"))


def append_audit_log(star: Star, audit_path: str) -> DataFrame:
    """Number facts 1..n in source order and append their FACT_INSERT events to ``audit_path``."""
    spark = star.fact_sales.sparkSession
    ordered = star.fact_with_order if star.fact_with_order is not None else star.fact_sales
    keyed = assign_dense_keys(ordered, SOURCE_ORDER, "sales_key")
    conform(audit_rows(keyed), STAR_SCHEMAS["etl_audit"]).write.mode("append").parquet(audit_path)
    return read_curated(spark, audit_path, "etl_audit")


def load_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of loading the fact into an empty warehouse."""
    return append_audit_log(load_star(spark, tables_dir).star, scratch_path(spark, "etl_audit"))


# -- constraint checks as queries --------------------------------------------------


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_violations(load_star(spark, tables_dir).star.tables())


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_violations(load_star(spark, tables_dir).star.tables())


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_keys(load_star(spark, tables_dir).star.tables())


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.domain_violations(load_star(spark, tables_dir).star.tables())


# -- clustered layout -----------------------------------------------------------------


#: Columns that filters look up by value, whatever the sort order.
LOOKUP_COLUMNS = ["customer_key", "product_key", "location_key", "order_id"]
_ROW_GROUP_BYTES = 16 << 20


def write_clustered_fact(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by order month, sorted within files by date, customer and product.

    Small row groups with a Bloom filter for each of ``LOOKUP_COLUMNS`` let a
    reader skip those without the customer, product, place or order it wants.

    Rows are range-partitioned in that order first, so a busy month, day or
    customer is spread over several tasks, and each task writes its months'
    files in sorted order.
    """
    month = F.format_string(
        "%04d-%02d",
        (F.col("order_date_key") / 10000).cast("int"),
        (F.col("order_date_key") / 100).cast("int") % 100,
    )
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in LOOKUP_COLUMNS} | {"parquet.block.size": str(_ROW_GROUP_BYTES)}
    n_parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        fact.withColumn("order_month", month)
        .repartitionByRange(n_parts, "order_month", "order_date_key", "customer_key", "product_key", "row_id")
        .sortWithinPartitions("order_month", "order_date_key", "customer_key", "product_key")
        .write.mode("overwrite")
        .partitionBy("order_month")
        .options(**options)
        .parquet(path)
    )


def read_clustered_fact(spark: SparkSession, path: str, start_key: int | None = None, end_key: int | None = None) -> DataFrame:
    """Read the clustered fact; a date-key range also bounds order_month so only its months are read."""
    schema = "order_month string, " + _ddl("fact_sales")
    df = spark.read.schema(schema).parquet(path)
    if start_key is not None:
        df = df.where(
            (F.col("order_month") >= F.lit(f"{start_key // 10000:04d}-{start_key // 100 % 100:02d}"))
            & (F.col("order_date_key") >= start_key)
        )
    if end_key is not None:
        df = df.where(
            (F.col("order_month") <= F.lit(f"{end_key // 10000:04d}-{end_key // 100 % 100:02d}"))
            & (F.col("order_date_key") <= end_key)
        )
    return df.select("order_month", *STAR_SCHEMAS["fact_sales"].fieldNames())


def clustered_fact_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "fact_by_month")
    write_clustered_fact(load_star(spark, tables_dir).star.fact_sales, path)
    return read_clustered_fact(spark, path)


# -- views ---------------------------------------------------------------------------


def register_views(star: Star) -> dict[str, DataFrame]:
    """Register the star tables and the four standard reports as temporary views."""
    views = dict(star.tables())
    views["v_sales_daily"] = reports.daily_sales(star)
    views["v_product_performance"] = reports.product_performance(star)
    views["v_customer_performance"] = reports.customer_performance(star)
    views["v_region_performance"] = reports.region_performance(star)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the views and count each one's rows through SQL."""
    views = register_views(load_star(spark, tables_dir).star)
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}") for n in views]
    return reduce(DataFrame.unionByName, counts)


# -- JDBC export -----------------------------------------------------------------------


def export_jdbc(
    star: Star,
    url: str | None,
    properties: dict[str, str] | None = None,
    schema: str = "retail",
    batch_size: int = 10000,
    num_partitions: int = 8,
) -> DataFrame:
    """Add the rows of the five star tables that ``schema`` of a JDBC database lacks, dimensions before the fact.

    Rows go to staging tables first. When all are there, one transaction adds
    those whose key is new to the target tables. So a task or a whole export that
    is stopped and repeated leaves every row once, and no other reader sees half
    of it. Missing connection settings fail before any write. Returns
    (table_name, rows) read back from the database.
    """
    if not url:
        raise ValueError("JDBC export needs a connection URL")
    spark = star.fact_sales.sparkSession
    props = dict(properties or {})
    run = uuid.uuid4().hex[:8]
    staged = {name: f"{schema}.{name}_{run}" for name in STAR_TABLES}
    merges = []
    try:
        for name, stage in staged.items():
            frame = conform(star.tables()[name], STAR_SCHEMAS[name])
            frame.limit(0).write.mode("append").jdbc(url, f"{schema}.{name}", properties=props)  # creates an absent table
            stage_rows(frame, url, stage, props, batch_size, num_partitions)
            merges.append(_merge_sql(spark, url, f"{schema}.{name}", stage, frame.columns))
        _run_sql(spark, url, props, merges)
    finally:
        _run_sql(spark, url, props, [f"DROP TABLE {stage}" for stage in staged.values()], missing_ok=True)
    counts = [
        spark.read.jdbc(url, f"{schema}.{name}", properties=props)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def stage_rows(frame: DataFrame, url: str, table: str, props: dict[str, str], batch_size: int, num_partitions: int) -> None:
    """Write ``frame`` to a new table; fails if a repeated task has left rows twice."""
    writer = frame.write.mode("overwrite").option("batchsize", batch_size).option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=props)
    written, wanted = frame.sparkSession.read.jdbc(url, table, properties=props).count(), frame.count()
    if written != wanted:
        raise RuntimeError(f"{table} has {written} rows instead of {wanted}; repeat the export")


def _merge_sql(spark: SparkSession, url: str, table: str, stage: str, columns: list[str]) -> str:
    """Adds the staged rows whose key, the first column, is new."""
    names = [spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(c) for c in columns]
    listed, key = ", ".join(names), names[0]
    return f"INSERT INTO {table} ({listed}) SELECT {listed} FROM {stage} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})"


def _run_sql(spark: SparkSession, url: str, props: dict[str, str], statements: list[str], missing_ok: bool = False) -> None:
    """Run statements on one connection: all or none, or, with ``missing_ok``, each on its own as far as possible."""
    jvm = spark._jvm
    settings = jvm.java.util.Properties()
    for key, value in props.items():
        settings.setProperty(key, value)
    if "driver" in props:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(props["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(missing_ok)
        for sql in statements:
            try:
                connection.createStatement().execute(sql)
            except Py4JJavaError:
                if not missing_ok:
                    connection.rollback()
                    raise
        if not missing_ok:
            connection.commit()
    finally:
        connection.close()


def jdbc_export(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Export the star of ``tables_dir`` over JDBC.

    Connection settings come from the arguments, else from the session
    settings ``salestar.jdbc.url``, ``salestar.jdbc.user``,
    ``salestar.jdbc.password`` and ``salestar.jdbc.driver``; without a URL the
    job fails before building or writing anything.
    """
    url = url or spark.conf.get("salestar.jdbc.url", None)
    if not url:
        raise ValueError("JDBC export needs a connection URL (argument or salestar.jdbc.url)")
    props = dict(properties or {})
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"salestar.jdbc.{key}", None)
        if value and key not in props:
            props[key] = value
    return export_jdbc(load_star(spark, tables_dir).star, url, props)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    schema: str = "retail") -> DataFrame:
    """Read one exported table back with its declared types."""
    return conform(spark.read.jdbc(url, f"{schema}.{name}", properties=dict(properties or {})), STAR_SCHEMAS[name])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests as an oracle.
# ---------------------------------------------------------------------------

_STAR_COUNTS = (
    "SELECT 'dim_date' AS table_name, count(*) AS rows FROM dd UNION ALL SELECT 'dim_customer', count(*) FROM cust "
    "UNION ALL SELECT 'dim_product', count(*) FROM prod UNION ALL SELECT 'dim_location', count(*) FROM loc "
    "UNION ALL SELECT 'fact_sales', count(*) FROM fact"
)

STAR_ETL_SQL = "WITH " + STAR_SQL + " " + _STAR_COUNTS + " UNION ALL SELECT 'data_quality_report', 1"

JDBC_EXPORT_SQL = "WITH " + STAR_SQL + " " + _STAR_COUNTS

REPORT_VIEWS_SQL = (
    "WITH "
    + STAR_SQL
    + " SELECT 'dim_date' AS view_name, count(*) AS rows FROM dd UNION ALL SELECT 'dim_customer', count(*) FROM cust "
    "UNION ALL SELECT 'dim_product', count(*) FROM prod UNION ALL SELECT 'dim_location', count(*) FROM loc "
    "UNION ALL SELECT 'fact_sales', count(*) FROM fact "
    "UNION ALL SELECT 'v_sales_daily', count(DISTINCT order_date_key) FROM fact "
    "UNION ALL SELECT 'v_product_performance', count(DISTINCT product_key) FROM fact "
    "UNION ALL SELECT 'v_customer_performance', count(DISTINCT customer_key) FROM fact "
    "UNION ALL SELECT 'v_region_performance', count(*) FROM (SELECT DISTINCT l.region, l.state FROM fact f "
    "JOIN loc l USING (location_key))"
)

BI_EXTRACTS_SQL = (
    "WITH "
    + STAR_SQL
    + ", tot AS (SELECT CAST(sum(sales) AS DECIMAL(38,2)) AS t FROM fact) "
    "SELECT 'bi_monthly_sales' AS extract, (SELECT count(DISTINCT order_date_key // 100) FROM fact) AS rows, t AS total_sales FROM tot "
    "UNION ALL SELECT 'bi_product_performance', (SELECT count(DISTINCT product_key) FROM fact), t FROM tot "
    "UNION ALL SELECT 'bi_customer_performance', (SELECT count(DISTINCT customer_key) FROM fact), t FROM tot "
    "UNION ALL SELECT 'bi_region_performance', (SELECT count(*) FROM (SELECT DISTINCT l.region, l.state FROM fact f "
    "JOIN loc l USING (location_key))), t FROM tot"
)

CLUSTERED_FACT_LAYOUT_SQL = (
    "WITH "
    + STAR_SQL
    + " SELECT printf('%04d-%02d', order_date_key // 10000, order_date_key // 100 % 100) AS order_month, * FROM fact"
)
