"""Structured Streaming over arriving order-line files.

The source is a folder that drop files land in, read with the raw order-line
schema; files are taken in arrival order (``maxFilesPerTrigger``). One
``foreachBatch`` sink keeps every output current:

* ``first_lines`` -- the first line of each row_id group, valid or not, written
                     in the batch where the group first appears;
* ``per_file``    -- quality counters of the files in the batch;
* ``daily``       -- per order day: sales and line deltas and the number of
                     (day, order_id) pairs not met before;
* ``seen``, ``day_orders`` -- the row_ids (NULL included) and those pairs met so far,
                     in few folders (``salestar.operators.key_history``).

Within a batch the first line of a group is the minimum in source order; a
group already in ``first_lines`` (from an earlier batch) contributes only
duplicates. The lookup of a batch's row_ids in that history broadcasts the
batch's keys into a semi-join, so the history is scanned but not shuffled
(``salestar.operators.lookup``). Files arrive in ascending ``ingested_at``, so a line of an
earlier batch always precedes the lines of a later one in source order.

Exactly once: each batch writes only into folders named by its batch id, in
overwrite mode, and reads state only from earlier batch ids; a replayed batch
after a restart rewrites the same folders with the same rows. A batch is
visible to readers once its ``_batches`` marker exists. Progress (offsets,
commits) lives in the query's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.functions.cleaning import round_cents
from salestar.session import path_exists, store
from salestar.operators.cleaning import first_parsed_lines, is_clean, missing_required
from salestar.operators.key_history import add_keys, read_keys
from salestar.operators.lookup import new_keys_only
from salestar.sources.tables import ORDER_LINE_FIELDS, ORDER_LINES_RAW_SCHEMA

def _path(state_dir: str, name: str, batch_id: int | None = None) -> str:
    base = f"{state_dir.rstrip('/')}/{name}"
    return base if batch_id is None else f"{base}/batch_id={batch_id}"


def read_sink(spark: SparkSession, state_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of a sink table from committed batches."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    path = _path(state_dir, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    batches = _path(state_dir, "_batches")
    if path_exists(spark, batches):
        done = spark.read.schema("marker int, batch_id bigint").option("basePath", batches).parquet(batches)
        rows = rows.join(done.select("batch_id"), "batch_id", "left_semi")
    else:
        rows = rows.where(F.lit(False))
    return rows


SEEN_SCHEMA = T.StructType([T.StructField("row_id", T.LongType())])
PAIRS_SCHEMA = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("order_id", T.StringType())])


class OrderLineSink:
    """``foreachBatch`` handler that maintains the order-line sink tables under ``state_dir``."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sd = self.state_dir
        new_groups = first_parsed_lines(batch).drop("group_rows")
        if batch_id > 0:
            new_groups = new_keys_only(new_groups, read_keys(spark, _path(sd, "seen"), batch_id, SEEN_SCHEMA), ["row_id"])
        # The written lines are read back, a few columns at a time, instead of being held in memory.
        new_groups = store(new_groups, _path(sd, "first_lines", batch_id))
        add_keys(new_groups.select("row_id"), _path(sd, "seen"), batch_id)

        lines = batch.groupBy("src_file").agg(
            F.min("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("lines")
        )
        heads = new_groups.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("firsts"),
            F.count_if(missing_required()).alias("missing_required"),
            F.count_if(F.col("sales") < 0).alias("negative_sales"),
            F.count_if(F.col("order_date").isNull()).alias("bad_order_dates"),
            F.count_if(is_clean()).alias("fact_lines"),
        )
        per_file = lines.join(heads, "src_file", "left").select(
            "src_file",
            "ingested_at",
            "lines",
            (F.col("lines") - F.coalesce("firsts", F.lit(0))).alias("duplicate_lines"),
            *[
                F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                for c in ["missing_required", "negative_sales", "bad_order_dates", "fact_lines"]
            ],
        )
        per_file.write.mode("overwrite").parquet(_path(sd, "per_file", batch_id))

        clean = new_groups.where(is_clean()).select("order_date", "order_id", round_cents(F.col("sales")).alias("sales"))
        pairs = clean.select("order_date", "order_id").distinct()
        if batch_id > 0:
            pairs = new_keys_only(pairs, read_keys(spark, _path(sd, "day_orders"), batch_id, PAIRS_SCHEMA), PAIRS_SCHEMA.names)
        new_pairs = pairs.persist()
        per_day = clean.groupBy("order_date").agg(
            F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")
        )
        new_orders = new_pairs.groupBy("order_date").agg(F.count(F.lit(1)).alias("new_orders"))
        per_day.join(new_orders, "order_date", "left").select(
            "order_date", "sales", "lines", F.coalesce("new_orders", F.lit(0)).alias("new_orders")
        ).write.mode("overwrite").parquet(_path(sd, "daily", batch_id))
        add_keys(new_pairs, _path(sd, "day_orders"), batch_id)

        spark.range(1).select(F.lit(1).alias("marker")).write.mode("overwrite").parquet(_path(sd, "_batches", batch_id))
        new_pairs.unpersist()


def run_order_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    files_per_trigger: int = 1,
    timeout_s: float | None = None,
) -> None:
    """Process every file now in ``landing_dir`` (in micro-batches), then stop.

    Re-running with the same ``state_dir`` resumes from the saved progress and
    only processes files that arrived since.
    """
    stream = (
        spark.readStream.schema(ORDER_LINES_RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(OrderLineSink(state_dir))
        .option("checkpointLocation", _path(state_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"order-line stream failed: {query.exception()}")


_FIRST_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("raw_row_id", T.StringType()),
    ]
    + [
        T.StructField(
            f,
            T.DateType()
            if f in ("order_date", "ship_date")
            else T.DecimalType(38, 18)
            if f == "sales"
            else T.StringType(),
        )
        for f in ORDER_LINE_FIELDS
        if f != "row_id"
    ]
)


def current_clean_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The clean order lines as of the last committed batch."""
    firsts = read_sink(spark, state_dir, "first_lines", _FIRST_SCHEMA)
    return firsts.where(is_clean()).select(
        *[round_cents(F.col(c)).alias(c) if c == "sales" else F.col(c) for c in ORDER_LINE_FIELDS]
    )


_PER_FILE_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType())]
    + [
        T.StructField(c, T.LongType())
        for c in ["lines", "duplicate_lines", "missing_required", "negative_sales", "bad_order_dates", "fact_lines"]
    ]
)


def current_per_file_quality(spark: SparkSession, state_dir: str) -> DataFrame:
    """Quality counters per drop file as of the last committed batch."""
    rows = read_sink(spark, state_dir, "per_file", _PER_FILE_SCHEMA)
    counters = ["lines", "duplicate_lines", "missing_required", "negative_sales", "bad_order_dates", "fact_lines"]
    return rows.groupBy("src_file").agg(
        F.min("ingested_at").alias("ingested_at"), *[F.sum(c).cast("bigint").alias(c) for c in counters]
    )


_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("sales", T.DecimalType(24, 2)),
        T.StructField("lines", T.LongType()),
        T.StructField("new_orders", T.LongType()),
    ]
)


def current_daily_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per order day: total sales, distinct orders and clean lines, as of the last committed batch."""
    rows = read_sink(spark, state_dir, "daily", _DAILY_SCHEMA)
    return rows.groupBy("order_date").agg(
        F.sum("sales").cast("decimal(24,2)").alias("total_sales"),
        F.sum("new_orders").cast("bigint").alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
    )

