"""Structured Streaming of store transactions into daily revenue per store.

Transactions land as files in a folder and are read with the declared
store_txns schema. A ``foreachBatch`` sink drops transaction ids met in
earlier batches (copies of one id are identical, so which copy counts does
not matter), and writes per (order_date, store_id) deltas of revenue, profit,
units and transactions. Rows arriving after later dates simply add to their
own day. The same batch-id folder and marker scheme as the order-line stream
makes replays after a restart exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.operators.key_history import add_keys, read_keys
from salestar.operators.lookup import new_keys_only
from salestar.sources.tables import STORE_TXNS_SCHEMA
from salestar.streaming.order_stream import _path, read_sink

_SEEN = T.StructType([T.StructField("transaction_id", T.LongType())])
_DELTA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("revenue", T.DecimalType(35, 2)),
        T.StructField("profit", T.DecimalType(35, 2)),
        T.StructField("units", T.LongType()),
        T.StructField("transactions", T.LongType()),
    ]
)


def unique_transactions(batch: DataFrame) -> DataFrame:
    """One row per transaction_id.

    Ids rarely repeat, so the rows are dealt out by id first: dropping copies in each
    input file would hold nearly all its rows in memory and remove few.
    """
    return batch.repartition("transaction_id").dropDuplicates(["transaction_id"])


class StoreRevenueSink:
    """``foreachBatch`` handler keeping seen transaction ids and per-day, per-store deltas."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sd = self.state_dir
        new = unique_transactions(batch)
        if batch_id > 0:
            new = new_keys_only(new, read_keys(spark, _path(sd, "seen"), batch_id, _SEEN), ["transaction_id"])
        new = new.persist()
        q = F.col("quantity")
        new.groupBy("order_date", "store_id").agg(
            F.sum((q * F.col("unit_price")).cast("decimal(25,2)")).cast("decimal(35,2)").alias("revenue"),
            F.sum((q * (F.col("unit_price") - F.col("unit_cost"))).cast("decimal(25,2)")).cast("decimal(35,2)").alias("profit"),
            F.sum(q).cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("transactions"),
        ).write.mode("overwrite").parquet(_path(sd, "store_daily", batch_id))
        add_keys(new.select("transaction_id"), _path(sd, "seen"), batch_id)
        spark.range(1).select(F.lit(1).alias("marker")).write.mode("overwrite").parquet(_path(sd, "_batches", batch_id))
        new.unpersist()


def run_store_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int = 1, timeout_s: float | None = None
) -> None:
    """Process every transaction file now in ``landing_dir``, then stop; resumable."""
    stream = (
        spark.readStream.schema(STORE_TXNS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(StoreRevenueSink(state_dir))
        .option("checkpointLocation", _path(state_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"store stream failed: {query.exception()}")


def current_store_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily revenue, profit, units and transactions per store as of the last committed batch."""
    rows = read_sink(spark, state_dir, "store_daily", _DELTA)
    return rows.groupBy("order_date", "store_id").agg(
        F.sum("revenue").cast("decimal(35,2)").alias("revenue"),
        F.sum("profit").cast("decimal(35,2)").alias("profit"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("transactions").cast("bigint").alias("transactions"),
    )
