"""Streaming jobs: the final results equal the batch results, across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from helpers import rows_of
from salestar.operators import cleaning
from salestar.plans.star import build_star_from_raw
from salestar.plans.order_reports import quality_report_of
from salestar.session import scratch_path
from salestar.sources.tables import read_order_lines_raw, read_table
from salestar.streaming import order_stream, store_stream
from salestar.operators.stores import store_fact


def land(spark, df, landing: str, index: int) -> None:
    """Write ``df`` as one file in ``landing``, modified after every earlier file."""
    stage = scratch_path(spark, "stage")
    df.coalesce(1).write.parquet(stage)
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(stage).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(stage)):
        if status.getPath().getName().endswith(".parquet"):
            dest = jvm.org.apache.hadoop.fs.Path(f"{landing}/drop-{index:04d}.parquet")
            fs.rename(status.getPath(), dest)
            fs.setTimes(dest, 1_600_000_000_000 + index * 60_000, -1)


def _chunks(raw, n):
    bounds = raw.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    lo, hi = bounds
    step = (hi - lo) / n
    edges = [lo + step * k for k in range(1, n)]
    parts = []
    prev = None
    for edge in edges + [None]:
        cond = F.lit(True)
        if prev is not None:
            cond = cond & (F.col("ingested_at") >= F.lit(prev))
        if edge is not None:
            cond = cond & (F.col("ingested_at") < F.lit(edge))
        parts.append(raw.where(cond))
        prev = edge
    return parts


@pytest.fixture(scope="module")
def stream_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    raw = read_order_lines_raw(spark, folder)
    landing = scratch_path(spark, "landing")
    state = scratch_path(spark, "stream-state")
    chunks = _chunks(raw, 3)
    land(spark, chunks[0], landing, 0)
    land(spark, chunks[1], landing, 1)
    order_stream.run_order_stream(spark, landing, state)
    partial = order_stream.current_clean_lines(spark, state).count()
    # Stop, then more files arrive and the job restarts from its saved progress.
    land(spark, chunks[2], landing, 2)
    order_stream.run_order_stream(spark, landing, state)
    # A restart with nothing new changes nothing.
    order_stream.run_order_stream(spark, landing, state)
    return raw, state, partial


def test_stream_fact_equals_batch(spark, stream_run):
    raw, state, partial = stream_run
    batch = cleaning.clean_order_lines(raw)
    assert rows_of(order_stream.current_clean_lines(spark, state)) == rows_of(batch)
    assert 0 < partial <= batch.count()


def test_per_file_counters_add_up(spark, stream_run):
    raw, state, _ = stream_run
    per_file = order_stream.current_per_file_quality(spark, state)
    sums = per_file.agg(*[F.sum(c) for c in ["lines", "duplicate_lines", "missing_required", "negative_sales", "bad_order_dates", "fact_lines"]]).first()
    report = quality_report_of(build_star_from_raw(raw)).first()
    assert tuple(sums) == (
        report["source_rows"],
        report["duplicate_rows_removed"],
        report["rows_with_required_fields_missing"],
        report["invalid_sales_rows"],
        report["invalid_order_dates"],
        report["final_fact_rows"],
    )
    assert per_file.select("src_file").distinct().count() == raw.select("src_file").distinct().count()


def test_daily_totals_equal_batch(spark, stream_run):
    raw, state, _ = stream_run
    clean = cleaning.clean_order_lines(raw)
    batch = clean.groupBy("order_date").agg(
        F.sum("sales").cast("decimal(24,2)").alias("total_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    assert rows_of(order_stream.current_daily_sales(spark, state)) == rows_of(batch)


def test_store_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    txns = read_table(spark, folder, "store_txns")
    landing = scratch_path(spark, "landing-txns")
    state = scratch_path(spark, "store-state")
    ordered = txns.withColumn("_pos", F.monotonically_increasing_id())
    cut = ordered.approxQuantile("_pos", [0.5], 0.0)[0]
    land(spark, ordered.where(F.col("_pos") <= cut).drop("_pos"), landing, 0)
    store_stream.run_store_stream(spark, landing, state)
    land(spark, ordered.where(F.col("_pos") > cut).drop("_pos"), landing, 1)
    store_stream.run_store_stream(spark, landing, state)
    fact = store_fact(txns, read_table(spark, folder, "store_products"), read_table(spark, folder, "store_branches"))
    batch = fact.groupBy("order_date", "store_id").agg(
        F.sum("revenue").cast("decimal(35,2)").alias("revenue"),
        F.sum("profit").cast("decimal(35,2)").alias("profit"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    assert rows_of(store_stream.current_store_revenue(spark, state)) == rows_of(batch)


def test_order_stream_holds_no_whole_lines_in_memory(spark, data_dir, monkeypatch):
    held = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: held.append(df.columns) or persist(df, *level))
    raw = read_order_lines_raw(spark, os.path.join(data_dir, "sf0.001"))
    order_stream.OrderLineSink(scratch_path(spark, "one-batch"))(raw, 0)
    assert held == [["order_date", "order_id"]]


def test_transactions_are_dealt_out_before_copies_are_dropped(spark, data_dir):
    txns = read_table(spark, os.path.join(data_dir, "sf0.001"), "store_txns")
    unique = store_stream.unique_transactions(txns.unionAll(txns))
    assert rows_of(unique) == rows_of(txns.distinct())
    plan = unique._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan[plan.rindex("Aggregate"):]
