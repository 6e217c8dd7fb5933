"""Star ETL laws: a rerun overwrites the same tables identically; missing input fails."""

from __future__ import annotations

import os

import pytest

from helpers import rows_of
from salestar.plans.star import build_star_from_raw
from salestar.plans.warehouse import OUTPUT_TABLES, run_star_etl
from salestar.session import scratch_path
from salestar.sources.star_io import read_curated
from salestar.sources.tables import read_order_lines_raw


def test_rerun_overwrites_identically(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = scratch_path(spark, "star-rerun")
    first = {r["table_name"]: r["rows"] for r in run_star_etl(build_star_from_raw(read_order_lines_raw(spark, folder)), out).collect()}
    before = {n: rows_of(read_curated(spark, f"{out}/{n}", n)) for n in OUTPUT_TABLES}
    second = {r["table_name"]: r["rows"] for r in run_star_etl(build_star_from_raw(read_order_lines_raw(spark, folder)), out).collect()}
    after = {n: rows_of(read_curated(spark, f"{out}/{n}", n)) for n in OUTPUT_TABLES}
    assert first == second
    assert before == after
    report = read_curated(spark, f"{out}/data_quality_report", "data_quality_report").first()
    assert report["final_fact_rows"] == first["fact_sales"]
    assert report["unique_customers"] == first["dim_customer"]
    assert report["date_dimension_rows"] == first["dim_date"]


def test_missing_input_fails(spark):
    missing = scratch_path(spark, "no-such-tables")
    with pytest.raises(Exception):
        read_order_lines_raw(spark, missing).count()
