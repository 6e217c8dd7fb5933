"""Physical plans: no Python UDFs in reports, filters and column pruning reach the scans."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import raw_lines_from_csv
from salestar.operators import measures, reports
from salestar.plans import order_reports, store_reports, warehouse
from salestar.plans.star import load_star
from salestar.session import scratch_path
from salestar.sources.tables import ORDER_LINE_FIELDS


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return load_star(spark, os.path.join(data_dir, "sf0.001")).star


@pytest.mark.parametrize(
    "job",
    [
        order_reports.daily_sales,
        order_reports.region_performance,
        order_reports.executive_overview,
        order_reports.forecast_features,
        store_reports.store_kpis,
        store_reports.product_daily_units,
    ],
)
def test_no_python_in_report_plans(spark, data_dir, job):
    plan = plan_of(job(spark, os.path.join(data_dir, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_jobs_over_clean_lines_build_no_star(spark, tmp_path):
    header = ",".join(ORDER_LINE_FIELDS)
    line = "1,O-1,2017-05-30,2017-06-02,Ground,C-1,Ann,Retail,Land,Town,State,01234,East,P-1,Paper,Pads,Pad,9.50"
    raw_lines_from_csv(spark, f"{header}\n{line}").write.parquet(f"{tmp_path}/order_lines_raw.parquet")
    found = order_reports.arrival_lag_profile(spark, str(tmp_path)).collect()
    assert [(r["lag_days"], r["lines"], float(r["sales"])) for r in found] == [(2, 1, 9.5)]
    assert "star" not in vars(load_star(spark, str(tmp_path)))


def test_slicer_filters_reach_the_scan(star):
    sliced = measures.slice_star(star, measures.Slicers(start_date=dt.date(2019, 1, 1), end_date=dt.date(2019, 3, 31)))
    plan = plan_of(sliced)
    assert "GreaterThanOrEqual(order_date_key,20190101)" in plan
    assert "LessThanOrEqual(order_date_key,20190331)" in plan


def test_reports_read_only_needed_columns(star):
    plan = plan_of(reports.region_sales(star))
    assert "ReadSchema: struct<location_key:bigint,sales:decimal(14,2)>" in plan
    assert "partial_sum" in plan


def test_clustered_layout_prunes_months(spark, star):
    path = scratch_path(spark, "clustered-test")
    warehouse.write_clustered_fact(star.fact_sales, path)
    ranged = warehouse.read_clustered_fact(spark, path, 20190101, 20190331)
    plan = plan_of(ranged)
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert partition_filters and ">= 2019-01" in partition_filters[0] and "<= 2019-03" in partition_filters[0]
    months = {r["order_month"] for r in ranged.select("order_month").distinct().collect()}
    assert months <= {"2019-01", "2019-02", "2019-03"}
    expected = star.fact_sales.where("order_date_key BETWEEN 20190101 AND 20190331").count()
    assert ranged.count() == expected
    assert warehouse.read_clustered_fact(spark, path).count() == star.fact_sales.count()
