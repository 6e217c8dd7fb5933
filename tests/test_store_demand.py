"""Backtest of daily units per store product with few rounds of training."""

from __future__ import annotations

import math
import tempfile

import pytest

from salestar.operators.forecasting import WARM_UP_DAYS, holdout_size
from salestar.plans.store_reports import load_store_fact, product_daily_units, product_demand_backtest_tables


def test_demand_backtest_tables_agree(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    product_demand_backtest_tables(spark, folder, out, maxIter=2, maxDepth=2)
    forecast, gaps, metrics = (spark.read.parquet(f"{out}/demand_{name}").collect() for name in ("forecast", "gaps", "metrics"))

    units = {(r.product_id, r.order_date): r.units for r in product_daily_units(spark, folder).collect()}
    dates = sorted({day for _, day in units})
    held_out = dates[-holdout_size(len(dates) - WARM_UP_DAYS) :]
    products = {r.product_id for r in load_store_fact(spark, folder).select("product_id").distinct().collect()}
    assert {(r.product_id, r.order_date): r.units for r in forecast} == {(p, d): units[p, d] for p in products for d in held_out}
    assert all(r.absolute_error == abs(r.units - r.predicted_units) for r in forecast)

    errors = [r.absolute_error for r in forecast]
    assert len(metrics) == 1 and metrics[0].test_rows == len(forecast)
    assert metrics[0].mae == pytest.approx(sum(errors) / len(errors))
    assert metrics[0].rmse == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)))
    assert {r.product_id for r in gaps} == products
    for gap in gaps:
        own = [r for r in forecast if r.product_id == gap.product_id]
        assert gap.actual_units == sum(r.units for r in own)
        assert gap.gap == pytest.approx(sum(r.predicted_units - r.units for r in own))
