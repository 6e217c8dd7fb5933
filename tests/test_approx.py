"""Approximate measures against brute-force answers, within their error bounds."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from salestar.operators import measures
from salestar.plans.star import load_star


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star(spark, data_dir, request):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip("folder not present")
    return load_star(spark, folder).star


def test_monthly_distinct_estimates(star):
    facts = star.fact_sales.select("order_date_key", "customer_key", "order_id").collect()
    customers, orders = defaultdict(set), defaultdict(set)
    for r in facts:
        month = f"{r['order_date_key'] // 10000:04d}-{r['order_date_key'] // 100 % 100:02d}"
        customers[month].add(r["customer_key"])
        orders[month].add(r["order_id"])
    got = {r["month"]: r for r in measures.approx_monthly_customers(star).collect()}
    assert set(got) == set(customers)
    for month, row in got.items():
        assert abs(row["customers_estimate"] - len(customers[month])) <= 0.05 * len(customers[month])
        assert abs(row["orders_estimate"] - len(orders[month])) <= 0.05 * len(orders[month])


def test_sales_percentiles_positions(star):
    rows = star.fact_sales.join(star.dim_product, "product_key").select("category", "sales").collect()
    by_category = defaultdict(list)
    for r in rows:
        by_category[r["category"]].append(r["sales"])
    for row in measures.approx_sales_percentiles(star).collect():
        values = sorted(by_category[row["category"]])
        n = len(values)
        assert row["lines"] == n
        slack = math.ceil(0.01 * n)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = math.ceil(q * n)
            window = values[max(0, exact - 1 - slack): exact + slack]
            assert row[name] in window, (row["category"], name)


def test_heavy_customers(star):
    keys = Counter(r["customer_key"] for r in star.fact_sales.select("customer_key").collect())
    n = sum(keys.values())
    ids = {r["customer_key"]: r["customer_id"] for r in star.dim_customer.collect()}
    got = {r["customer_id"]: r["lines_estimate"] for r in measures.heavy_customers(star).collect()}
    for key, count in keys.items():
        cid = ids[key]
        if count >= 0.01 * n:
            assert cid in got and abs(got[cid] - count) <= 0.001 * n
        if count < 0.009 * n:
            assert cid not in got
