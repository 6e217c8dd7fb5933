"""Customer versions, trailing activity and erasure, and unusual days."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, raw_lines_from_csv, rows_of
from salestar.functions.calendar import key_to_date
from salestar.operators import reports
from salestar.plans import customers, order_reports
from salestar.plans.star import build_star_from_raw, load_star
from salestar.session import materialize
from salestar.sources.tables import read_order_lines_raw


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_history_matches_sql(spark, folder):
    assert_same_rows(customers.customer_history(spark, folder), customers.CUSTOMER_HISTORY_SQL, folder)


def test_a_state_that_returns_is_a_new_version(spark):
    names = ["A", "A", "B", None, "A"]
    rows = [("c", dt.datetime(2020, 1, day), "f", 2, name, "x") for day, name in enumerate(names, 1)]
    rows.append(("c", dt.datetime(2020, 1, 1), "f", 1, "earlier line", "x"))
    lines = spark.createDataFrame(rows, "id string, ingested_at timestamp_ntz, src_file string, src_line int, name string, more string")
    found = customers.attribute_history(lines, "id", ["name"]).orderBy("version").collect()
    assert [(r["version"], r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found] == [
        (1, "A", 1, 3), (2, "B", 3, 4), (3, None, 4, 5), (4, "A", 5, None),
    ]


def test_anomalies_match_sql(spark, folder):
    assert_same_rows(order_reports.sales_anomalies(spark, folder), reports.SALES_ANOMALIES_SQL, folder)


def test_trailing_activity_is_within_five_percent(spark, folder):
    star = load_star(spark, folder).star
    facts = star.fact_sales.join(star.dim_location, "location_key").select(
        key_to_date(F.col("order_date_key")).alias("day"), "region", "customer_key", "order_id"
    )
    by_day = defaultdict(list)
    for row in facts.collect():
        by_day[row["day"]].append(row)
    found = customers.trailing_active_customers(spark, folder).collect()
    days = (max(by_day) - min(by_day)).days + 1
    regions = {r["region"] for rows in by_day.values() for r in rows}
    assert len(found) == len({(r["order_date"], r["region"], r["window_days"]) for r in found}) == days * 3 * (len(regions) + 1)
    for row in found[::97]:
        period = [row["order_date"] - dt.timedelta(i) for i in range(row["window_days"])]
        rows = [r for day in period for r in by_day.get(day, []) if row["region"] in (None, r["region"])]
        for name, column in (("customers_estimate", "customer_key"), ("orders_estimate", "order_id")):
            exact = len({r[column] for r in rows})
            assert abs(row[name] - exact) <= max(1, 0.05 * exact)


def test_erasure_keeps_the_facts(spark, folder):
    raw = read_order_lines_raw(spark, folder)
    changed = materialize(customers.erase_customers(raw, days=60), "erased-lines")
    new = {r[0] for r in changed.where("customer_id like 'erased-%'").select("customer_id").distinct().collect()}
    assert new and max(map(len, new)) <= 50
    untouched = [c for c in raw.columns if c not in ("customer_id", "customer_name")]
    assert rows_of(changed.select(untouched)) == rows_of(raw.select(untouched))
    assert rows_of(build_star_from_raw(changed).star.fact_sales) == rows_of(load_star(spark, folder).star.fact_sales)
    assert rows_of(customers.erase_customers(changed, days=60)) == rows_of(changed)


def test_who_is_erased(spark):
    lines = """
Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales
1,O,2017-01-02,,G, C-1 ,Ann,R,US,A,T,1,C,P,F,C,Chair,1
2,O,1/9/2018,,G,C-1,Ann,R,US,A,T,1,C,P,F,C,Chair,1
3,O,2018-01-10,,G,C-2,Ben,R,US,A,T,1,C,P,F,C,Chair,1
4,O,no date,,G,C-3,Cat,R,US,A,T,1,C,P,F,C,Chair,1
5,O,2017-01-02,,G,,Dan,R,US,A,T,1,C,P,F,C,Chair,1
6,O,2018-02-02,,G,n/a,Eve,R,US,A,T,1,C,P,F,C,Chair,1
7,O,2019-01-10,,G,C-4,Flo,R,US,A,T,1,C,P,F,C,Chair,1
"""  # made up: C-1 is a day too old, C-2 is not
    rows = customers.erase_customers(raw_lines_from_csv(spark, lines)).orderBy("src_line").collect()
    assert [r["customer_name"] for r in rows] == ["erased", "erased", "Ben", "Cat", "erased", "Eve", "Flo"]
    assert rows[0]["customer_id"] == rows[1]["customer_id"] != "C-1"
    assert [r["customer_id"] for r in rows[2:]] == ["C-2", "C-3", "", "n/a", "C-4"]
