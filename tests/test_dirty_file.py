"""A hand-made dirty order-line file pins cleaning, keys, counters and report rules.

All rows are made up for this test. Source order is line order.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import raw_lines_from_csv
from salestar.functions.cleaning import parse_date, parse_row_id
from salestar.operators import cleaning, measures, reports
from salestar.plans.order_reports import quality_report_of
from salestar.plans.star import build_star_from_raw

DIRTY = '''
Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales
1,O-1,01/01/2017,01/04/2017,Standard,C-2, Ada ,Consumer,US,Austin,Texas,73301,Central,P-2,Furniture,Tables,"Desk 48"" wide, oak",100.00
2,O-1,01/01/2017,01/04/2017,Standard,C-2,Ada,Consumer,US,Austin,Texas,73301,Central,P-1,Furniture,Chairs,Chair,50.00
2,O-9,01/02/2017,01/04/2017,Standard,C-9,Dup,Consumer,US,Austin,Texas,73301,Central,P-9,Furniture,Chairs,Dup,999.00
3,O-2,01/31/2017,,First,C-1,Bo,Corporate,US,Burlington,Vermont,,East,P-1,Furniture,Chairs,Chair v2,50.00
4,O-3,03/15/2017,03/17/2017,Standard,C-2,Ada L,Corporate,US,Burlington,Vermont,,East,P-3,Technology,Phones,Phone,300.00
5,O-4,not a date,03/17/2017,Standard,C-1,Bo,Corporate,US,Salem,Massachusetts,01970,East,P-3,Technology,Phones,Phone,10.00
6,O-5,03/15/2017,03/17/2017,Standard,C-1,Bo,Corporate,US,Salem,Massachusetts,01970,East,P-3,Technology,Phones,Phone,-5.00
6,O-5,03/15/2017,03/17/2017,Standard,C-1,Bo,Corporate,US,Salem,Massachusetts,01970,East,P-3,Technology,Phones,Phone,5.00
7,O-6,03/15/2017,03/17/2017,Standard, ,Bo,Corporate,US,Salem,Massachusetts,01970,East,P-3,Technology,Phones,Phone,-0.004
8,O-7,04/01/2017,04/01/2017,First,C-3,Cy,nan,US,Salem,Massachusetts,01970,East,P-4,Technology,Phones,Phone,0.00
9,O-8,05/02/2017,05/01/2017,Standard,C-1,Bo,Corporate,US,Salem,Massachusetts,01970,East,P-4,Technology,Phones,Phone,25.00
x,O-10,05/02/2017,05/03/2017,Standard,C-1,Bo,Corporate,US,Salem,Massachusetts,01970,East,P-4,Technology,Phones,Phone,1.00
,O-11,05/02/2017,05/03/2017,Standard,C-1,Bo,Corporate,US,Salem,Massachusetts,01970,East,P-4,Technology,Phones,Phone,1.00
10,O-12,05/02/2017,05/03/2017,Standard,C-1,Bo,Corporate,US,Salem,Massachusetts,01970,East,P-4,Technology,Phones,Phone,abc
'''


@pytest.fixture(scope="module")
def build(spark):
    return build_star_from_raw(raw_lines_from_csv(spark, DIRTY))


def test_surviving_lines(spark, build):
    clean = build.clean.orderBy("row_id").collect()
    assert [r["row_id"] for r in clean] == [1, 2, 3, 4, 8, 9]
    first = clean[0]
    assert first["product_name"] == 'Desk 48" wide, oak'
    assert first["order_date"] == dt.date(2017, 1, 1)
    assert clean[4]["sales"] == Decimal("0.00")
    assert clean[2]["ship_date"] is None and clean[2]["postal_code"] is None


def test_quality_counters(build):
    row = quality_report_of(build).first()
    assert tuple(row) == (14, 3, 4, 2, 1, 6, 3, 4, 3, 8)


def test_dimensions(build):
    customers = [tuple(r) for r in build.star.dim_customer.orderBy("customer_key").collect()]
    assert customers == [(1, "C-2", "Ada", "Consumer"), (2, "C-1", "Bo", "Corporate"), (3, "C-3", "Cy", None)]
    products = build.star.dim_product.orderBy("product_key").collect()
    assert [r["product_id"] for r in products] == ["P-2", "P-1", "P-3", "P-4"]
    assert products[1]["product_name"] == "Chair"
    locations = build.star.dim_location.orderBy("location_key").collect()
    assert locations[2]["postal_code"] == "01970"
    keys = [r["location_key"] for r in build.star.fact_sales.orderBy("row_id").collect()]
    assert keys == [1, 1, 2, 2, 3, 3]


def test_date_dimension(build):
    day = build.star.dim_date.where("date_key = 20170101").first()
    assert (day["week_of_year"], day["day_of_week"], day["month_name"], day["day_name"]) == (52, 7, "January", "Sunday")


def test_quarantine_reasons(spark, build):
    q = cleaning.quarantine_order_lines(build.parsed).orderBy("src_line").collect()
    got = [(r["raw_row_id"], r["reason"], r["missing_field"]) for r in q]
    assert got == [
        ("2", "duplicate", None),
        ("5", "missing_required", "order_date"),
        ("6", "negative_sales", None),
        ("6", "duplicate", None),
        ("7", "missing_required", "customer_id"),
        ("x", "missing_required", "row_id"),
        ("", "duplicate", None),
        ("10", "missing_required", "sales"),
    ]
    assert len(q) + build.clean.count() == 14


def test_monthly_rules(build):
    star = build.star
    growth = [(r["month"], float(r["sales"]), r["mom_growth_pct"]) for r in reports.monthly_growth(star).collect()]
    assert growth == [(1, 200.0, None), (3, 300.0, 50.0), (4, 0.0, -100.0), (5, 25.0, None)]
    previous = [r["previous_month_sales"] for r in measures.previous_month_sales(star).collect()]
    assert [None if p is None else float(p) for p in previous] == [None, None, 300.0, 0.0]
    running = [float(r["running_sales"]) for r in reports.running_sales(star).collect()]
    assert running == [200.0, 500.0, 500.0, 525.0]


def test_rankings_and_shares(build):
    star = build.star
    ranks = {(r["category"], r["product_id"]): r["category_rank"] for r in reports.top_products_per_category(star).collect()}
    assert ranks == {("Furniture", "P-1"): 1, ("Furniture", "P-2"): 1, ("Technology", "P-3"): 1, ("Technology", "P-4"): 2}
    names = [(r["product_name"], float(r["total_sales"])) for r in reports.top_products_by_name(star).collect()]
    assert names == [("Phone", 325.0), ("Chair", 100.0), ('Desk 48" wide, oak', 100.0)]
    shares = {r["customer_id"]: r["sales_contribution_pct"] for r in reports.customer_contribution(star).collect()}
    assert shares == {"C-2": 85.71, "C-1": 14.29, "C-3": 0.0}
    modes = {r["ship_mode"]: (r["orders"], float(r["total_sales"]), r["average_line_sales"]) for r in reports.ship_mode_sales(star).collect()}
    assert modes == {"Standard": (3, 475.0, 118.75), "First": (2, 50.0, 25.0)}


def test_kpi_cards_and_slicers(build):
    star = build.star
    kpi = measures.kpi_cards(star).first()
    assert (float(kpi["total_sales"]), kpi["orders"], kpi["customers"], kpi["average_order_value"]) == (525.0, 5, 3, 105.0)
    tech = measures.Slicers(categories=("Technology",))
    sliced = measures.kpi_cards(star, tech).first()
    assert float(sliced["total_sales"]) == 325.0 and sliced["customers"] == 3 and sliced["active_customers"] == 3
    nothing = measures.kpi_cards(star, measures.Slicers(regions=("Nowhere",))).first()
    assert nothing["total_sales"] is None and nothing["orders"] == 0 and nothing["average_order_value"] is None
    # A NULL segment never matches a given set; adding a slicer never adds rows.
    consumer = measures.slice_star(star, measures.Slicers(segments=("Consumer",))).count()
    both = measures.slice_star(star, measures.Slicers(segments=("Consumer",), categories=("Furniture",))).count()
    assert consumer == 3 and both == 2
    dated = measures.slice_star(star, measures.Slicers(start_date=dt.date(2017, 3, 1), end_date=dt.date(2017, 4, 30)))
    assert sorted(r["row_id"] for r in dated.collect()) == [4, 8]


def test_named_measures(build):
    star = build.star
    overall = measures.measures(star).first()
    assert (float(overall["total_sales"]), overall["orders"], overall["active_customers"]) == (525.0, 5, 3)
    assert overall["average_order_value"] == 105.0 and overall["sales_contribution"] == 1.0
    by_region_category = measures.measures(star, ("total_sales", "sales_contribution"), by=("region", "category")).collect()
    shares: dict[str, float] = {}
    for row in by_region_category:
        shares[row["region"]] = shares.get(row["region"], 0.0) + row["sales_contribution"]
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())
    by_customer = {r["customer_id"]: r["sales_contribution"] for r in measures.measures(star, ("sales_contribution",), by=("customer_id",)).collect()}
    assert by_customer == {"C-1": 1.0, "C-2": 1.0, "C-3": None}
    monthly = {r["month"]: float(r["total_sales"]) for r in measures.measures(star, ("total_sales",), by=("month",)).collect()}
    assert monthly == {"2017-01": 200.0, "2017-03": 300.0, "2017-04": 0.0, "2017-05": 25.0}


AMOUNTS = {
    # Made-up amounts at the edges of the money type: text -> (clean sales, reason and field if set aside).
    "999999999999.994": ("999999999999.99", None),
    "999999999999.995": (None, ("missing_required", "sales")),
    "1000000000000": (None, ("missing_required", "sales")),
    "-2000000000000": (None, ("negative_sales", None)),
    "-" + "9" * 40: (None, ("negative_sales", None)),
    "-0.0000000000000000001": (None, ("negative_sales", None)),
    "-0.000": ("0.00", None),
    "0.0049999999999999999999": ("0.00", None),
    "0.005": ("0.01", None),
}


def test_amounts_at_the_edges(spark):
    header, first = DIRTY.strip("\n").split("\n")[:2]
    lines = [first.replace("1,O-1", f"{i},O-1", 1).replace("100.00", amount) for i, amount in enumerate(AMOUNTS)]
    raw = raw_lines_from_csv(spark, "\n".join([header, *lines]))
    clean = {r["row_id"]: str(r["sales"]) for r in cleaning.clean_order_lines(raw).collect()}
    aside = {int(r["raw_row_id"]): (r["reason"], r["missing_field"]) for r in cleaning.quarantine_order_lines(cleaning.parse_order_lines(raw)).collect()}
    assert [(clean.get(i), aside.get(i)) for i in range(len(AMOUNTS))] == list(AMOUNTS.values())


def test_row_ids_are_whole_numbers(spark):
    texts = ["123.0", "1.0000000000000000001", "-7", "12a", "99999999999999999999", "0012"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(parse_row_id(F.col("t"))).collect()]
    assert got == [123, None, -7, None, None, 12]


def test_percentages_round_once(spark):
    rows = spark.createDataFrame([(Decimal(p), Decimal(w)) for p, w in [("49999.99", "1000000000.00"), ("-0.05", "1000.00"), ("1.00", "0.00")]], "p decimal(24,2), w decimal(24,2)")
    assert [r[0] for r in rows.select(reports.percent(F.col("p"), F.col("w"))).collect()] == [0.0, -0.01, None]


def test_measures_by_any_grouping(build):
    only = measures.Slicers(categories=("Technology",))
    overall = measures.measures_by_grouping(build.star, (), slicers=only).first()
    # April and May would hold what March and April sold.
    assert [float(v) for v in overall] == pytest.approx([325, 3, 3, 325 / 3, 300, 25 / 300, 325 / 525])
    spring = measures.measures_by_grouping(build.star, ("quarter", "region"), 201704, 201705).collect()
    assert [(r["quarter"], r["region"], float(r["total_sales"]), float(r["previous_month_sales"] or 0)) for r in spring] == [(2, "East", 25.0, 300.0)]


def test_pages_of_an_empty_slice(build):
    nothing = measures.Slicers(regions=("Nowhere",))
    assert [tuple(r) for r in measures.executive_overview(build.star, nothing).collect()] == [("all", None, None, 0, 0, None)]
    empty = dataclasses.replace(build.star, fact_sales=build.star.fact_sales.limit(0))
    assert tuple(measures.executive_summary(empty).first()) == (None, 0, 0, None, None, None)


def test_unusual_dates(spark):
    # Dates made up for this test.
    cases = {
        "2020-02-29": "2020-02-29", "2021-02-29": None, "0000-01-01": "0000-01-01", "2020-13-01": None,
        "2/29/2020": "2020-02-29", "02/09/2020": "2020-02-09", "2/30/2020": None, "13/1/2020": None, "0/1/2020": None,
        "2020-02-29 23:59:59": "2020-02-29", "2020-02-29 24:00:00": None, "2021-02-29 10:00:00": None, "2020-2-9": None,
    }
    parsed = spark.createDataFrame([(text,) for text in cases], "text string").select("text", parse_date(F.col("text")).cast("string"))
    assert dict(map(tuple, parsed.collect())) == cases


def test_first_lines_of_large_groups(spark):
    parsed = cleaning.parse_order_lines(raw_lines_from_csv(spark, DIRTY))
    found = [sorted(map(str, cleaning.first_lines(parsed, crowd).collect())) for crowd in (cleaning.CROWD, 1, 0)]
    assert len(found[0]) == 11 and found[0] == found[1] == found[2]


def test_whole_lines_are_dealt_out_before_they_are_sorted(spark):
    parsed = cleaning.parse_order_lines(raw_lines_from_csv(spark, DIRTY))
    plan = cleaning.first_lines(parsed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("partial_min")]
