"""Landed CSV files: tokenizing, header normalisation, acceptance and field mapping.

All file contents are made up for this test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from salestar.plans.ingest import run_csv_drop_star
from salestar.session import scratch_path
from salestar.sources.tables import CSV_DROPS_SCHEMA

HEADER = (
    "\ufeffRowID,Order ID,order date,Ship_Date,SHIP MODE,customer.id,Customer Name,Segment,Country,City,State,"
    "Postal-Code,Region,ProductID,Category,Sub-Category,Product Name,Sales,Notes"
)
GOOD = (
    HEADER
    + "\r\n"
    + '1,O-1,2017-01-02,2017-01-03,Ground,C-1,"Doe, Jane",Retail,US,Austin,Texas,01970,Central,P-1,Furniture,'
    'Chairs,"Chair 40"" tall",10.50,"call\nfirst"\r\n'
    + "2,O-1,2017-01-02,,Ground,C-1,Jane,Retail,US,Austin,Texas,,Central,P-2,Furniture,Desks,Desk,5,\r\n"
    + "3,O-2,2017-01-02\r\n"
    + "\r\n"
    + "4,O-3,1/5/2017,1/6/2017,Next Day,C-2,Al,Business,US,Salem,Oregon,97301,West,P-1,Furniture,Chairs,Chair,7.25,\r\n"
)
MISSING = "Row ID,Order ID,Order Date\n1,O-9,2017-01-01\n"
DUPLICATE = HEADER.replace("\ufeff", "") + ",Row ID\n"
HEADER_ONLY = HEADER + "\n"


@pytest.fixture(scope="module")
def drops(spark):
    rows = [
        ("landing/a.csv", dt.datetime(2017, 1, 2, 9), GOOD),
        ("landing/b.csv", dt.datetime(2017, 1, 3, 9), MISSING),
        ("landing/c.csv", dt.datetime(2017, 1, 4, 9), DUPLICATE),
        ("landing/d.csv", dt.datetime(2017, 1, 5, 9), HEADER_ONLY),
    ]
    return spark.createDataFrame(rows, CSV_DROPS_SCHEMA)


def test_drop_files_to_fact(spark, drops):
    fact, _ = run_csv_drop_star(drops, scratch_path(spark, "csv-star-test"))
    rows = {r["row_id"]: r for r in fact.collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[4]["order_date_key"] == 20170105
    assert rows[1]["customer_key"] == rows[2]["customer_key"] == 1
    assert rows[4]["customer_key"] == 2
    assert [rows[i]["product_key"] for i in (1, 2, 4)] == [1, 2, 1]
