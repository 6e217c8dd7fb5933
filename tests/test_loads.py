"""Incremental star load, validated warehouse load with audit, JDBC export round trip."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import raw_lines_from_csv, rows_of
from salestar.plans import incremental, warehouse
from salestar.plans.star import build_star_from_raw
from salestar.session import scratch_path
from salestar.sources.tables import read_order_lines_raw

# Made-up order lines with every attribute present.
CLEAN = '''
Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales
11,O-1,2017-01-02,2017-01-03,Ground,C-1,Ann,Retail,US,Austin,Texas,73301,Central,P-1,Furniture,Chairs,Chair,10.00
12,O-1,2017-01-02,,Ground,C-1,Ann,Retail,US,Austin,Texas,73301,Central,P-2,Furniture,Desks,"Desk, oak",20.50
13,O-2,1/9/2017,1/10/2017,Next Day,C-2,Ben,Business,US,Salem,Oregon,01970,West,P-1,Furniture,Chairs,Chair,7.25
'''


def test_incremental_equals_single_build_and_resumes(spark, data_dir):
    raw = read_order_lines_raw(spark, os.path.join(data_dir, "sf0.001"))
    once = build_star_from_raw(raw).star
    n_files = raw.select("src_file").distinct().count()
    state = scratch_path(spark, "incremental-test")
    # One run, a stop, then the rest in further runs.
    applied = incremental.apply_next_files(raw, state, max_files=n_files // 3)
    assert applied == n_files // 3
    runs = incremental.run_incremental_load(raw, state, files_per_run=n_files // 2)
    assert runs >= 2
    assert incremental.run_incremental_load(raw, state, files_per_run=n_files) == 0
    current = incremental.current_star(spark, state)
    for name, table in once.tables().items():
        assert rows_of(current[name]) == rows_of(table), name


def test_warehouse_load_then_repeat_is_refused(spark):
    star = build_star_from_raw(raw_lines_from_csv(spark, CLEAN)).star
    database = f"retail_{uuid.uuid4().hex[:8]}"
    location = scratch_path(spark, "warehouse-test")
    first = {r["table_name"]: r for r in warehouse.load_warehouse(star, database, location).collect()}
    assert {r["status"] for r in first.values()} == {"loaded"}
    assert first["fact_sales"]["rows_written"] == 3 and first["etl_audit"]["rows_written"] == 3
    audit = warehouse.read_warehouse(spark, database, "etl_audit").orderBy("audit_id").collect()
    assert [r["audit_id"] for r in audit] == [1, 2, 3]
    assert [r["row_id"] for r in audit] == [11, 12, 13]
    assert len({r["event_time"] for r in audit}) == 1
    assert {r["details"] for r in audit} == {"Sales fact inserted by ETL/load process"}
    keys = warehouse.read_warehouse(spark, database, "fact_sales").orderBy("sales_key").collect()
    assert [(r["sales_key"], r["row_id"]) for r in keys] == [(1, 11), (2, 12), (3, 13)]
    again = {r["table_name"]: r for r in warehouse.load_warehouse(star, database, location).collect()}
    assert {r["status"] for r in again.values()} == {"refused"}
    assert again["fact_sales"]["violations"] >= 3 and again["fact_sales"]["rows_written"] == 0
    assert warehouse.read_warehouse(spark, database, "fact_sales").count() == 3


def test_a_stopped_load_leaves_nothing_and_can_be_repeated(spark, monkeypatch):
    star = build_star_from_raw(raw_lines_from_csv(spark, CLEAN)).star
    database, location = f"retail_{uuid.uuid4().hex[:8]}", scratch_path(spark, "stopped-load")
    audit_rows = warehouse.audit_rows
    monkeypatch.setattr(warehouse, "audit_rows", lambda facts: audit_rows(facts).withColumn("details", F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        warehouse.load_warehouse(star, database, location)
    assert spark.table(f"{database}.fact_sales").count() == 3
    assert all(warehouse.read_warehouse(spark, database, name).count() == 0 for name in warehouse.WAREHOUSE_TABLES)
    monkeypatch.undo()
    assert {r["status"] for r in warehouse.load_warehouse(star, database, location).collect()} == {"loaded"}
    assert warehouse.read_warehouse(spark, database, "fact_sales").count() == 3


def test_extracts_keep_line_breaks(spark):
    star = build_star_from_raw(raw_lines_from_csv(spark, CLEAN.replace("Desk, oak", "Desk\noak"))).star
    rows = {r["extract"]: (r["rows"], float(r["total_sales"])) for r in warehouse.write_bi_extracts(star, scratch_path(spark, "extracts")).collect()}
    assert rows["bi_product_performance"] == (2, 37.75)


def test_null_attributes_refuse_the_load(spark):
    dirty = CLEAN.replace("C-2,Ben,Business", "C-2,,Business")
    star = build_star_from_raw(raw_lines_from_csv(spark, dirty)).star
    result = {r["table_name"]: r for r in warehouse.load_warehouse(star, f"retail_{uuid.uuid4().hex[:8]}", scratch_path(spark, "wh")).collect()}
    assert result["dim_customer"]["status"] == "refused" and result["dim_customer"]["violations"] == 1


def test_jdbc_round_trip(spark):
    star = build_star_from_raw(raw_lines_from_csv(spark, CLEAN)).star
    url = f"jdbc:derby:memory:salestar_test_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    counts = {r["table_name"]: r["rows"] for r in warehouse.export_jdbc(star, url, props).collect()}
    assert counts == {"dim_date": 4, "dim_customer": 2, "dim_product": 2, "dim_location": 2, "fact_sales": 3}
    for name, table in star.tables().items():
        assert rows_of(warehouse.read_jdbc_table(spark, url, name, props)) == rows_of(table), name
    with pytest.raises(ValueError):
        warehouse.export_jdbc(star, None)


def test_a_stopped_export_can_be_repeated(spark, monkeypatch):
    star = build_star_from_raw(raw_lines_from_csv(spark, CLEAN)).star
    url = f"jdbc:derby:memory:salestar_test_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    merge = warehouse._merge_sql
    monkeypatch.setattr(warehouse, "_merge_sql", lambda s, u, t, *a: "no SQL" if t.endswith("fact_sales") else merge(s, u, t, *a))
    with pytest.raises(Exception):
        warehouse.export_jdbc(star, url, props)
    assert all(warehouse.read_jdbc_table(spark, url, name, props).count() == 0 for name in star.tables())
    monkeypatch.undo()
    for _ in range(2):
        warehouse.export_jdbc(star, url, props)
        for name, table in star.tables().items():
            assert rows_of(warehouse.read_jdbc_table(spark, url, name, props)) == rows_of(table), name
    names = spark.read.jdbc(url, "SYS.SYSTABLES", properties=props).where("TABLETYPE = 'T'").count()
    assert names == len(star.tables())  # no staging table is left


def test_clustered_fact_skips_row_groups_without_the_customer(spark):
    rows = spark.range(200_000).selectExpr(
        "id row_id", "concat('O-', id) order_id", "20200100 + cast(1 + id % 28 as int) order_date_key", "cast(null as int) ship_date_key",
        "2 * (hash(id) & 65535) customer_key", "id % 50 product_key", "1L location_key", "'Ground' ship_mode", "cast(1 as decimal(14,2)) sales",
    )
    path = scratch_path(spark, "clustered-test")
    warehouse.write_clustered_fact(rows, path)

    def rows_scanned(customer):
        found = warehouse.read_clustered_fact(spark, path).where(F.col("customer_key") == customer)
        plan = found._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        return plan.collectLeaves().head().metrics().get("numOutputRows").get().value()

    known = rows.first()["customer_key"]
    assert rows_scanned(known | 1) == 0 < rows_scanned(known)
