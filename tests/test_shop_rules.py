"""Cleaning rules and the shop load on lines made up for the tests."""

import re
from decimal import Decimal

import pytest

from starloom.plans import sales as sal
from starloom.plans.shop_jobs import load_shop_files, export_raw_lines_csv
from starloom.plans.warehouse import read_runs, run_sales_load
from starloom.sources import SALES_SOURCE_COLUMNS

RAW = ", ".join(["src_file string", "src_row bigint", *[f"{name} string" for name in SALES_SOURCE_COLUMNS]])
GOOD = {"InvoiceNo": "I1", "StockCode": "A1", "Description": "Mug", "Quantity": "2", "InvoiceDate": "03/04/2024 9:15", "UnitPrice": "1.005",
        "CustomerID": "100.0", "Country": "NZ", "Discount": "0.1", "PaymentMethod": "Card", "ShippingCost": "3", "Category": "Home",
        "SalesChannel": "Web", "ReturnStatus": "Not Returned", "ShipmentProvider": "Post", "WarehouseLocation": "North", "OrderPriority": "High"}
CASES = [
    ({}, "accepted", None), ({"Description": None, "Country": " ", "InvoiceNo": "N/A", "Quantity": "x", "UnitPrice": "abc"}, "accepted", None),
    *[({name: " "}, "skipped", "missing_required") for name in
      ("StockCode", "WarehouseLocation", "Category", "ReturnStatus", "ShipmentProvider", "CustomerID", "OrderPriority", "PaymentMethod",
       "SalesChannel", "InvoiceDate")],
    ({"InvoiceDate": "31/02/2024"}, "skipped", "missing_required"),
    ({"StockCode": "x" * 51, "Category": None}, "skipped", "missing_required"),  # a missing value is told first
    ({"StockCode": "x" * 51}, "rejected", "too_long"), ({"StockCode": "x" * 50}, "accepted", None),
    ({"Description": "x" * 256}, "rejected", "too_long"), ({"Country": "x" * 101, "Quantity": "9" * 11}, "rejected", "too_long"),
    ({"Quantity": "2147483648"}, "rejected", "out_of_range"), ({"UnitPrice": "-Infinity"}, "rejected", "out_of_range"),
    ({"Discount": "1e15"}, "rejected", "out_of_range"),
]


def raw_lines(spark, cases, file="s/online_sales_20240403.csv"):
    rows = [(file, i, *[{**GOOD, **change}[name] for name in SALES_SOURCE_COLUMNS]) for i, change in enumerate(cases)]
    return spark.createDataFrame(rows, RAW)


def test_every_status_and_reason(spark):
    lines = raw_lines(spark, [change for change, *_ in CASES])
    clean = sal.clean_sales_lines(lines.union(lines))  # a file delivered twice
    found = {row.src_row: row for row in clean.collect()}
    assert [(found[i].status, found[i].reason) for i in range(len(CASES))] == [tuple(case[1:]) for case in CASES]
    first = found[0]
    assert (first.customer_id, first.date_key, first.unit_price, first.quantity) == ("100.0", 20240403, Decimal("1.01"), 2)
    statuses = [case[1] for case in CASES]
    counts = [statuses.count(status) for status in ("accepted", "skipped", "rejected")]
    # The reported number of inserted lines holds the rejected ones too.
    assert tuple(sal.load_counters(clean).first()) == (len(CASES), *counts, counts[0] + counts[2])


@pytest.fixture
def members(spark):
    return (spark.createDataFrame([(7, "A1", "Mug"), (3, "A1", "Mug"), (9, "B1", None)], "product_key bigint, stock_code string, description string"),
            spark.createDataFrame([(5, "100.0", "NZ")], "customer_key bigint, customer_id string, country string"))


def test_the_load_writes_all_tables_and_repeats_without_change(spark, members, tmp_path):
    lines = raw_lines(spark, [{}, {"StockCode": "B1", "Description": None}, {"StockCode": "C1", "Country": None}, {"Category": None},
                              {"Quantity": "9" * 11}, {}, {"Description": 'a "b",\nc'}])
    folder, target = str(tmp_path / "files"), str(tmp_path / "star")
    export_raw_lines_csv(lines, folder)
    read = lambda name: spark.read.parquet(f"{target}/{name}")
    for _ in range(2):
        fact = {row.src_row: row for row in load_shop_files(spark, folder, *members, target).collect()}
        # A member listed twice keeps its smallest key; new ones come after the largest.
        assert {i: row.product_key for i, row in fact.items()} == {0: 3, 1: 9, 2: 11, 5: 3, 6: 10}
        assert {i: row.customer_key for i, row in fact.items()} == {0: 5, 1: 5, 2: 6, 5: 5, 6: 5}
        assert fact[6].description == 'a "b",\nc'
        assert {(r.src_row, r.status, r.reason) for r in read("quarantine").collect()} == {
            (3, "skipped", "missing_required"), (4, "rejected", "out_of_range")}
        assert tuple(read("run_counters").first())[:5] == (7, 5, 1, 1, 6)
        assert read("dim_invoice_date").count() == 0 and read("dim_category").count() == 1
        assert read("fact_sales").count() == 5


def test_one_day_replaces_only_itself(spark, members, tmp_path):
    target = str(tmp_path / "star")
    day = lambda number, cases: run_sales_load(spark, raw_lines(spark, cases, f"s/online_sales_2024040{number}.csv"), *members, target, run=number)
    day(1, [{}, {"StockCode": "N1"}])
    day(2, [{"StockCode": "N2"}])
    keys = lambda: {(row.stock_code, row.product_key) for row in read_runs(spark, f"{target}/fact_sales").collect()}
    before = keys()
    day(1, [{}, {"StockCode": "N1"}])
    assert keys() == before == {("A1", 3), ("N1", 10), ("N2", 11)}
    day(1, [{}])  # a corrected delivery
    assert keys() == {("A1", 3), ("N2", 11)} and read_runs(spark, f"{target}/fact_sales").count() == 2


def test_cleaning_is_compiled_in_methods_that_the_jvm_compiles_too(spark, tmp_path, capsys):
    raw_lines(spark, [{}]).write.parquet(str(tmp_path / "lines"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else no code is shown before a run
    try:
        sal.clean_sales_lines(spark.read.parquet(str(tmp_path / "lines"))).explain(mode="codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
