"""Product masters and the customer purge on lines made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from test_shop_rules import raw_lines

from starloom.plans.shop_members import merge_products, purge_customers
from starloom.plans.warehouse import read_runs, run_sales_load


@pytest.fixture
def star(spark, tmp_path):
    products = spark.createDataFrame([(7, "a1", "Mug"), (3, "A1", "Mug"), (9, "B1", "  "), (11, "B1", None)],
                                     "product_key bigint, stock_code string, description string")
    customers = spark.createDataFrame([(5, "100.0", "NZ"), (6, "300", "AU"), (8, "300", "AU")],
                                      "customer_key bigint, customer_id string, country string")
    old = {"InvoiceDate": "03/04/2021"}
    lines = [{"StockCode": "a1", "Description": "Cup"}, {"StockCode": "A1", "Description": "Cup", "Category": "Art"},
             {"Category": "Art", **old}, {"StockCode": "C1", "Description": None, "CustomerID": "100", **old},
             {"CustomerID": "200", **old}, {"CustomerID": "200.0", "Country": None, **old}, {"CustomerID": "201", **old},
             {"CustomerID": "200", "Quantity": "9" * 11}]
    run_sales_load(spark, raw_lines(spark, lines), products, customers, str(tmp_path / "star"))
    return str(tmp_path / "star")


def test_products_are_merged_by_code(spark, star):
    got = {tuple(r) for r in merge_products(spark, star).select(
        "product_code", "description", "category", "members", "lines").collect()}
    # Members: (a1, Mug), (A1, Mug), (a1, Cup), (A1, Cup); six lines are of A1 and Mug or Cup.
    assert got == {("A1", "Mug", "Home", 4, 6), ("B1", None, None, 2, 0), ("C1", None, "Home", 1, 1)}
    keys = {r.product_key: r.master_key for r in spark.read.parquet(f"{star}/product_master_map").collect()}
    assert (keys[7], keys[3], keys[9], keys[11]) == (3, 3, 9, 9)
    facts = spark.read.parquet(f"{star}/fact_sales_master")
    assert facts.count() == 7
    assert facts.filter("master_key IS NULL").count() == 0


def test_inactive_customers_leave_every_table(spark, star):
    amounts = lambda: read_runs(spark, f"{star}/fact_sales").agg(F.count("*"), F.sum("quantity"), F.sum("unit_price")).first()
    before = amounts()
    got = {tuple(r) for r in purge_customers(spark, star).collect()}
    # 100 and 100.0 are one active person; 200, 200.0 and 201 are inactive and 300 has no lines.
    assert got == {("100.0", "NZ", 1, 3), ("100", "NZ", 1, 1), ("removed", "NZ", 2, 2), ("removed", None, 1, 1), ("removed", "AU", 1, 0)}
    assert amounts() == before
    for name in ("dim_customer", "fact_sales"):
        assert not {r[0] for r in read_runs(spark, f"{star}/{name}").select("customer_id").collect()} & {"200", "200.0", "201", "300"}
    dim = read_runs(spark, f"{star}/dim_customer").select("customer_key", "customer_id", "country")
    fact = read_runs(spark, f"{star}/fact_sales").select("customer_key", "customer_id", "country")
    assert fact.exceptAll(fact.join(dim, "customer_key", "left_semi")).count() == 0
    assert fact.distinct().subtract(dim).count() == 0
    files = lambda: {os.path.join(folder, f) for folder, _, names in os.walk(star) for f in names}
    stored = files()
    purge_customers(spark, star)
    assert files() == stored
