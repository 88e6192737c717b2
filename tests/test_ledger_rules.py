"""Ledger staging, dimensions, signs and drop reasons on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans import finance as fin
from starloom.plans.ledger_jobs import amount_outliers
from starloom.plans.load_jobs import assert_no_orphans

RAW = ("src_file string, src_row bigint, date string, profit_center_code string, cost_center_code string, "
       "gl_account_code string, amount string, currency string, region string, city string, service_line string")
TREE = "node_code string, node_name string, level string, parent_code string"


def line(row, account, amount, date="24/09/2023", profit="P1", cost="C1", currency="NZD", region="NZ"):
    return ("day.csv", row, date, profit, cost, account, amount, currency, region, "Auckland", "Water")


LINES = [
    line(1, "4100", "10.005"),                               # revenue keeps its sign
    line(1, "4100", "10.005"),                               # delivered twice
    line(2, "4100", "99"),                                   # same grain, later row
    line(3, "5100", "7.50", currency="AUD", region="AU"),    # an expense is negated
    line(4, "8200", "3"),                                    # always negative, though below Revenue
    line(5, "4100", "1", date="31/02/2023"),
    line(6, "4100", "ten"),
    line(7, "x", "1"),
    line(8, "4100", "1", profit="P9"),
    line(9, "4100", "1", cost="C9"),
    line(10, "4000", "1"),                                   # not a leaf
    line(11, "4100", "1", date="24/09/2023 08:30"),
    line(12, "5100", "-2", date="25/09/2023"),
]


@pytest.fixture(scope="module")
def model(spark):
    accounts = spark.createDataFrame(
        [(4000, "Revenue", "Category", None), (4100, "Grants", "Account", 4000), (8200, "Rebates", "Account", 4000),
         (5000, "Expenses", "Category", None), (5100, "Fuel", "Account", 5000), (5200, "Never booked", "Account", 5000)],
        "gl_code bigint, gl_name string, node_type string, parent_gl_code bigint")
    cost = spark.createDataFrame([("C0", "Division", "Division", None), ("C1", "Depot", "Department", "C0")], TREE)
    profit = spark.createDataFrame([("P0", "All", "Group", " "), ("P1", "Harbour", "Site", "P0")], TREE)
    staged = fin.stage_transactions(spark.createDataFrame(LINES, RAW))
    return fin.build_finance_model(staged, accounts, cost, profit)


def test_fact_signs_and_winners(model):
    found = {(r.gl_code, r.txn_date.day): (r.amount, r.src_row) for r in model.fact.collect()}
    assert found == {(4100, 24): (Decimal("10.01"), 1), (5100, 24): (Decimal("-7.50"), 3),
                     (8200, 24): (Decimal("-3.00"), 4), (5100, 25): (Decimal("2.00"), 12)}


def test_every_other_line_has_its_first_drop_reason(model):
    assert {r.src_row: r.reason for r in fin.dropped_lines(model.classified).collect()} == {
        2: "grain_duplicate", 5: "bad_date", 6: "bad_amount", 7: "bad_account", 8: "unknown_profit_center",
        9: "unknown_cost_center", 10: "unknown_account", 11: "time_of_day"}


def test_dimensions_hold_booked_leaves_and_smallest_attributes(model):
    # Levels below a leaf are empty texts.
    accounts = {r.gl_code: (r.currency, r.level1_name, r.level2_name, r.level3_name) for r in model.dims.gl.collect()}
    assert accounts == {4100: ("NZD", "Revenue", "Grants", ""), 8200: ("NZD", "Revenue", "Rebates", ""),
                        5100: ("AUD", "Expenses", "Fuel", "")}
    profit, = model.dims.profit.collect()
    assert (profit.profit_center_code, profit.region, profit.level2_name) == ("P1", "AU", "Harbour")
    days = {(r.date_key, r.txn_date, r.lines) for r in model.dim_date.collect()}
    assert days == {(20230924, dt.date(2023, 9, 24), 10), (20230925, dt.date(2023, 9, 25), 1)}


def test_outliers_use_exact_quartiles_of_each_account(spark):
    usual = [("a", row, 1, float(row)) for row in range(1, 20)]
    few = [("b", row, 2, 10.0 ** row) for row in range(19)]
    lines = [*usual, ("a", 20, 1, 46.0), *few]
    schema = "src_file string, src_row bigint, gl_account bigint, amount double"
    # Quartiles are the 5th and 15th of 20 amounts, so the upper fence is 15 + 3 * 10.
    row, = amount_outliers(spark.createDataFrame(lines, schema)).collect()
    assert tuple(row) == ("a", 20, 1, 46.0, 5.0, 15.0, "high")
    lines[19] = ("a", 20, 1, 45.0)
    assert amount_outliers(spark.createDataFrame(lines, schema)).count() == 0


def test_orphans_fail_the_run(spark):
    report = lambda orphans: spark.createDataFrame([("sales", "product", orphans)], "star string, dimension string, orphans bigint")
    assert_no_orphans(report(0))
    with pytest.raises(RuntimeError, match="product"):
        assert_no_orphans(report(2))
