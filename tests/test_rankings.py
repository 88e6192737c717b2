"""Customer scores, product classes and monthly results on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from starloom.operators import running
from starloom.plans.monthly_results import budget_variance, month_restatement
from starloom.plans.rankings import abc_classes, rfm_scores

LINES = ("customer_id string, stock_code string, invoice_no string, invoice_date date, quantity int, "
         "unit_price decimal(18,2), discount decimal(18,2)")


def sale(customer, stock, invoice, day, quantity, price, discount=None):
    return customer, stock, invoice, dt.date(2024, 1, day), quantity, Decimal(price), discount and Decimal(discount)


def test_running_total_crosses_blocks(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_ROWS", 3)
    rows = spark.createDataFrame([(i, i * i) for i in range(10, 0, -1)], "n int, value int")
    found = {r.n: (r.place, r.running) for r in running.running_total(rows, ["n"], "value").collect()}
    assert found == {n: (n, sum(i * i for i in range(1, n + 1))) for n in range(1, 11)}


def test_equal_customers_share_the_higher_score(spark):
    lines = [sale("a", "x", "1", 1, 1, "10"), sale("b", "x", "2", 2, 1, "20"), sale("b", "x", "3", 2, 1, "20"),
             sale("c", "x", "4", 2, 1, "30"), sale("c", "x", "C5", 9, -1, "25"), sale("d", "x", None, 4, 2, "50", "0.50"),
             sale("gone", "x", "C6", 9, -1, "5")]
    found = {r[0]: tuple(r)[1:] for r in rfm_scores(spark.createDataFrame(lines, LINES)).collect()}
    day = lambda n: dt.date(2024, 1, n)
    assert found == {"a": (day(1), 1, Decimal("10.00"), 2, 4, 3), "b": (day(2), 2, Decimal("40.00"), 4, 5, 4),
                     "c": (day(2), 1, Decimal("5.00"), 4, 4, 2), "d": (day(4), 0, Decimal("50.00"), 5, 2, 5)}


def test_classes_follow_revenue_ranked_before_a_product(spark):
    lines = [sale("a", "p1", "1", 1, 1, "80"), sale("a", "p3", "1", 1, 1, "5"), sale("a", "p2", "1", 1, 1, "15"),
             sale("a", "p4", "C1", 1, -1, "7"), sale("a", "p0", "C1", 1, -1, "7")]
    found = [tuple(r) for r in abc_classes(spark.createDataFrame(lines, LINES)).orderBy("rank").collect()]
    assert found == [("p1", Decimal("80.00"), 1, 0.8, "A"), ("p2", Decimal("15.00"), 2, 0.95, "B"),
                     ("p3", Decimal("5.00"), 3, 1.0, "C"), ("p0", Decimal("-7.00"), 4, 1.0, "C"),
                     ("p4", Decimal("-7.00"), 5, 1.0, "C")]


def test_budget_rows_add_up_and_a_zero_budget_counts(spark):
    day, month = dt.date(2024, 3, 9), dt.date(2024, 3, 1)
    fact = spark.createDataFrame([("P1", 1, day, Decimal(10)), ("P1", 2, day, Decimal(4)), ("P1", 3, day, Decimal(-1)),
                                  ("P2", 1, day, Decimal(3))],
                                 "profit_center_code string, gl_code bigint, txn_date date, amount decimal(18,2)")
    budget = spark.createDataFrame([("P1", 1, month, Decimal(-5)), ("P1", 1, day, Decimal(-3)), ("P1", 2, month, Decimal(0)),
                                    ("P1", None, month, Decimal(99)), ("P1", 3, month, None), ("P3", 1, month, Decimal(6))],
                                   "profit_center_code string, gl_code bigint, month date, amount decimal(18,2)")
    found = {r[0]: tuple(map(float, (r.actual, r.budget, r.variance, r.unbudgeted))) + (r.variance_share,)
             for r in budget_variance(fact, budget).collect()}
    assert found == {"P1": (13, -8, 21, -1, 21 / 8), "P2": (3, 0, 3, 3, None), "P3": (0, 6, -6, 0, -1)}


def test_late_files_restate_a_month(spark):
    day = dt.date(2024, 3, 9)
    name = lambda feed, date: f"{feed}/raw_finance_transactions_daily_{date}.csv"
    lines = [("P1", 1, name("a", 20240402), 1, 5), ("P1", 1, name("b", 20240331), 1, 7),   # the late file comes first by name
             ("P1", 2, name("b", 20240331), 2, 1), ("P1", 3, name("b", 20240401), 1, 3)]
    classified = spark.createDataFrame(
        [(p, "C1", gl, day, file, row, Decimal(amount), None) for p, gl, file, row, amount in lines],
        "profit_center_code string, cost_center_code string, gl_code bigint, txn_date date, src_file string, "
        "src_row bigint, amount decimal(18,2), reason string")
    row, = month_restatement(classified).collect()
    assert tuple(row) == ("P1", dt.date(2024, 3, 1), Decimal(8), Decimal(9), Decimal(1), 3, 2)
