"""The ledger report on lines and filters made up for the tests."""

import csv
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.plans import report

RAW = ("src_file string, src_row bigint, date string, profit_center_code string, cost_center_code string, "
       "gl_account_code string, amount string, currency string, region string, city string, service_line string")


def line(row, account, amount, profit="P1", cost="C1"):
    return ("day.csv", row, "01/02/2024", profit, cost, account, amount, "NZD", "NZ", "Auckland", 'a "b", c')


LINES = [
    line(1, "4000.0", "1000.5"), line(1, "4000.0", "1000.5"),  # delivered twice, counts twice
    line(2, " 4000", "n/a"), line(3, "5000", "-0.3"), line(4, "5000", None, cost="C2"), line(5, "6000", "2.5", profit="P2"),
    line(6, None, "7", profit="P3", cost=None), *[line(10 + i, str(7000 + i), str(i), profit="P4") for i in range(12)],
    line(30, "7100", "11", profit="P4"),
]
FILTERS = [
    (1, "gl_account", "4000"), (1, "gl_account", "4000.0"), (1, "cost_center", "C1"),  # one code picked twice
    (2, "gl_account", "5000"), (3, "gl_account", "6000"), (4, "cost_center", "C9"),
    (5, "profit_center", "P1"), (5, "gl_account", "6000"), (6, "profit_center", "P3"), (7, "profit_center", "P4"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(LINES, RAW), spark.createDataFrame(FILTERS, "filter_id bigint, axis string, code string"))


def test_figures_of_each_filter(tables):
    found = {r.filter_id: (r.transactions, round(r.total_amount, 6), r.avg_amount and round(r.avg_amount, 6))
             for r in report.report_kpis(*tables).collect()}
    # An unreadable amount counts as a line, and both axes of a filter must match.
    assert found == {1: (3, 2001.0, 667.0), 2: (2, -0.3, -0.15), 3: (1, 2.5, 2.5), 4: (0, 0.0, None), 5: (0, 0.0, None),
                     6: (1, 7.0, 7.0), 7: (13, 77.0, round(77 / 13, 6))}


def test_ten_largest_accounts_with_ties_by_code(tables):
    top = report.report_top_accounts(*tables).filter("filter_id = 7").orderBy("rank").collect()
    assert [(r["rank"], r.gl_account_code, r.amount) for r in top[:3]] == [(1, "7011", 11.0), (2, "7100", 11.0), (3, "7010", 10.0)]
    assert len(top) == 10


def test_published_report_has_text_figures_and_files(tables, tmp_path):
    folder = str(tmp_path / "files")
    found = {r[0]: tuple(r)[1:] for r in report.publish_report(*tables, folder).collect()}
    assert found == {1: ("3", "2,001", "667", 3), 2: ("2", "-0", "-0", 2), 3: ("1", "2", "2", 1), 4: ("0", "0", "nan", None),
                     5: ("0", "0", "nan", None), 6: ("1", "7", "7", 1), 7: ("13", "77", "6", 13)}
    assert not glob.glob(f"{folder}/filter_id=4") and not glob.glob(f"{folder}/filter_id=5")
    path, = glob.glob(f"{folder}/filter_id=1/*.csv")
    with open(path, newline="") as file:
        rows = list(csv.DictReader(file))
    assert list(rows[0]) == RAW.replace(" string", "").replace(" bigint", "").split(", ")[2:]
    assert [row["gl_account_code"] for row in rows] == ["4000"] * 3 and rows[0]["service_line"] == 'a "b", c'


def test_whole_numbers_round_halves_to_even(spark):
    cases = [("0.5", 1, "0"), ("1.5", 1, "2"), ("2.5", 1, "2"), ("-0.5", 1, "-0"), ("-1234567.5", 1, "-1,234,568"), ("5", 2, "2"),
             ("7", 2, "4"), ("2.4999999999", 1, "2"), ("10", 3, "3"), ("999.5", 1, "1,000"), ("0", 5, "0"), ("100", 1, "100"),
             ("12345678901234567890.5", 1, "12,345,678,901,234,567,890")]
    rows = spark.createDataFrame([(Decimal(total), parts) for total, parts, _ in cases], "total decimal(38,10), parts bigint")
    texts = [r[0] for r in rows.select(report.whole_number_text(F.col("total"), F.col("parts"))).collect()]
    assert texts == [text for *_, text in cases]
