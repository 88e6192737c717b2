"""Intake of ledger CSV files with broken rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import ledger_files as lf
from starloom.sources.declared_csv import require_value

FEED = ("src_file string, src_row bigint, date string, profit_center_code string, cost_center_code string, "
        "gl_account_code string, amount string, currency string, region string, city string, service_line string")
GOOD = ("01/02/2024", "P1", "C1", "4000.0", " 12.50 ", "NZD", "NZ", "Auckland", "Water")


def changed(place, value):
    return (*GOOD[:place], value, *GOOD[place + 1:])


ROWS = [GOOD, GOOD, changed(0, None), changed(0, "31/02/2024"), changed(1, " "), changed(2, "n/a"), changed(3, "x"),
        changed(4, "1,5"), changed(4, ""), ("bad", None, "C1", "x", "y", "NZD", "NZ", "Auckland", "Water"), changed(7, 'a "b",\nc')]
CENTERS = "node_code string, node_name string, level string, parent_code string"
ACCOUNTS = "gl_code bigint, gl_name string, node_type string, parent_gl_code bigint"


@pytest.fixture
def landed(spark, tmp_path):
    lines = [("feed1/a_20240201.csv", i, *row) for i, row in enumerate(ROWS)]
    lines += [lines[0], ("feed1/b_20240202.csv", 1, *GOOD)]  # one line delivered twice
    trees = {"gl_accounts": spark.createDataFrame([(4000, "Income", "Category", None), (4100, None, "Account", 4000)], ACCOUNTS),
             "cost_centers": spark.createDataFrame([("C1", "Depot", "Unit", " "), ("C2", " ", "", None)], CENTERS),
             "profit_centers": spark.createDataFrame([("P1", "Harbour > East", "Site", None)], CENTERS)}
    folder = str(tmp_path / "landing")
    lf.write_ledger_files(spark.createDataFrame(lines, FEED), trees, folder)
    return folder


def test_every_file_gets_a_receipt_and_refused_rows_keep_their_reason(spark, landed, tmp_path):
    target = str(tmp_path / "taken")
    found = {tuple(row) for row in lf.take_in_ledger_files(spark, landed, target).collect()}
    # White space alone is a value; a row that lacks a cell and has an unreadable one counts as missing.
    assert found == {("feed1/a_20240201.csv", 11, 5, 3, 3), ("feed1/b_20240202.csv", 1, 1, 0, 0), ("gl_accounts.csv", 2, 1, 1, 0),
                     ("cost_centers.csv", 2, 1, 1, 0), ("profit_centers.csv", 1, 1, 0, 0)}
    refused = spark.read.parquet(f"{target}/refused").filter("table = 'feed'")
    reasons = {row.n: row.reason for row in refused.select("reason", F.get_json_object("row", "$.src_row").cast("int").alias("n")).collect()}
    assert reasons == {3: "malformed: date", 5: "missing: cost_center_code", 6: "malformed: gl_account_code",
                       7: "malformed: amount", 8: "missing: amount", 9: "missing: profit_center_code"}
    feed = spark.read.parquet(f"{target}/feed")
    assert {"date": "timestamp_ntz", "gl_account_code": "bigint", "amount": "double"}.items() <= dict(feed.dtypes).items()
    assert feed.filter("src_row = 10").first().city == 'a "b",\nc'


def test_an_account_without_a_code_fails_the_run(spark, landed):
    lf.write_ledger_files(spark.createDataFrame([], FEED), {"gl_accounts": spark.createDataFrame([(None, "Lost", "Account", 4000)], ACCOUNTS)}, landed)
    with pytest.raises(ValueError, match="no gl_code"):
        lf.read_ledger_files(spark, landed)
    require_value(spark.range(2), "id")


def test_the_load_reads_the_files_and_repeats_without_change(spark, landed, tmp_path):
    target = str(tmp_path / "star")
    first = {tuple(row) for row in lf.load_ledger_files(spark, landed, target).collect()}
    assert ("stg_transaction", 12) in first and ("stg_gl_account", 2) in first
    fact = lambda: sorted(map(str, spark.read.parquet(f"{target}/fact_financial_transaction").collect()))
    before = fact()
    assert {tuple(row) for row in lf.load_ledger_files(spark, landed, target).collect()} == first and fact() == before
