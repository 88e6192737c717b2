import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import (
    clean_text,
    integer_code,
    money_value,
    normalise_code,
    parse_day_first,
    parse_int32,
    smart_date_key,
    strip_edges,
)


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("v")).first()["v"]


def test_clean_text_na_tokens_and_blanks(spark):
    assert _one(spark, "N/A", clean_text) is None
    assert _one(spark, "", clean_text) is None
    assert _one(spark, " \t\n ", clean_text) is None
    assert _one(spark, " n/a ", clean_text) == "n/a"  # token only when it is the whole cell
    assert _one(spark, "\tAbc d ", clean_text) == "Abc d"
    assert _one(spark, None, clean_text) is None


def test_parse_int32(spark):
    rows = [(" 7 ", 7, False), ("5.0", None, False), ("1_000", 1000, False), ("-3", -3, False),
            ("99999999999", None, True), ("1__0", None, False), ("abc", None, False),
            ("2147483647", 2147483647, False), ("-2147483649", None, True)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    value, oor = parse_int32(clean_text(F.col("s")))
    got = df.select("s", value.alias("v"), oor.alias("o")).collect()
    assert [(r["s"], r["v"], r["o"]) for r in got] == rows


def test_money_value(spark):
    rows = [("1.005", Decimal("1.01"), False), ("-0.005", Decimal("-0.01"), False),
            ("0.00499999999999", Decimal("0.00"), False), ("1e3", Decimal("1000.00"), False), ("abc", None, False), ("NAN", None, False),
            ("Infinity", None, True), ("12345678901234567890", None, True),
            ("999999999999999.99", Decimal("999999999999999.99"), False),
            ("1000000000000000", None, True)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    value, oor = money_value(clean_text(F.col("s")))
    got = df.select("s", value.alias("v"), oor.alias("o")).collect()
    assert [(r["s"], r["v"], r["o"]) for r in got] == rows


def test_day_first_dates(spark):
    cases = {"31/12/2020": dt.datetime(2020, 12, 31), "1/2/2020 0:30": dt.datetime(2020, 2, 1, 0, 30),
             "13/01/2023 13:00:05": dt.datetime(2023, 1, 13, 13, 0, 5),
             "05-01-2023": dt.datetime(2023, 1, 5), "2023-01-05": dt.datetime(2023, 1, 5),
             "31/02/2023": None, "12/31/2020": None, "not a date": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_day_first(strip_edges("s")).alias("t")).collect()}
    assert got == cases


def test_codes_and_keys(spark):
    assert _one(spark, " 4000.0 ", integer_code) is None  # expects stripped text
    assert _one(spark, "4000.0", integer_code) == 4000
    assert _one(spark, "4000.5", integer_code) is None
    assert _one(spark, " 4000.0\t", normalise_code) == "4000"
    assert _one(spark, "4000.00", normalise_code) == "4000.00"
    assert _one(spark, "4000.0.0", normalise_code) == "4000.0"
    df = spark.createDataFrame([(dt.date(2023, 6, 5),)], "d date")
    assert df.select(smart_date_key(F.col("d"))).first()[0] == 20230605
