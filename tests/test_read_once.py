"""Queries parse and read the raw lines once, however often their steps use them."""

import pytest
from test_shop_rules import raw_lines

from starloom.operators import cooccurrence
from starloom.plans import finance as fin
from starloom.plans import forecast, return_risk, shop_jobs
from starloom.plans import sales as sal
from starloom.sources import FINANCE_SOURCE_COLUMNS


@pytest.fixture
def plan(spark):
    """Text of a frame's optimized plan, with all its columns."""
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    yield lambda rows: rows._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")


@pytest.fixture
def shop_dir(spark, tmp_path):
    lines = raw_lines(spark, [{}, {"InvoiceDate": "01/08/2024", "StockCode": "B1"}, {"ReturnStatus": "Returned"}, {"StockCode": "B1"}])
    lines.write.parquet(str(tmp_path / "online_sales_raw.parquet"))
    return str(tmp_path)


def test_filters_on_clean_shop_lines_do_not_parse_again(spark, plan):
    accepted = sal.accepted_lines(sal.clean_sales_lines(raw_lines(spark, [{}])))
    assert plan(accepted.filter("quantity > 0")).count("d-M-yyyy") == 1


def test_filters_on_staged_ledger_lines_do_not_parse_again(spark, plan):
    columns = ", ".join(["src_file string", "src_row bigint", *[f"{name} string" for name in FINANCE_SOURCE_COLUMNS]])
    staged = fin.stage_transactions(spark.createDataFrame([("f", 1, *["1"] * len(FINANCE_SOURCE_COLUMNS))], columns))
    assert plan(staged.filter("problem IS NULL")).count("d-M-yyyy") == 1


def test_cohorts_read_the_lines_once(spark, plan, shop_dir):
    assert plan(shop_jobs.customer_cohort_retention(spark, shop_dir)).count("d-M-yyyy") == 1


def test_price_history_and_forecast_read_written_lines(spark, plan, shop_dir):
    for query in (shop_jobs.sales_price_history, forecast.category_demand_forecast):
        assert "d-M-yyyy" not in plan(query(spark, shop_dir))


def test_models_and_pairs_get_written_lines(spark, plan, shop_dir, monkeypatch):
    seen = []
    for module, name, query in [(return_risk, "fit_return_model", return_risk.return_risk_classifier),
                                (cooccurrence, "assign_dense_keys", shop_jobs.sales_basket_pairs)]:
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda rows, *more, real=real, **named: seen.append(plan(rows)) or real(rows, *more, **named))
        query(spark, shop_dir)
    assert len(seen) == 2 and not any("d-M-yyyy" in text for text in seen)
