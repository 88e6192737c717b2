"""Load runs as queries: each writes a fresh star below the shared checkpoint folder.

The functions take ``(spark, data_dir)``, run one or more loads of ``data_dir``'s raw
tables into a new folder below ``spark.checkpoint.dir`` and return what the run reports
or what the written tables hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import file_date_from_path
from starloom.plans import sales as sal
from starloom.plans import warehouse as wh
from starloom.plans.customer_history import history_changes, merge_customer_lines
from starloom.session import materialize, scratch_path
from starloom.sources import read_table
from starloom.sources.releases import ReleaseStore

# Last feed date of the first run in the two-run loads.
FIRST_RUN_LAST_FILE_DATE = dt.date(2023, 12, 31)
# Run date used when the daily shop load is run as a query.
DAILY_RUN_DATE = dt.date(2023, 6, 15)


def _finance_inputs(spark: SparkSession, data_dir: str):
    return [read_table(spark, data_dir, n) for n in
            ["finance_txn_raw", "gl_accounts", "cost_centers", "profit_centers"]]


def _files_until(raw: DataFrame, last: dt.date) -> DataFrame:
    return raw.filter(file_date_from_path("src_file") <= F.lit(last))


def finance_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, gl, cost, profit = _finance_inputs(spark, data_dir)
    target = scratch_path(spark, "finance-incremental")
    wh.run_finance_load(spark, _files_until(raw, FIRST_RUN_LAST_FILE_DATE), gl, cost, profit,
                        target, run=1)
    wh.run_finance_load(spark, raw, gl, cost, profit, target, run=2)
    return wh.finance_fact_natural(spark, target)


def _sales_inputs(spark: SparkSession, data_dir: str):
    return [read_table(spark, data_dir, n) for n in
            ["online_sales_raw", "product_members", "customer_members"]]


def sales_incremental_members(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, products, customers = _sales_inputs(spark, data_dir)
    target = scratch_path(spark, "sales-incremental")
    wh.run_sales_load(spark, _files_until(raw, FIRST_RUN_LAST_FILE_DATE), products, customers,
                      target, run=1)
    wh.run_sales_load(spark, raw, products, customers, target, run=2)
    product = spark.read.parquet(f"{target}/dim_product").select(
        F.lit("product").alias("dim"), F.col("stock_code").alias("code"),
        F.col("description").alias("attribute"), F.col("product_key").alias("key"),
        F.col("run").cast("int").alias("added_in"))
    customer = spark.read.parquet(f"{target}/dim_customer").select(
        F.lit("customer").alias("dim"), F.col("customer_id").alias("code"),
        F.col("country").alias("attribute"), F.col("customer_key").alias("key"),
        F.col("run").cast("int").alias("added_in"))
    return product.unionByName(customer)


def customer_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored country history after a later load, each version marked by what the load did to it."""
    raw = read_table(spark, data_dir, "online_sales_raw")
    later = raw.filter(~F.coalesce(file_date_from_path("src_file") <= F.lit(FIRST_RUN_LAST_FILE_DATE), F.lit(False)))
    store = ReleaseStore(spark, scratch_path(spark, "customer-history"))
    first, second = [merge_customer_lines(store, sal.accepted_lines(sal.clean_sales_lines(lines)))
                     for lines in (_files_until(raw, FIRST_RUN_LAST_FILE_DATE), later)]
    return history_changes(first, second)


def sales_daily_file_run(spark: SparkSession, data_dir: str,
                         run_date: dt.date = DAILY_RUN_DATE) -> DataFrame:
    """The nightly shop load of one run date's files (no catch-up of other dates)."""
    raw, products, customers = _sales_inputs(spark, data_dir)
    todays = raw.filter(F.endswith("src_file", F.lit(f"{run_date:%Y%m%d}.csv")))  # a test that the scan can use
    run = int(run_date.strftime("%Y%m%d"))
    fact = wh.run_sales_load(spark, todays, products, customers,
                             scratch_path(spark, "sales-daily"), run=run)
    return fact.select("src_file", "src_row", "invoice_no", "stock_code", "customer_id",
                       "date_key", "quantity", "unit_price", "discount", "shipping_cost",
                       "product_key", "customer_key")


def star_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose dimension key finds no member, per star and dimension.

    Fails when there is any.
    """
    raw, products, customers = _sales_inputs(spark, data_dir)
    sales_target = scratch_path(spark, "sales-star")
    wh.run_sales_load(spark, raw, products, customers, sales_target)
    fin_inputs = _finance_inputs(spark, data_dir)
    fin_target = scratch_path(spark, "finance-star")
    wh.run_finance_load(spark, *fin_inputs, fin_target)
    checks = [("sales", d, sales_target, "fact_sales", f"dim_{d}", k) for d, k in
              [("product", "product_key"), ("customer", "customer_key"),
               ("warehouse", "warehouse_key"), ("category", "category_key"),
               ("shipment", "shipment_key"), ("order_info", "order_info_key")]]
    checks += [("finance", d, fin_target, "fact_financial_transaction", f"dim_{d}", k) for d, k in
               [("profit_center", "profit_center_key"), ("cost_center", "cost_center_key"),
                ("gl_account", "gl_account_key"), ("date", "date_key")]]
    out = None
    for star, dim, target, fact_name, dim_name, key in checks:
        fact = spark.read.parquet(f"{target}/{fact_name}").select(key)
        members = spark.read.parquet(f"{target}/{dim_name}").select(
            F.col(key).alias("_member")).distinct()
        orphan = F.col("_member").isNull()
        counted = fact.join(members, fact[key] == members["_member"], "left").agg(
            F.count(F.lit(1)).alias("fact_rows"), F.count_if(orphan).alias("orphans"))
        size = spark.read.parquet(f"{target}/{dim_name}").agg(F.count(F.lit(1)).alias("members"))
        part = counted.crossJoin(size).select(
            F.lit(star).alias("star"), F.lit(dim).alias("dimension"), "fact_rows", "members",
            "orphans")
        out = part if out is None else out.unionByName(part)
    report = materialize(out)
    assert_no_orphans(report)
    return report


def assert_no_orphans(report: DataFrame) -> None:
    """Fail the run when any fact reference finds no member."""
    bad = report.filter(F.col("orphans") > 0).limit(1).collect()
    if bad:
        raise RuntimeError(f"fact rows reference missing members: {bad[0].asDict()}")


__all__ = ["assert_no_orphans", "customer_history_merge", "finance_incremental_load",
           "sales_daily_file_run", "sales_incremental_members", "star_key_orphans", "sal"]
