"""Monthly results per profit centre: against the budget, and as first published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import file_date_from_path
from starloom.plans.finance import GRAIN, eligible_lines
from starloom.plans.ledger_jobs import model
from starloom.sources import read_table


def budget_variance(fact: DataFrame, budget: DataFrame) -> DataFrame:
    """Actual and budgeted amounts per profit centre and month, and what was booked without a budget.

    Repeated budget rows add up; those without account, month or amount are left out. Both
    sides are summed per account before they meet, so no join repeats a row.
    """
    cell = ["profit_center_code", "gl_code", "month"]
    actual = (fact.withColumn("month", F.trunc("txn_date", "month")).groupBy(*cell)
              .agg(F.sum("amount").alias("actual")))
    planned = (budget.withColumn("month", F.trunc("month", "month")).dropna(subset=["gl_code", "month", "amount"])
               .groupBy(*cell).agg(F.sum("amount").alias("budget")))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")
    months = actual.join(planned, cell, "full").groupBy("profit_center_code", "month").agg(
        total("actual").alias("actual"), total("budget").alias("budget"),
        total(F.when(F.col("budget").isNull(), F.col("actual"))).alias("unbudgeted"))
    variance = (F.col("actual") - F.col("budget")).cast("decimal(38,2)")
    share = F.when(F.col("budget") != 0, variance.cast("double") / F.abs("budget").cast("double"))
    return months.select("profit_center_code", "month", "actual", "budget", variance.alias("variance"),
                         share.alias("variance_share"), "unbudgeted")


def finance_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger fact against the monthly budget."""
    return budget_variance(model(spark, data_dir).fact, read_table(spark, data_dir, "finance_budget"))


def month_restatement(classified: DataFrame) -> DataFrame:
    """Each month's result from files dated within the month, and from all files.

    The first line of a grain wins in both; a file without a date counts as late.
    """
    on_time = F.coalesce(file_date_from_path("src_file") <= F.last_day("txn_date"), F.lit(False))
    line = F.struct("src_file", "src_row", "amount", on_time.alias("on_time"))
    grains = eligible_lines(classified).groupBy(*GRAIN).agg(
        F.min(line).alias("final"), F.min(F.when(on_time, line)).alias("published"))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")
    months = grains.groupBy("profit_center_code", F.trunc("txn_date", "month").alias("month")).agg(
        total("published.amount").alias("published"), total("final.amount").alias("final"),
        F.count("*").alias("fact_rows"), F.count_if(~F.col("final.on_time")).alias("late_rows"))
    return months.select("profit_center_code", "month", "published", "final",
                         (F.col("final") - F.col("published")).cast("decimal(38,2)").alias("restated"),
                         "fact_rows", "late_rows")


def finance_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How feed files that came after month end changed each profit centre's result."""
    return month_restatement(model(spark, data_dir).classified)
