"""Customers and products ranked by what they bring in, from accepted shop lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.running import running_total
from starloom.plans import sales as s
from starloom.session import materialize
from starloom.sources import read_table


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return s.accepted_lines(s.clean_sales_lines(read_table(spark, data_dir, "online_sales_raw")))


def fifths(rows: DataFrame, measure: str, score: str) -> DataFrame:
    """(``measure``, ``score``) per distinct value: the fifth of all rows it reaches, 5 for the highest.

    Equal values share a score, that of the last row among them.
    """
    counts = rows.groupBy(measure).agg(F.count("*").alias("_rows"))
    total = rows.count()
    return running_total(counts, [measure], "_rows").select(
        measure, F.ceil(F.col("running") * 5 / F.lit(total)).cast("int").alias(score))


def rfm_scores(accepted: DataFrame) -> DataFrame:
    """Recency, frequency and value scores (1 to 5) of every customer with a purchase.

    A purchase has a positive quantity; ``net`` also counts the customer's cancellations.
    """
    bought: Column = F.col("quantity") > 0
    customers = materialize(accepted.groupBy("customer_id").agg(
        F.max(F.when(bought, F.col("invoice_date"))).alias("last_purchase"),
        F.count_distinct(F.when(bought, F.col("invoice_no"))).alias("orders"),
        s.money_sum(s.line_net()).alias("net"),
        F.count_if(bought).alias("_purchases")).filter("_purchases > 0").drop("_purchases"))
    scored = customers
    for measure, score in (("last_purchase", "recency_score"), ("orders", "frequency_score"), ("net", "value_score")):
        scored = scored.join(fifths(customers, measure, score), measure)
    return scored.select("customer_id", "last_purchase", "orders", "net", "recency_score", "frequency_score", "value_score")


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to address: customers scored on how lately, how often and how much they buy."""
    return rfm_scores(_accepted(spark, data_dir))


def abc_classes(accepted: DataFrame) -> DataFrame:
    """Products by falling net revenue: A up to 80 % of all positive revenue, B up to 95 %, then C.

    The product that crosses a limit still belongs to the better class.
    """
    products = accepted.groupBy("stock_code").agg(s.money_sum(s.line_net()).alias("net")).select(
        "stock_code", "net", (-F.col("net")).alias("_falling"),
        F.greatest(F.col("net"), F.lit(0)).cast("decimal(28,2)").alias("_income"))
    ranked = running_total(products, ["_falling", "stock_code"], "_income")
    ranked = ranked.crossJoin(F.broadcast(products.agg(F.sum("_income").alias("_total"))))  # one row
    before = (F.col("running") - F.col("_income")).cast("decimal(30,2)") * 100
    total = F.col("_total").cast("decimal(30,2)")
    return ranked.select(
        "stock_code", "net", F.col("place").alias("rank"),
        F.when(total > 0, F.col("running").cast("double") / total.cast("double")).alias("share"),
        F.when(before < total * 80, "A").when(before < total * 95, "B").otherwise("C").alias("class"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stock to watch closely: products classed by their part in total revenue."""
    return abc_classes(_accepted(spark, data_dir))
