"""Care for the members of a stored shop star: product masters and the purge of old customers.

Both work on the folder that ``warehouse.run_sales_load`` wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import strip_edges
from starloom.plans.sales import CUSTOMER_KEY, PRODUCT_KEY
from starloom.plans.warehouse import read_runs, run_sales_load, write_run
from starloom.session import materialize, scratch_path, written
from starloom.sources import read_table

REMOVED = "removed"
ACTIVE_SINCE = dt.date(2023, 1, 1)


def merge_products(spark: SparkSession, star: str) -> DataFrame:
    """One master record per stock code, whatever its case; returns the written masters.

    A master carries the description and the category that most of its lines have, ties by
    smallest text, and the smallest key of its members as ``master_key``. Descriptions of
    white space only never win. ``product_master_map`` leads from every product key to its
    master and ``fact_sales_master`` from every fact row; the star itself stays as it is.
    """
    dim, fact = read_runs(spark, f"{star}/dim_product"), read_runs(spark, f"{star}/fact_sales")
    code = F.upper("stock_code").alias("product_code")
    named = lambda name: F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))
    texts = (fact.select(code, F.explode(F.array(named("description"), named("category"))).alias("text"))
             .groupBy("product_code", "text").agg(F.count("*").alias("lines"))
             .withColumns({"members": F.lit(0), "key": F.lit(None).cast("bigint")}))
    members = (dim.groupBy(*PRODUCT_KEY).agg(F.min("product_key").alias("key"))
               .select(code, named("description").alias("text"), F.lit(0).alias("lines"), F.lit(1).alias("members"), "key"))
    votes = (texts.unionByName(members).groupBy("product_code", "text.field", "text.value")
             .agg(F.sum("lines").alias("lines"), F.sum("members").alias("members"), F.min("key").alias("key")))
    masters = votes.groupBy("product_code").agg(
        F.min("key").alias("master_key"), _most_used("description").alias("description"),
        _most_used("category").alias("category"), F.sum("members").alias("members"),
        F.sum(F.when(F.col("field") == "category", F.col("lines")).otherwise(0)).alias("lines"))
    masters = _replace(masters, f"{star}/product_master")

    keys = dim.select("product_key", code).distinct().withColumnRenamed("product_code", "member_code")
    keys = keys.join(masters, F.col("member_code").eqNullSafe(F.col("product_code"))).select("product_key", "master_key")
    keys = _replace(keys, f"{star}/product_master_map")
    _replace(fact.select("src_file", "src_row", "product_key").join(keys, "product_key", "left"), f"{star}/fact_sales_master")
    return masters


def _most_used(field: str) -> Column:
    usable = (F.col("field") == field) & (strip_edges("value") != "")
    return F.min(F.when(usable, F.struct((-F.col("lines")).alias("rank"), "value"))).getField("value")


def _replace(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


def purge_customers(spark: SparkSession, star: str, active_since: dt.date = ACTIVE_SINCE) -> DataFrame:
    """Take the ids of customers without a line since ``active_since`` out of the stored star.

    A person is a customer id without one trailing ``.0``; all ids of a person stay or go
    together. Purged members of a country become one member called ``removed``, and their
    fact rows point to it with all amounts kept. Only load runs that hold purged ids are
    rewritten, so a second purge writes nothing. The new rows are complete in the scratch
    folder before a run is replaced, and the purge can be repeated after a stop.

    Returns (customer_id, country, members, lines): the dimension after the purge, with the
    number of former members that a row stands for and of fact rows that refer to it.
    """
    dim, fact = read_runs(spark, f"{star}/dim_customer"), read_runs(spark, f"{star}/fact_sales")
    person = F.regexp_replace("customer_id", r"\.0\z", "").alias("person")
    active = (fact.groupBy(person).agg(F.max("date_key").alias("last"))
              .filter(F.col("last") >= int(f"{active_since:%Y%m%d}")).select("person"))
    gone = materialize(dim.withColumn("person", person).join(active, "person", "left_anti").select(*dim.columns))
    removed = gone.groupBy("country").agg(F.min("customer_key").alias("new_key"), F.min("run").alias("run"))
    moved = materialize(gone.select("customer_key", F.col("country").alias("old_country"))
                        .join(removed.drop("run"), F.col("old_country").eqNullSafe(F.col("country")))
                        .select("customer_key", "new_key").distinct())

    point = lambda rows: (rows.join(moved, "customer_key", "left")
                          .withColumn("customer_id", F.when(F.col("new_key").isNull(), F.col("customer_id")).otherwise(REMOVED))
                          .withColumn("customer_key", F.coalesce("new_key", "customer_key")).drop("new_key").select(*rows.columns))
    renamed = point(dim.groupBy(*CUSTOMER_KEY).agg(F.min("customer_key").alias("customer_key")))
    members = materialize(renamed.groupBy(*CUSTOMER_KEY).agg(F.count("*").alias("members")))

    stale = fact.join(moved, "customer_key").filter((F.col("customer_id") != REMOVED) | (F.col("customer_key") != F.col("new_key")))
    _rewrite_runs(point(fact), stale, f"{star}/fact_sales")
    kept = dim.join(moved, "customer_key", "left_anti").select(*dim.columns)
    merged = removed.select(F.col("new_key").alias("customer_key"), F.lit(REMOVED).alias("customer_id"), "country", "run")
    _rewrite_runs(kept.unionByName(merged), gone.subtract(merged.select(*gone.columns)), f"{star}/dim_customer")

    lines = read_runs(spark, f"{star}/fact_sales").groupBy(*CUSTOMER_KEY).agg(F.count("*").alias("lines"))
    both = members.withColumn("lines", F.lit(0)).unionByName(lines.withColumn("members", F.lit(0)))
    return both.groupBy(*CUSTOMER_KEY).agg(F.sum("members").alias("members"), F.sum("lines").alias("lines"))


def _rewrite_runs(table: DataFrame, stale: DataFrame, path: str) -> None:
    """Replace the load runs of ``path`` that hold ``stale`` rows by their rows of ``table``."""
    runs = [row.run for row in stale.select("run").distinct().collect()]  # one number per nightly load
    if runs:
        fresh = written(table.filter(F.col("run").isin(runs)), "purged-runs")
        for run in runs:
            write_run(fresh.filter(F.col("run") == run).drop("run"), path, run)


def _load_star(spark: SparkSession, data_dir: str) -> str:
    star = scratch_path(spark, "shop-star")
    run_sales_load(spark, *[read_table(spark, data_dir, name) for name in
                            ("online_sales_raw", "product_members", "customer_members")], star)
    return star


def product_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop star and merge its products, so that reports don't split them by spelling."""
    return merge_products(spark, _load_star(spark, data_dir)).drop("master_key")


def customer_data_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop star and purge the customers who have been inactive since 2023."""
    return purge_customers(spark, _load_star(spark, data_dir))
