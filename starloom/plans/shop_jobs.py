"""Shop queries over a data folder: cleaning, dimensions, fact and sales analyses.

Each public function takes ``(spark, data_dir)`` and reads ``online_sales_raw`` (and the
existing member tables where needed) from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import NA_TOKENS, file_date_from_path, strip_edges
from starloom.operators.keys import assign_dense_keys
from starloom.operators.sequences import change_versions
from starloom.plans import sales as s
from starloom.plans.customer_history import merge_customer_lines
from starloom.plans.warehouse import run_sales_load
from starloom.session import scratch_path
from starloom.sources import SALES_SOURCE_COLUMNS, read_table
from starloom.sources.releases import ReleaseStore


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "online_sales_raw")


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return s.accepted_lines(s.clean_sales_lines(_raw(spark, data_dir)))


def sales_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return s.clean_sales_lines(_raw(spark, data_dir)).select(*s.CLEAN_COLUMNS)


def sales_load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return s.load_counters(s.clean_sales_lines(_raw(spark, data_dir)))


def _small_dim(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    key, natural_key = s.SMALL_DIMS[name]
    return s.small_dimension(_accepted(spark, data_dir), natural_key, key)


def sales_dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _small_dim(spark, data_dir, "warehouse")


def sales_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _small_dim(spark, data_dir, "category")


def sales_dim_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _small_dim(spark, data_dir, "shipment")


def sales_dim_order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _small_dim(spark, data_dir, "order_info")


def sales_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return s.product_dimension(_accepted(spark, data_dir),
                               read_table(spark, data_dir, "product_members"))


def sales_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return s.customer_dimension(_accepted(spark, data_dir),
                                read_table(spark, data_dir, "customer_members"))


# DuckDB statement of member_duplicates over the two member tables.
MEMBER_DUPLICATES_SQL = """
SELECT 'product' AS dim, stock_code AS code, description AS attribute, count(*) AS rows,
       min(product_key) AS min_key, max(product_key) AS max_key
FROM product_members GROUP BY stock_code, description HAVING count(*) >= 2
UNION ALL
SELECT 'customer', customer_id, country, count(*), min(customer_key), max(customer_key)
FROM customer_members GROUP BY customer_id, country HAVING count(*) >= 2
"""


def member_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for dim, table, code, attr, key in [
            ("product", "product_members", "stock_code", "description", "product_key"),
            ("customer", "customer_members", "customer_id", "country", "customer_key")]:
        per = read_table(spark, data_dir, table).groupBy(
            F.col(code).alias("code"), F.col(attr).alias("attribute")).agg(
            F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"),
            F.max(key).alias("max_key"))
        part = per.filter(F.col("rows") >= 2).select(F.lit(dim).alias("dim"), "code",
                                                     "attribute", "rows", "min_key", "max_key")
        out = part if out is None else out.unionByName(part)
    return out


def _variants(accepted: DataFrame, members: DataFrame, code: str, attr: str) -> DataFrame:
    """Pairs per code over accepted lines and members: (code, attr, lines, members)."""
    line_pairs = accepted.groupBy(code, attr).agg(F.count(F.lit(1)).alias("lines"),
                                                  F.lit(0).cast("bigint").alias("members"))
    member_pairs = members.groupBy(code, attr).agg(F.lit(0).cast("bigint").alias("lines"),
                                                   F.count(F.lit(1)).alias("members"))
    return (line_pairs.unionByName(member_pairs).groupBy(code, attr)
            .agg(F.sum("lines").alias("lines"), F.sum("members").alias("members")))


def product_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _variants(_accepted(spark, data_dir),
                      read_table(spark, data_dir, "product_members"),
                      "stock_code", "description")
    per = pairs.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("lines").alias("lines"),
        F.sum("members").alias("members"),
        F.min(F.when(F.col("description").isNotNull(),
                     F.struct((-F.length("description")).alias("neg_len"),
                              F.col("description").alias("d")))).alias("best"))
    return per.filter(F.col("variants") >= 2).select(
        "stock_code", "variants", F.col("lines").cast("bigint"),
        F.col("members").cast("bigint"),
        F.col("best.d").alias("longest"))


def customer_country_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _variants(_accepted(spark, data_dir),
                      read_table(spark, data_dir, "customer_members"),
                      "customer_id", "country")
    main = F.min(F.when(F.col("country").isNotNull() & (F.col("lines") > 0),
                        F.struct((-F.col("lines")).alias("neg"), F.col("country").alias("c"))))
    per = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("countries"), F.sum("lines").alias("lines"),
        F.sum("members").alias("members"), main.alias("main"))
    return per.filter(F.col("countries") >= 2).select(
        "customer_id", "countries", F.col("lines").cast("bigint"),
        F.col("members").cast("bigint"), F.col("main.c").alias("main_country"))


def sales_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir).filter(F.col("invoice_no").isNotNull())
    gross = F.col("quantity").cast("decimal(38,10)") * F.col("unit_price")
    return lines.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity").cast("bigint"), F.lit(0).cast("bigint")).alias("quantity"),
        s.money_sum(gross).alias("gross"),
        s.money_sum(s.line_net()).alias("net"),
        s.money_sum(F.col("shipping_cost")).alias("shipping"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("invoice_date").alias("invoice_date"),
    ).select("invoice_no", "lines", "quantity", "gross", "net", "shipping",
             F.upper(F.substring("invoice_no", 1, 1)).eqNullSafe("C").alias("cancelled"),
             "customers", "invoice_date")


def sales_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    return lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        s.money_sum(s.line_net()).alias("net"),
        F.count_if(F.lower("return_status") == "returned").alias("returned_lines"),
        F.count_distinct("country").alias("countries"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"))


def sales_monthly_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    return lines.groupBy(F.trunc("invoice_date", "month").alias("month"), "country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("quantity").cast("bigint"), F.lit(0).cast("bigint")).alias("quantity"),
        s.money_sum(s.line_net()).alias("net"))


def sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _raw(spark, data_dir).dropDuplicates(["src_file", "src_row"])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in SALES_SOURCE_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                 F.count_if(F.col(c).isin(NA_TOKENS)).alias(f"{c}__na"),
                 F.count_if(~F.col(c).isin(NA_TOKENS) & (strip_edges(F.col(c)) == ""))
                 .alias(f"{c}__blank")]
    wide = lines.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__na`, `{c}__blank`" for c in SALES_SOURCE_COLUMNS)
    long = wide.selectExpr(
        "_rows", f"stack({len(SALES_SOURCE_COLUMNS)}, {stack}) as "
        "(column_name, null_cells, na_token_cells, blank_cells)")
    missing = F.col("null_cells") + F.col("na_token_cells") + F.col("blank_cells")
    return long.select("column_name", F.col("_rows").alias("rows"), "null_cells",
                       "na_token_cells", "blank_cells", missing.alias("missing_cells"),
                       F.try_divide(missing, F.col("_rows")).cast("double").alias("missing_share"))


def duplicate_report(raw: DataFrame, content_cols: list[str]) -> DataFrame:
    """Per source file: lines, deliveries, and lines repeating an earlier line's content."""
    deliveries = raw.groupBy("src_file", "src_row").agg(F.count(F.lit(1)).alias("copies"))
    per_file_delivery = deliveries.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("rows"),
        F.max("copies").alias("max_copies"), F.min("copies").alias("min_copies"))
    lines = raw.dropDuplicates(["src_file", "src_row"])
    contents = lines.groupBy("src_file", *content_cols).agg(F.count(F.lit(1)).alias("n"))
    repeated = contents.groupBy("src_file").agg(
        F.sum(F.col("n") - 1).alias("repeated_lines"),
        F.count(F.lit(1)).alias("distinct_contents"))
    return per_file_delivery.join(repeated, "src_file")


# DuckDB statement of sales_duplicate_lines over online_sales_raw.
SALES_DUPLICATE_LINES_SQL = """
WITH copies AS (
    SELECT src_file, src_row, count(*) AS n FROM online_sales_raw GROUP BY src_file, src_row
), files AS (
    SELECT src_file, count(*) AS lines, max(n) AS deliveries FROM copies GROUP BY src_file
), lines AS (
    SELECT DISTINCT ON (src_file, src_row) * FROM online_sales_raw
), contents AS (
    SELECT src_file, count(*) AS distinct_contents
    FROM (SELECT DISTINCT src_file, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, Discount, PaymentMethod, ShippingCost, Category, SalesChannel, ReturnStatus, ShipmentProvider, WarehouseLocation, OrderPriority FROM lines) GROUP BY src_file
)
SELECT f.src_file, f.lines, f.deliveries, f.lines - c.distinct_contents AS repeated_lines,
       c.distinct_contents
FROM files f JOIN contents c USING (src_file)
"""


def sales_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = duplicate_report(_raw(spark, data_dir), SALES_SOURCE_COLUMNS)
    return rep.select("src_file", "lines", F.col("max_copies").alias("deliveries"),
                      F.col("repeated_lines").cast("bigint"), "distinct_contents")


def sales_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    lagged = lines.select(
        F.datediff(file_date_from_path("src_file"), F.col("invoice_date")).alias("lag_days"),
        "invoice_no")
    per = lagged.groupBy("lag_days").agg(F.count(F.lit(1)).alias("lines"),
                                         F.count_distinct("invoice_no").alias("invoices"))
    return per.select(F.col("lag_days").cast("int"), "lines", "invoices",
                      (F.col("lines") / F.sum("lines").over(Window.partitionBy()))
                      .alias("share"))


def stock_code_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    pairs = lines.groupBy("stock_code", "description").agg(
        F.min(F.struct("src_file", "src_row")).alias("first"))
    keyed = assign_dense_keys(pairs, ["stock_code", "description"], "member_key")
    return keyed.select("stock_code", "description", "member_key",
                        F.col("first.src_file").alias("first_src_file"),
                        F.col("first.src_row").alias("first_src_row"))


def _top_per_group(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= k)


def sales_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    per = lines.groupBy("category", "stock_code").agg(
        s.money_sum(s.line_net()).alias("net"),
        F.coalesce(F.sum("quantity").cast("bigint"), F.lit(0).cast("bigint")).alias("quantity"),
        F.count(F.lit(1)).alias("lines"))
    top = _top_per_group(per, ["category"], [F.desc("net"), F.asc("stock_code")], 10)
    return top.select("category", "rank", "stock_code", "net", "quantity", "lines")


def sales_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    per = lines.groupBy("category", "shipment_provider", "sales_channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.lower("return_status") == "returned").alias("returned"))
    return per.withColumn("rate", F.col("returned") / F.col("lines"))


def sales_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir).filter(F.col("invoice_no").isNotNull())
    invoices = lines.groupBy("invoice_no").agg(
        F.min("invoice_date").alias("first_date"), F.min("country").alias("country"),
        F.sum(s.line_net()).alias("net"))
    cancelled = F.upper(F.substring("invoice_no", 1, 1)) == "C"
    return invoices.groupBy(F.trunc("first_date", "month").alias("month"), "country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(cancelled).alias("cancelled"),
        s.money_sum(F.when(cancelled, F.col("net"))).alias("cancelled_net"),
    ).withColumn("share", F.col("cancelled") / F.col("invoices"))


def sales_warehouse_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    return lines.groupBy("warehouse_location", "shipment_provider", "order_priority").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.coalesce(F.sum("shipping_cost"), F.lit(0)).cast("decimal(38,2)").alias("shipping"),
        F.avg(F.col("shipping_cost").cast("double")).alias("avg_shipping"))


def sales_top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    per = lines.groupBy("country", "customer_id").agg(
        F.coalesce(F.sum(s.line_net()), F.lit(0)).alias("exact_net"),
        F.count_distinct("invoice_no").alias("invoices"))
    per = per.withColumn("net", F.round("exact_net", 2)
                         .cast("decimal(38,2)"))
    totals = per.groupBy(F.col("country").alias("_country")).agg(F.sum("exact_net").alias("country_net"))
    top = _top_per_group(per, ["country"], [F.desc("net"), F.asc("customer_id")], 5)
    share = F.col("exact_net").cast("double") / F.col("country_net").cast("double")
    return (top.join(totals, F.col("country").eqNullSafe(F.col("_country")))
            .select("country", "rank", "customer_id", "net", "invoices",
                    F.when(F.col("country_net") != 0, share).alias("share")))


def sales_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    daily = lines.groupBy("country", "invoice_date").agg(
        F.coalesce(F.sum(s.line_net()), F.lit(0)).alias("exact_net"))
    day_number = F.unix_date("invoice_date")
    trailing = (Window.partitionBy("country").orderBy(day_number).rangeBetween(-6, 0))
    net_7d = F.sum("exact_net").over(trailing)
    return daily.select(
        "country", "invoice_date",
        F.round("exact_net", 2).cast("decimal(38,2)").alias("net"),
        F.round(net_7d, 2).cast("decimal(38,2)").alias("net_7d"),
        (F.round(net_7d, 2).cast("double") / 7).alias("avg_7d"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = _accepted(spark, data_dir).filter(F.col("quantity") > 0).select(
        "customer_id", F.trunc("invoice_date", "month").alias("month"),
        s.line_net().alias("net"))
    monthly = purchases.groupBy("customer_id", "month").agg(F.sum("net").alias("net"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months_since = ((F.year("month") - F.year("cohort_month")) * 12
                    + F.month("month") - F.month("cohort_month")).cast("int")
    per = monthly.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), s.money_sum(F.col("net")).alias("net"))
    # Every customer of a cohort buys in its first month.
    cohort_size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return per.withColumn("cohort_size", cohort_size).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "net")


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir)
    return lines.groupBy(F.trunc("invoice_date", "month").alias("month"), "country").agg(
        F.approx_count_distinct("customer_id", 0.01).alias("customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_net_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir).withColumn("net", s.line_net().cast("double")).filter(
        F.col("net").isNotNull())
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("net", 0.5, 1000).alias("p50"),
        F.percentile_approx("net", 0.9, 1000).alias("p90"))


def approx_top_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty stock codes by lines: counted exactly with map-side partial counts."""
    per = _accepted(spark, data_dir).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"))
    top = per.orderBy(F.desc("lines"), F.asc("stock_code")).limit(20)
    return top.select(F.row_number().over(
        Window.orderBy(F.desc("lines"), F.asc("stock_code"))).cast("int").alias("rank"),
        "stock_code", "lines")


def sales_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _accepted(spark, data_dir).filter(F.col("unit_price").isNotNull())
    versions = change_versions(lines, "stock_code", ["invoice_date", "src_file", "src_row"],
                               "unit_price", "invoice_date")
    return versions.select("stock_code", "version", "unit_price", "valid_from", "valid_to",
                           "lines")


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country history that a first load of all lines stores."""
    return merge_customer_lines(ReleaseStore(spark, scratch_path(spark, "customer-history")), _accepted(spark, data_dir))


def export_raw_lines_csv(raw: DataFrame, path: str) -> None:
    """Write raw shop lines back as one header CSV per source file, in line order."""
    from starloom.sources import write_csv_per_group

    write_csv_per_group(raw.withColumn("source_file", F.col("src_file")), path, "source_file",
                        ["src_row", *SALES_SOURCE_COLUMNS], sort_cols=["src_row"], unique_cols=["src_row"])


def reload_raw_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-file CSV export back with an all-text schema."""
    from starloom.sources import read_text_csv

    df = read_text_csv(spark, path, ["src_row", *SALES_SOURCE_COLUMNS], with_source=True)
    folder = F.regexp_extract("_source_path", r"source_file=([^/]+)/[^/]+$", 1)
    # The file path is URL-encoded once more than the partition folder name.
    return df.select(F.url_decode(F.url_decode(folder)).alias("src_file"),
                     F.col("src_row").cast("bigint").alias("src_row"), *SALES_SOURCE_COLUMNS)


def load_shop_files(spark: SparkSession, folder: str, product_members: DataFrame, customer_members: DataFrame, target: str,
                    run: int = 1) -> DataFrame:
    """The nightly shop load from a folder of daily CSV files; returns the fact rows of the run."""
    return run_sales_load(spark, reload_raw_lines_csv(spark, folder), product_members, customer_members, target, run)


def sales_csv_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = scratch_path(spark, "sales-csv")
    export_raw_lines_csv(_raw(spark, data_dir), folder)
    return reload_raw_lines_csv(spark, folder)


BASKET_PAIR_COUNT = 100


def basket_items(accepted: DataFrame, *more: Column) -> DataFrame:
    """(basket, item): invoices with their stock codes, sold lines only; ``more`` columns come first."""
    return (accepted.filter(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull()
                            & (F.col("quantity") > 0))
            .select(*more, F.col("invoice_no").alias("basket"), F.col("stock_code").alias("item")))


def sales_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 stock-code pairs on most invoices, with support, confidence and lift."""
    from starloom.operators.cooccurrence import top_cooccurring_pairs

    pairs = top_cooccurring_pairs(basket_items(_accepted(spark, data_dir)), BASKET_PAIR_COUNT)
    return pairs.select(*pair_measures())


def sales_basket_pairs_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 stock-code pairs on most invoices within each category, with the same measures."""
    from starloom.operators.cooccurrence import top_cooccurring_pairs_per_group

    lines = _accepted(spark, data_dir)
    pairs = top_cooccurring_pairs_per_group(basket_items(lines, F.col("category").alias("group")), BASKET_PAIR_COUNT)
    return pairs.select(F.col("group").alias("category"), *pair_measures())


def pair_measures() -> list[Column]:
    invoices, total = F.col("baskets"), F.col("total_baskets")
    return [
        F.col("rank").cast("int").alias("rank"), F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"), invoices.alias("invoices"),
        (invoices / total).alias("support"), (invoices / F.col("count_a")).alias("confidence"),
        (invoices.cast("double") * total / (F.col("count_a").cast("double") * F.col("count_b")))
        .alias("lift")]
