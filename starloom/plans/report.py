"""Finance report: saved filters over raw ledger lines, KPIs, top accounts, export.

The report reads the raw ledger feed (every row, repeats included), compares account
codes after removing edge white space and one trailing '.0', and compares cost and
profit centre codes exactly. Amounts are the staging parse of the amount text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import decimal_number_text, na_to_null, normalise_code, strip_edges
from starloom.operators.filters import (
    AXIS_COLUMNS,
    COMBO,
    combo_join_condition,
    match_combinations,
    normalised_filter_codes,
)
from starloom.operators.hierarchy import COST_TREE, GL_TREE, PROFIT_TREE, expand_tree
from starloom.session import scratch_path, written
from starloom.sources import FINANCE_SOURCE_COLUMNS, read_table, read_text_csv, write_csv_per_group

TOP_ACCOUNTS = 10


def _amount_text() -> Column:
    return strip_edges(na_to_null("amount"))


def report_lines(raw: DataFrame) -> DataFrame:
    """Raw ledger rows with the report's comparison columns and parsed amount."""
    amount_text = _amount_text()
    return raw.select(
        "*",
        normalise_code(F.col("gl_account_code")).alias("gl_norm"),
        F.when(decimal_number_text(amount_text), amount_text.try_cast("double"))
        .alias("amount_value"))


def _combos(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*COMBO).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_value").alias("total"))


def report_kpis(raw: DataFrame, report_filters: DataFrame) -> DataFrame:
    """Per filter: matching rows, total amount (0 if none) and amount per row."""
    combos = _combos(report_lines(raw))
    matched = match_combinations(combos, report_filters)
    per = (matched.join(combos, combo_join_condition(matched, combos))
           .groupBy("filter_id").agg(F.sum("n").alias("transactions"),
                                     F.sum("total").alias("total_amount")))
    ids = report_filters.select("filter_id").distinct()
    out = ids.join(per, "filter_id", "left")
    transactions = F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total_amount"), F.lit(0.0))
    return out.select("filter_id", transactions.alias("transactions"),
                      total.alias("total_amount"),
                      F.when(transactions > 0, total / transactions).alias("avg_amount"))


def report_top_accounts(raw: DataFrame, report_filters: DataFrame,
                        top: int = TOP_ACCOUNTS) -> DataFrame:
    combos = _combos(report_lines(raw))
    matched = match_combinations(combos, report_filters)
    per = (matched.join(combos, combo_join_condition(matched, combos))
           .groupBy("filter_id", matched["gl_norm"].alias("gl_account_code"))
           .agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("amount")))
    w = Window.partitionBy("filter_id").orderBy(F.desc("amount"),
                                                F.asc_nulls_last("gl_account_code"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("filter_id", "rank", "gl_account_code", "amount"))


def selected_lines(raw: DataFrame, report_filters: DataFrame) -> DataFrame:
    """Raw lines with the report's columns, once for each filter (``filter_id``) that selects them."""
    lines = report_lines(raw)
    matched = match_combinations(_combos(lines), report_filters)
    matched = matched.select("filter_id", *[F.col(c).alias(f"m_{c}") for c in COMBO])
    cond = None
    for c in COMBO:
        part = lines[c].eqNullSafe(matched[f"m_{c}"])
        cond = part if cond is None else cond & part
    return lines.join(matched, cond).drop(*[f"m_{c}" for c in COMBO])


def report_rows(raw: DataFrame, report_filters: DataFrame) -> DataFrame:
    """Per filter, every raw line it selects (repeats kept), as the download shows it."""
    return selected_lines(raw, report_filters).select(
        "filter_id", "src_file", "src_row", "date", "profit_center_code", "cost_center_code",
        F.col("gl_norm").alias("gl_account_code"), "amount")


def export_report_rows(rows: DataFrame, path: str) -> None:
    """One header CSV file per filter below ``path`` (``filter_id=<id>/part-*.csv``).

    The files have all columns of ``rows`` but ``filter_id``; a filter without rows has none.
    """
    write_csv_per_group(rows, path, "filter_id", [c for c in rows.columns if c != "filter_id"])


def whole_number_text(total: Column, parts: Column) -> Column:
    """``total / parts`` as text: nearest whole number, halves to even, commas between thousands.

    ``total`` is an exact decimal and never divided, so no rounding comes before the last. A
    negative value keeps its sign when it rounds to 0.
    """
    size, parts = F.abs(total), parts.cast("decimal(20,0)")
    rest = size % parts
    whole = F.round((size - rest) / parts, 0)
    up = (rest * 2 > parts) | ((rest * 2 == parts) & (whole % 2 == 1))
    digits = (whole + up.cast("int")).cast("decimal(38,0)").cast("string")
    grouped = F.regexp_replace(digits, r"(?<=\d)(?=(\d{3})+$)", ",")
    return F.concat(F.when(total < 0, "-").otherwise(""), grouped)


def publish_report(raw: DataFrame, report_filters: DataFrame, folder: str) -> DataFrame:
    """Publish every saved filter: headline figures as text, and its lines as a CSV file.

    Files hold the feed's columns with the account code as the report compares it. ``file_rows``
    is counted by reading the files back; a filter that selects nothing has no file and a null.
    """
    exact = F.when(decimal_number_text(_amount_text()), _amount_text().try_cast("decimal(38,10)"))
    lines = written(selected_lines(raw, report_filters).withColumn("exact_amount", exact), "report-lines")
    figures = lines.groupBy("filter_id").agg(F.count("*").alias("n"), F.sum("exact_amount").alias("total"))
    export_report_rows(lines.withColumn("gl_account_code", F.col("gl_norm")).select("filter_id", *FINANCE_SOURCE_COLUMNS), folder)
    files = (read_text_csv(raw.sparkSession, folder, FINANCE_SOURCE_COLUMNS)
             .groupBy(F.regexp_extract("_source_path", r"filter_id=(-?\d+)/", 1).cast("long").alias("filter_id"))
             .agg(F.count("*").alias("file_rows")))
    count, total = F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(0).cast("decimal(38,10)"))
    return (report_filters.select("filter_id").distinct().join(figures, "filter_id", "left").join(files, "filter_id", "left")
            .select("filter_id", whole_number_text(count.cast("decimal(20,0)"), F.lit(1)).alias("transactions"),
                    whole_number_text(total, F.lit(1)).alias("total_amount"),
                    F.when(count > 0, whole_number_text(total, F.greatest(count, F.lit(1)))).otherwise("nan").alias("avg_amount"),
                    "file_rows"))


def _tree_codes(gl: DataFrame, cost: DataFrame, profit: DataFrame) -> DataFrame:
    return (gl.select(F.lit("gl_account").alias("axis"),
                      F.col("gl_code").cast("string").alias("code"))
            .unionByName(cost.select(F.lit("cost_center").alias("axis"),
                                     F.col("node_code").alias("code")))
            .unionByName(profit.select(F.lit("profit_center").alias("axis"),
                                       F.col("node_code").alias("code"))))


# DuckDB statement of the selector values over the three tree tables.
REPORT_SELECTOR_VALUES_SQL = """
WITH codes AS (
    SELECT DISTINCT 'gl_account' AS axis, CAST(gl_code AS VARCHAR) AS code FROM gl_accounts
    UNION SELECT DISTINCT 'cost_center', node_code FROM cost_centers
    UNION SELECT DISTINCT 'profit_center', node_code FROM profit_centers
)
SELECT axis, code, CAST(row_number() OVER (PARTITION BY axis ORDER BY code) AS INTEGER)
       AS position
FROM codes WHERE code IS NOT NULL
"""


def selector_values(gl: DataFrame, cost: DataFrame, profit: DataFrame) -> DataFrame:
    """Sorted distinct code choices per axis (all tree rows, not only leaves)."""
    codes = _tree_codes(gl, cost, profit).filter(F.col("code").isNotNull()).distinct()
    w = Window.partitionBy("axis").orderBy("code")
    return codes.select("axis", "code", F.row_number().over(w).cast("int").alias("position"))


def filter_resolution(raw: DataFrame, gl: DataFrame, cost: DataFrame, profit: DataFrame,
                      report_filters: DataFrame) -> DataFrame:
    filters = report_filters.select("filter_id", "axis", "code").distinct()
    filters = filters.withColumn(
        "normalised", F.when(F.col("axis") == "gl_account", normalise_code(F.col("code")))
        .otherwise(F.col("code")))
    known = _tree_codes(gl, cost, profit).distinct().withColumnRenamed("code", "known_code")
    leaves = None
    for axis, nodes, spec in [("gl_account", gl, GL_TREE), ("cost_center", cost, COST_TREE),
                              ("profit_center", profit, PROFIT_TREE)]:
        part = (expand_tree(nodes, spec).paths.filter(F.col("is_leaf"))
                .select(F.lit(axis).alias("axis"), F.col("code").cast("string").alias("leaf_code"))
                .distinct())
        leaves = part if leaves is None else leaves.unionByName(part)
    lines = report_lines(raw)
    counts = None
    for axis, col in AXIS_COLUMNS.items():
        part = lines.groupBy(F.col(col).alias("line_value")).agg(
            F.count(F.lit(1)).alias("lines")).select(F.lit(axis).alias("axis"), "line_value",
                                                     "lines")
        counts = part if counts is None else counts.unionByName(part)
    out = (filters
           .join(known, (filters["axis"] == known["axis"])
                 & (filters["normalised"] == known["known_code"]), "left")
           .drop(known["axis"])
           .join(leaves, (filters["axis"] == leaves["axis"])
                 & (filters["normalised"] == leaves["leaf_code"]), "left")
           .drop(leaves["axis"])
           .join(counts, (filters["axis"] == counts["axis"])
                 & (filters["normalised"] == counts["line_value"]), "left")
           .drop(counts["axis"]))
    return out.select(
        "filter_id", filters["axis"], "code", "normalised",
        F.col("known_code").isNotNull().alias("known"),
        (F.col("known_code").isNotNull() & F.col("leaf_code").isNotNull()).alias("leaf"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "finance_txn_raw"),
            read_table(spark, data_dir, "report_filters"))


def report_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_kpis(*_inputs(spark, data_dir))


def report_top_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_top_accounts(*_inputs(spark, data_dir))


def report_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every filter, which are also written as one CSV file per filter."""
    rows = written(report_rows(*_inputs(spark, data_dir)), "report-rows")
    export_report_rows(rows, scratch_path(spark, "report-files"))
    return rows


def report_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_report(*_inputs(spark, data_dir), scratch_path(spark, "report-files"))


def report_selector_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return selector_values(read_table(spark, data_dir, "gl_accounts"),
                           read_table(spark, data_dir, "cost_centers"),
                           read_table(spark, data_dir, "profit_centers"))


def report_filter_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, filters = _inputs(spark, data_dir)
    return filter_resolution(raw, read_table(spark, data_dir, "gl_accounts"),
                             read_table(spark, data_dir, "cost_centers"),
                             read_table(spark, data_dir, "profit_centers"), filters)


__all__ = ["export_report_rows", "filter_resolution", "normalised_filter_codes",
           "report_kpis", "report_rows", "report_top_accounts", "selector_values"]
