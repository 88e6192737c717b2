"""Ledger queries over a data folder: dimensions, fact, drop reports and analyses.

Each public function takes ``(spark, data_dir)``, reads the raw ledger feed and the
three reference trees from ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import file_date_from_path, strip_edges
from starloom.operators.hierarchy import (
    COST_TREE,
    GL_TREE,
    PROFIT_TREE,
    expand_tree,
    hierarchy_paths,
    unreachable_nodes,
)
from starloom.operators.keys import assign_dense_keys, min_tuple, unpack_tuple
from starloom.plans import finance as fin
from starloom.session import written
from starloom.sources import read_table

# Declared value rules of the ledger staging table.
ALLOWED_CURRENCY = "NZD"
ALLOWED_REGIONS = ["NZ", "AU"]
ALLOWED_CITIES = ["Auckland", "Wellington", "Sydney", "Melbourne"]
ALLOWED_SERVICE_LINES = ["Electricity", "Water", "Waste", "Gas"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "finance_txn_raw")


def _trees(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "gl_accounts"),
            read_table(spark, data_dir, "cost_centers"),
            read_table(spark, data_dir, "profit_centers"))


def model(spark: SparkSession, data_dir: str) -> fin.FinanceModel:
    staged = written(fin.stage_transactions(_raw(spark, data_dir)), "ledger-staging")
    return fin.build_finance_model(staged, *_trees(spark, data_dir))


def finance_staging_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.stage_transactions(_raw(spark, data_dir)).select(*fin.STAGING_COLUMNS)


# DuckDB statement of gl_hierarchy_paths over the gl_accounts table.
GL_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE p AS (
    SELECT gl_code AS code, gl_name AS name, node_type, 1 AS depth,
           gl_name AS name_path, node_type AS type_path, [gl_code] AS visited
    FROM gl_accounts WHERE parent_gl_code IS NULL
    UNION ALL
    SELECT c.gl_code, c.gl_name, c.node_type, p.depth + 1,
           p.name_path || ' > ' || c.gl_name, p.type_path || ' > ' || c.node_type,
           list_append(p.visited, c.gl_code)
    FROM gl_accounts c JOIN p ON c.parent_gl_code = p.code
    WHERE NOT list_contains(p.visited, c.gl_code)
)
SELECT code, name, node_type, CAST(depth AS INTEGER) AS depth, name_path, type_path,
       NOT EXISTS (SELECT 1 FROM gl_accounts s WHERE s.parent_gl_code = p.code) AS is_leaf
FROM p
"""

# DuckDB statement of profit_center_hierarchy_paths over the profit_centers table.
PROFIT_CENTER_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE p AS (
    SELECT node_code AS code, node_name AS name, level AS node_type, 1 AS depth,
           node_name AS name_path, level AS type_path, [trim(node_code)] AS visited
    FROM profit_centers WHERE parent_code IS NULL OR trim(parent_code) = ''
    UNION ALL
    SELECT c.node_code, c.node_name, c.level, p.depth + 1,
           p.name_path || ' > ' || c.node_name, p.type_path || ' > ' || c.level,
           list_append(p.visited, trim(c.node_code))
    FROM profit_centers c JOIN p ON trim(c.parent_code) = trim(p.code)
    WHERE NOT list_contains(p.visited, trim(c.node_code))
)
SELECT code, name, node_type, CAST(depth AS INTEGER) AS depth, name_path, type_path,
       NOT EXISTS (SELECT 1 FROM profit_centers s WHERE s.parent_code = p.code) AS is_leaf
FROM p
"""


def gl_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy_paths(read_table(spark, data_dir, "gl_accounts"), GL_TREE)


def cost_center_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy_paths(read_table(spark, data_dir, "cost_centers"), COST_TREE)


def profit_center_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy_paths(read_table(spark, data_dir, "profit_centers"), PROFIT_TREE)


def dim_gl_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).dims.gl


def dim_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    trees = fin.FinanceTrees(None, expand_tree(read_table(spark, data_dir, "cost_centers"),
                                               COST_TREE), None)
    return fin.build_cost_dim(trees)


def dim_profit_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).dims.profit


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.build_date_dim(fin.stage_transactions(_raw(spark, data_dir)))


def finance_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).fact


def finance_dropped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.dropped_lines(model(spark, data_dir).classified)


def finance_grain_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.grain_collisions(model(spark, data_dir).classified)


def finance_fact_grain_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.fact_grain_sum(model(spark, data_dir).classified)


def finance_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per declared staging rule; a NULL only breaks its not-null rule."""
    staged = fin.stage_transactions(_raw(spark, data_dir))
    rules = {
        "amount_non_negative": F.col("amount") < 0,
        "currency_nzd": F.col("currency") != ALLOWED_CURRENCY,
        "region_known": ~F.col("region").isin(ALLOWED_REGIONS),
        "city_known": ~F.col("city").isin(ALLOWED_CITIES),
        "service_line_known": ~F.col("service_line").isin(ALLOWED_SERVICE_LINES),
    }
    for c in ["txn_time", "profit_center_code", "cost_center_code", "gl_account", "amount",
              "currency", "region", "city", "service_line"]:
        rules[f"not_null_{c}"] = F.col(c).isNull()
    counts = staged.agg(F.count(F.lit(1)).alias("_all"),
                        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                          for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    long = counts.selectExpr("_all", f"stack({len(rules)}, {stack}) as (rule, violations)")
    return long.select("rule", F.col("violations").cast("bigint"),
                       F.try_divide(F.col("violations"), F.col("_all")).cast("double")
                       .alias("share"))


def gl_currency_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = fin.stage_transactions(_raw(spark, data_dir)).filter(
        F.col("gl_account").isNotNull())
    per = staged.groupBy("gl_account").agg(
        (F.count_distinct("currency") + F.max(F.col("currency").isNull().cast("int")))
        .alias("currencies"),
        F.count(F.lit(1)).alias("lines"),
        F.min("currency").alias("chosen"))
    return per.filter(F.col("currencies") >= 2)


def profit_center_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs = ["region", "city", "service_line"]
    staged = (fin.stage_transactions(_raw(spark, data_dir))
              .filter(F.col("profit_center_code").isNotNull())
              .withColumn("code", F.trim("profit_center_code")))
    combos = staged.groupBy("code", *attrs).agg(F.count(F.lit(1)).alias("n"))
    per = combos.groupBy("code").agg(
        F.count(F.lit(1)).alias("combos"), F.sum("n").alias("lines"),
        min_tuple(attrs).alias("t"))
    return per.filter(F.col("combos") >= 2).select(
        F.col("code").alias("profit_center_code"), "combos", "lines",
        *unpack_tuple("t", attrs))


def finance_unbooked_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    gl, cost, profit = _trees(spark, data_dir)
    staged = fin.stage_transactions(_raw(spark, data_dir))
    out = None
    for tree, nodes, spec, booked_col, trim in [
            ("gl", gl, GL_TREE, "gl_account", False),
            ("cost", cost, COST_TREE, "cost_center_code", True),
            ("profit", profit, PROFIT_TREE, "profit_center_code", True)]:
        leaves = (expand_tree(nodes, spec).paths.filter(F.col("is_leaf"))
                  .groupBy("code").agg(F.min("depth").alias("depth")))
        key = F.trim(F.col("code")) if trim else F.col("code")
        booked = staged.select((F.trim(F.col(booked_col)) if trim else F.col(booked_col))
                               .alias("b")).filter(F.col("b").isNotNull()).distinct()
        unbooked = leaves.join(booked, key == booked["b"], "left_anti").select(
            F.lit(tree).alias("tree"), F.col("code").cast("string").alias("code"),
            F.col("depth").cast("int"))
        out = unbooked if out is None else out.unionByName(unbooked)
    return out


def _fact_with_dims(m: fin.FinanceModel) -> DataFrame:
    gl = m.dims.gl.select(F.col("gl_code").alias("d_gl"), "level1_name", "level2_name",
                          "level3_name")
    pc = m.dims.profit.select(F.col("profit_center_code").alias("d_pc"), "region")
    cc = m.dims.cost.select(F.col("cost_center_code").alias("d_cc"),
                            F.col("level1_name").alias("cc_level1"),
                            F.col("level2_name").alias("cc_level2"))
    return (m.fact
            .join(F.broadcast(gl) if m.dims.bound <= 2_000_000 else gl,
                  F.col("gl_code") == F.col("d_gl"))
            .join(F.broadcast(pc) if m.dims.bound <= 2_000_000 else pc,
                  F.col("profit_center_code") == F.col("d_pc"))
            .join(F.broadcast(cc) if m.dims.bound <= 2_000_000 else cc,
                  F.col("cost_center_code") == F.col("d_cc"))
            .withColumn("month", F.trunc("txn_date", "month")))


def finance_rollup_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly signed totals rolled up GL levels 3 -> 1, each also over all regions."""
    facts = _fact_with_dims(model(spark, data_dir))
    # GROUPING SETS: (l1,l2,l3), (l1,l2), (l1), () each with and without region.
    facts.createOrReplaceTempView("_ledger_rollup_input")
    return spark.sql("""
        SELECT month, level1_name, level2_name, level3_name, region,
               CAST(grouping(level3_name) + grouping(level2_name) + grouping(level1_name)
                    + 4 * grouping(region) AS INT) AS grouping_level,
               CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
               count(1) AS lines
        FROM _ledger_rollup_input
        GROUP BY month, GROUPING SETS (
            (level1_name, level2_name, level3_name, region),
            (level1_name, level2_name, region), (level1_name, region), (region),
            (level1_name, level2_name, level3_name), (level1_name, level2_name),
            (level1_name), ())
    """)


def cost_center_spend_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = _fact_with_dims(model(spark, data_dir))
    per = facts.groupBy("month", F.col("cc_level1").alias("level1_name"),
                        F.col("cc_level2").alias("level2_name")).agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.count(F.lit(1)).alias("lines"))
    division = Window.partitionBy("month", "level1_name")
    total = F.sum("amount").over(division)
    return per.withColumn("share", F.when(
        total != 0, F.col("amount").cast("double") / total.cast("double")))


def profit_center_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = _fact_with_dims(model(spark, data_dir))
    income_row = F.col("level1_name").isin(fin.POSITIVE_LEVEL1_NAMES)
    per = facts.groupBy("profit_center_code", "month", "region").agg(
        F.sum(F.when(income_row, F.col("amount")).otherwise(0)).alias("income"),
        F.sum(F.when(~income_row | F.col("level1_name").isNull(), F.col("amount"))
              .otherwise(0)).alias("expense"),
        F.count(F.lit(1)).alias("lines"))
    return per.select(
        "profit_center_code", "month", "region",
        F.col("income").cast("decimal(38,2)").alias("income"),
        F.col("expense").cast("decimal(38,2)").alias("expense"),
        (F.col("income") + F.col("expense")).cast("decimal(38,2)").alias("net"), "lines")


def finance_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    unknown = ["unknown_profit_center", "unknown_cost_center", "unknown_account"]
    reasons = fin.dropped_lines(m.classified)
    months = m.classified.select("src_file", "src_row",
                                 F.trunc("txn_date", "month").alias("month"))
    tagged = months.join(reasons, ["src_file", "src_row"], "left")
    per = tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isin(unknown)).alias("dropped_unknown"),
        F.count_if(F.col("reason").isNotNull() & ~F.col("reason").isin(unknown))
        .alias("dropped_other"))
    net = (m.fact.groupBy(F.trunc("txn_date", "month").alias("month"))
           .agg(F.sum("amount").alias("net")))
    return (per.join(net, per["month"].eqNullSafe(net["month"]), "left")
            .select(per["month"], "staged", "loaded", "dropped_unknown", "dropped_other",
                    F.coalesce(F.col("net"), F.lit(0)).cast("decimal(38,2)").alias("net")))


def finance_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = fin.stage_transactions(_raw(spark, data_dir)).filter(
        F.col("txn_time").isNotNull())
    lagged = staged.select(
        F.datediff(file_date_from_path("src_file"), F.to_date("txn_time")).alias("lag_days"),
        "amount")
    per = lagged.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    return per.select(F.col("lag_days").cast("int"), "lines", "amount",
                      (F.col("lines") / F.sum("lines").over(Window.partitionBy()))
                      .alias("share"))


def finance_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ledger lines with an amount far outside the usual range of their account."""
    staged = fin.stage_transactions(_raw(spark, data_dir)).filter(F.col("problem").isNull())
    return amount_outliers(staged.select("src_file", "src_row", "gl_account", "amount"))


def amount_outliers(lines: DataFrame, least_lines: int = 20) -> DataFrame:
    """Lines beyond three inter-quartile ranges of their account's amounts.

    ``lines`` has one row per (src_file, src_row). Accounts with fewer than ``least_lines``
    lines are left out. Quartiles are exact order statistics (rank ceil(q*n)). All lines are
    numbered in one distributed sort, where an account is a run of consecutive numbers, so
    no task needs all lines of an account.
    """
    placed = assign_dense_keys(lines, ["gl_account", "amount", "src_file", "src_row"], "place")
    accounts = (placed.groupBy("gl_account").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                .filter(F.col("n") >= least_lines))
    at = lambda q: F.max(F.when(F.col("place") == F.col("first") + F.ceil(F.col("n") * q) - 1, F.col("amount")))
    quartiles = (placed.join(accounts, "gl_account").groupBy("gl_account")
                 .agg(at(0.25).alias("q1"), at(0.75).alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(F.col("amount") < F.col("q1") - 3 * iqr, "low")
            .when(F.col("amount") > F.col("q3") + 3 * iqr, "high"))
    return (placed.join(quartiles, "gl_account").withColumn("side", side).filter(F.col("side").isNotNull())
            .select("src_file", "src_row", "gl_account", "amount", "q1", "q3", "side"))


def approx_ledger_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = _fact_with_dims(model(spark, data_dir))
    amount = F.col("amount").cast("double")
    return facts.groupBy("level1_name", F.year("txn_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.percentile_approx(amount, q, 1000).alias(name)
          for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]])


def profit_center_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = model(spark, data_dir).fact
    daily = fact.groupBy("profit_center_code", "txn_date").agg(
        F.sum("amount").alias("change"), F.count(F.lit(1)).alias("lines"))
    running = Window.partitionBy("profit_center_code").orderBy("txn_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("profit_center_code", "txn_date",
                        F.col("change").cast("decimal(38,2)").alias("change"),
                        F.sum("change").over(running).cast("decimal(38,2)").alias("balance"),
                        "lines")


def _closure(paths: DataFrame, tree: str) -> DataFrame:
    exploded = paths.select(
        F.col("code").cast("string").alias("descendant_code"), "depth", "is_leaf",
        F.posexplode("code_path").alias("pos", "ancestor_code"))
    return exploded.select(
        F.lit(tree).alias("tree"), "descendant_code", "ancestor_code",
        (F.col("depth") - 1 - F.col("pos")).cast("int").alias("distance"),
        F.col("is_leaf").alias("descendant_is_leaf"))


def hierarchy_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    gl, cost, profit = _trees(spark, data_dir)
    return (_closure(expand_tree(gl, GL_TREE).paths, "gl_account")
            .unionByName(_closure(expand_tree(cost, COST_TREE).paths, "cost_center"))
            .unionByName(_closure(expand_tree(profit, PROFIT_TREE).paths, "profit_center")))


def gl_subtree_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly balance of every reachable account node over all accounts beneath it."""
    m = model(spark, data_dir)
    paths = m.trees.gl.paths
    pairs = (paths.select(F.col("code").alias("descendant"),
                          F.posexplode("code_path").alias("pos", "ancestor"))
             .select("descendant", F.col("ancestor").cast("bigint").alias("ancestor"))
             .distinct())
    depth = paths.groupBy(F.col("code").alias("ancestor")).agg(F.min("depth").alias("depth"))
    yearly = m.fact.groupBy("gl_code", F.year("txn_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    joined = yearly.join(pairs, yearly["gl_code"] == pairs["descendant"])
    per = joined.groupBy(F.col("ancestor").alias("gl_code"), "year").agg(
        F.count_distinct("descendant").alias("accounts"), F.sum("lines").alias("lines"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"))
    return per.join(depth, per["gl_code"] == depth["ancestor"]).select(
        "gl_code", F.col("year").cast("int"), F.col("depth").cast("int"), "accounts",
        F.col("lines").cast("bigint"), "amount")


def _tree_inputs(spark: SparkSession, data_dir: str):
    gl, cost, profit = _trees(spark, data_dir)
    return [("gl", gl, GL_TREE), ("cost", cost, COST_TREE), ("profit", profit, PROFIT_TREE)]


def hierarchy_unreachable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for tree, nodes, spec in _tree_inputs(spark, data_dir):
        part = unreachable_nodes(nodes, spec, expand_tree(nodes, spec).paths).select(
            F.lit(tree).alias("tree"), "code", "parent_code", "reason").distinct()
        out = part if out is None else out.unionByName(part)
    return out


# DuckDB statement of hierarchy_duplicate_codes over the three tree tables.
HIERARCHY_DUPLICATE_CODES_SQL = """
SELECT 'gl' AS tree, CAST(gl_code AS VARCHAR) AS code, count(*) AS rows,
       count(DISTINCT gl_name) AS names,
       count(DISTINCT parent_gl_code) + max(CASE WHEN parent_gl_code IS NULL THEN 1 ELSE 0 END)
           AS parents
FROM gl_accounts GROUP BY gl_code HAVING count(*) >= 2
UNION ALL
SELECT 'cost', node_code, count(*), count(DISTINCT node_name),
       count(DISTINCT parent_code) + max(CASE WHEN parent_code IS NULL THEN 1 ELSE 0 END)
FROM cost_centers GROUP BY node_code HAVING count(*) >= 2
UNION ALL
SELECT 'profit', node_code, count(*), count(DISTINCT node_name),
       count(DISTINCT parent_code) + max(CASE WHEN parent_code IS NULL THEN 1 ELSE 0 END)
FROM profit_centers GROUP BY node_code HAVING count(*) >= 2
"""


def hierarchy_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for tree, nodes, spec in _tree_inputs(spark, data_dir):
        per = nodes.groupBy(F.col(spec.code).cast("string").alias("code")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(spec.name).alias("names"),
            (F.count_distinct(spec.parent)
             + F.max(F.col(spec.parent).isNull().cast("int"))).alias("parents"))
        part = per.filter(F.col("rows") >= 2).select(F.lit(tree).alias("tree"), "code",
                                                     "rows", "names", "parents")
        out = part if out is None else out.unionByName(part)
    return out


def hierarchy_clean_node_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered tree clean-up: codes stripped and '.0'-free, blank parents NULL."""
    gl, cost, profit = _trees(spark, data_dir)
    out = None
    for tree, nodes, spec in [("gl_account", gl, GL_TREE), ("cost_center", cost, COST_TREE),
                              ("profit_center", profit, PROFIT_TREE)]:
        code_txt = F.col(spec.code).cast("string")
        parent_txt = F.col(spec.parent).cast("string")
        code = F.regexp_replace(strip_edges(code_txt), r"\.0$", "")
        parent = F.nullif(F.regexp_replace(strip_edges(parent_txt), r"\.0$", ""), F.lit(""))
        part = nodes.select(
            F.lit(tree).alias("tree"), code.alias("code"), parent.alias("parent"),
            F.nullif(strip_edges(F.col(spec.name)), F.lit("")).alias("name"),
            F.nullif(strip_edges(F.col(spec.node_type)), F.lit("")).alias("level"),
            (~code_txt.eqNullSafe(code) | ~parent_txt.eqNullSafe(parent)).alias("changed"))
        out = part if out is None else out.unionByName(part)
    return out


def finance_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: rows, lines, deliveries and lines repeating an earlier line."""
    from starloom.plans.shop_jobs import duplicate_report
    from starloom.sources import FINANCE_SOURCE_COLUMNS

    rep = duplicate_report(_raw(spark, data_dir), FINANCE_SOURCE_COLUMNS)
    even = F.col("max_copies") == F.col("min_copies")
    return rep.select(
        "src_file", F.col("rows").cast("bigint"), "lines",
        F.when(even, F.col("rows") / F.col("lines")).otherwise(F.col("max_copies"))
        .cast("bigint").alias("deliveries"),
        F.col("repeated_lines").cast("bigint"),
        (F.col("lines") - F.col("distinct_contents")).cast("bigint").alias("repeats_removed"))
