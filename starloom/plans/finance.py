"""Nightly ledger load: staging, hierarchy dimensions, date dimension and the fact.

The ledger feed is parsed into typed staging rows (``stage_transactions``). The three
reference trees are expanded into paths (``operators.hierarchy``); their leaves become
the account, cost centre and profit centre dimensions, and the calendar dates of the
staged lines become the date dimension. ``classify_lines`` decides, for every staged
line, whether it is the fact row of its grain or why it was dropped; the fact and all
drop/collision reports are views of that one classification.

Scale notes: the trees are fixed reference data (thousands of rows), so the dimensions
derived from them are broadcast behind a row-count check; the ledger side is only
shuffled on (src_file, src_row) for deduplication and on the fact grain for first-wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    decimal_number_text,
    integer_code,
    na_to_null,
    parse_day_first,
    smart_date_key,
    strip_edges,
)
from starloom.operators.hierarchy import (
    COST_TREE,
    GL_TREE,
    PROFIT_TREE,
    ExpandedTree,
    broadcast_within,
    expand_tree,
    path_levels,
)
from starloom.operators.keys import first_wins, min_tuple, unpack_tuple

# Accounts whose amounts are always booked negative, and level-1 account names whose
# amounts keep their sign; every other account is negated.
ALWAYS_NEGATIVE_ACCOUNTS = [8200]
POSITIVE_LEVEL1_NAMES = ["Revenue", "Other Income"]

GRAIN = ["profit_center_code", "cost_center_code", "gl_code", "txn_date"]

STAGING_COLUMNS = ["src_file", "src_row", "txn_time", "profit_center_code",
                   "cost_center_code", "gl_account", "amount", "currency", "region",
                   "city", "service_line", "problem"]


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Typed staging rows, one per distinct (src_file, src_row).

    NULL or NA-token cells are NULL. ``txn_time``: day-first date text. ``gl_account``:
    integer text (optionally ``.0``) as bigint. ``amount``: plain decimal text as
    double. Codes and attributes keep their text. ``problem`` names the first of
    ``bad_date``, ``bad_amount``, ``bad_account`` that applies.
    """
    date_text = strip_edges(na_to_null("date"))
    amount_text = strip_edges(na_to_null("amount"))
    staged = raw.select(
        "src_file", "src_row",
        parse_day_first(date_text).alias("txn_time"),
        na_to_null("profit_center_code").alias("profit_center_code"),
        na_to_null("cost_center_code").alias("cost_center_code"),
        integer_code(strip_edges(na_to_null("gl_account_code"))).alias("gl_account"),
        F.when(decimal_number_text(amount_text), amount_text.try_cast("double")).alias("amount"),
        na_to_null("currency").alias("currency"),
        na_to_null("region").alias("region"),
        na_to_null("city").alias("city"),
        na_to_null("service_line").alias("service_line"),
    )
    problem = (F.when(F.col("txn_time").isNull(), "bad_date")
               .when(F.col("amount").isNull(), "bad_amount")
               .when(F.col("gl_account").isNull(), "bad_account"))
    # Repeated deliveries go last, so that later filters don't parse the text again.
    return staged.withColumn("problem", problem).dropDuplicates(["src_file", "src_row"])


@dataclass
class FinanceTrees:
    gl: ExpandedTree
    cost: ExpandedTree
    profit: ExpandedTree


def expand_finance_trees(gl_accounts: DataFrame, cost_centers: DataFrame,
                         profit_centers: DataFrame) -> FinanceTrees:
    """Expand the three trees; their jobs are small, so run them side by side."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=3) as pool:
        gl = pool.submit(expand_tree, gl_accounts, GL_TREE)
        cost = pool.submit(expand_tree, cost_centers, COST_TREE)
        profit = pool.submit(expand_tree, profit_centers, PROFIT_TREE)
        return FinanceTrees(gl.result(), cost.result(), profit.result())


def _leaf_levels(tree: ExpandedTree, count: int) -> DataFrame:
    leaves = tree.paths.filter(F.col("is_leaf"))
    return leaves.select(
        "code", "name",
        *path_levels(F.col("name_path"), count, "level", "_name"),
        *path_levels(F.col("type_path"), count, "level", "_type"))


def _one_path_per_code(levels: DataFrame, count: int) -> DataFrame:
    names = [f"level{i}_name" for i in range(1, count + 1)]
    types = [f"level{i}_type" for i in range(1, count + 1)]
    chosen = levels.groupBy("code").agg(min_tuple(names + ["name"], types).alias("t"))
    return chosen.select("code", *unpack_tuple("t", names + ["name"] + types))


def build_gl_dim(trees: FinanceTrees, staged: DataFrame) -> DataFrame:
    """Booked leaf accounts with three levels and their smallest non-NULL currency."""
    booked = (staged.filter(F.col("gl_account").isNotNull())
              .groupBy("gl_account").agg(F.min("currency").alias("currency")))
    leaves = _one_path_per_code(_leaf_levels(trees.gl, 3), 3)
    dim = broadcast_within(leaves, trees.gl.path_bytes).join(
        booked, F.col("code") == F.col("gl_account"))
    return dim.select(
        F.col("code").alias("gl_code"), F.col("name").alias("gl_name"), "currency",
        "level1_name", "level2_name", "level3_name",
        "level1_type", "level2_type", "level3_type", F.lit(True).alias("valid"))


def build_cost_dim(trees: FinanceTrees) -> DataFrame:
    """Every leaf cost centre (untrimmed leaf test) with three levels, used or not."""
    leaves = _one_path_per_code(_leaf_levels(trees.cost, 3), 3)
    return leaves.select(
        F.col("code").alias("cost_center_code"), "name",
        "level1_name", "level2_name", "level3_name",
        "level1_type", "level2_type", "level3_type", F.lit(True).alias("valid"))


def build_profit_dim(trees: FinanceTrees, staged: DataFrame) -> DataFrame:
    """Booked leaf profit centres with five levels and their smallest attribute tuple."""
    attrs = ["region", "city", "service_line"]
    booked = (staged.filter(F.col("profit_center_code").isNotNull())
              .groupBy(F.trim("profit_center_code").alias("booked_code"))
              .agg(min_tuple(attrs).alias("a"))
              .select("booked_code", *unpack_tuple("a", attrs)))
    leaves = _one_path_per_code(_leaf_levels(trees.profit, 5), 5)
    dim = broadcast_within(leaves, trees.profit.path_bytes).join(
        booked, F.trim(F.col("code")) == F.col("booked_code"))
    return dim.select(
        F.col("code").alias("profit_center_code"), "name", *attrs,
        *[f"level{i}_name" for i in range(1, 6)], *[f"level{i}_type" for i in range(1, 6)],
        F.lit(True).alias("valid"))


def build_date_dim(staged: DataFrame) -> DataFrame:
    """One row per calendar date of staged lines; the key is the yyyymmdd integer."""
    dated = staged.filter(F.col("txn_time").isNotNull()).select(
        F.to_date("txn_time").alias("txn_date"))
    return (dated.groupBy("txn_date").agg(F.count(F.lit(1)).alias("lines"))
            .select(smart_date_key(F.col("txn_date")).alias("date_key"), "txn_date", "lines"))


@dataclass
class FinanceDims:
    gl: DataFrame
    cost: DataFrame
    profit: DataFrame
    bound: int


def build_dims(trees: FinanceTrees, staged: DataFrame) -> FinanceDims:
    bound = max(trees.gl.path_bytes, trees.cost.path_bytes, trees.profit.path_bytes)
    return FinanceDims(build_gl_dim(trees, staged), build_cost_dim(trees),
                       build_profit_dim(trees, staged), bound)


def signed_amount(amount: Column, gl_code: Column, level1_name: Column,
                  always_negative: list[int] | None = None,
                  positive_level1: list[str] | None = None) -> Column:
    """Ledger sign convention, rounded half away from zero to cents."""
    negative = always_negative if always_negative is not None else ALWAYS_NEGATIVE_ACCOUNTS
    positive = positive_level1 if positive_level1 is not None else POSITIVE_LEVEL1_NAMES
    exact = amount.cast("decimal(38,10)")
    signed = (F.when(gl_code.isin(negative), -exact)
              .when(level1_name.isin(positive), exact)
              .otherwise(-exact))
    return F.round(signed, 2).cast("decimal(18,2)")


def classify_lines(staged: DataFrame, dims: FinanceDims) -> DataFrame:
    """Every staged line with its grain, signed amount and drop reason.

    ``reason`` is NULL for the line that becomes the fact row of its grain; otherwise
    the first of: the staging problem, ``unknown_profit_center``,
    ``unknown_cost_center``, ``unknown_account``, ``time_of_day``, ``grain_duplicate``.
    Codes match the dimensions exactly (untrimmed, case kept).
    """
    pc = broadcast_within(dims.profit.select(F.col("profit_center_code").alias("pc_hit")).distinct(),
                          dims.bound)
    cc = broadcast_within(dims.cost.select(F.col("cost_center_code").alias("cc_hit")).distinct(),
                          dims.bound)
    gl = broadcast_within(dims.gl.select(F.col("gl_code").alias("gl_hit"), "level1_name"), dims.bound)
    lines = (staged
             .join(pc, staged["profit_center_code"] == pc["pc_hit"], "left")
             .join(cc, staged["cost_center_code"] == cc["cc_hit"], "left")
             .join(gl, staged["gl_account"] == gl["gl_hit"], "left"))
    midnight = F.col("txn_time") == F.to_date("txn_time").cast("timestamp_ntz")
    pre_reason = (F.when(F.col("problem").isNotNull(), F.col("problem"))
                  .when(F.col("pc_hit").isNull(), "unknown_profit_center")
                  .when(F.col("cc_hit").isNull(), "unknown_cost_center")
                  .when(F.col("gl_hit").isNull(), "unknown_account")
                  .when(~midnight, "time_of_day"))
    lines = lines.select(
        "src_file", "src_row", "profit_center_code", "cost_center_code",
        F.col("gl_account").alias("gl_code"), F.to_date("txn_time").alias("txn_date"),
        "txn_time", "level1_name",
        signed_amount(F.col("amount"), F.col("gl_account"), F.col("level1_name")).alias("amount"),
        pre_reason.alias("reason"))
    return lines


def eligible_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def finance_fact_rows(classified: DataFrame) -> DataFrame:
    """One row per grain: the eligible line with the smallest (src_file, src_row)."""
    winners = first_wins(eligible_lines(classified), GRAIN, ["src_file", "src_row"])
    return winners.select(*GRAIN, "amount", "src_file", "src_row")


def dropped_lines(classified: DataFrame) -> DataFrame:
    """Every staged line that is not the fact row of its grain, with the first reason."""
    line = ["src_file", "src_row"]
    eligible = eligible_lines(classified)
    # Winners by aggregate: lines of one grain are never gathered in a task.
    winners = eligible.groupBy(*GRAIN).agg(F.min(F.struct(*line)).alias("first")).select("first.*")
    duplicates = eligible.select(*line).join(winners, line, "left_anti").withColumn("reason", F.lit("grain_duplicate"))
    others = classified.filter(F.col("reason").isNotNull()).select("src_file", "src_row", "reason")
    return others.unionByName(duplicates)


def grain_collisions(classified: DataFrame) -> DataFrame:
    """Grains shared by several eligible lines: the kept line and the amount lost."""
    eligible = eligible_lines(classified)
    grouped = eligible.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.struct("src_file", "src_row", "amount")).alias("kept"),
        F.sum("amount").alias("total"))
    return grouped.filter(F.col("lines") >= 2).select(
        *GRAIN, "lines",
        F.col("kept.src_file").alias("kept_src_file"),
        F.col("kept.src_row").alias("kept_src_row"),
        F.col("kept.amount").alias("kept_amount"),
        F.col("total").cast("decimal(18,2)").alias("total_amount"),
        (F.col("total") - F.col("kept.amount")).cast("decimal(18,2)").alias("lost_amount"))


def fact_grain_sum(classified: DataFrame) -> DataFrame:
    """The fact with summing: eligible lines of a grain are added, not deduplicated."""
    return (eligible_lines(classified).groupBy(*GRAIN)
            .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"),
                 F.count(F.lit(1)).alias("lines")))


@dataclass
class FinanceModel:
    """Everything one ledger run derives from its inputs (all lazy DataFrames)."""

    staged: DataFrame
    trees: FinanceTrees
    dims: FinanceDims
    dim_date: DataFrame
    classified: DataFrame
    fact: DataFrame


def build_finance_model(staged: DataFrame, gl_accounts: DataFrame, cost_centers: DataFrame,
                        profit_centers: DataFrame) -> FinanceModel:
    """Derive the star from staging rows, which should be a written table: each part reads them."""
    trees = expand_finance_trees(gl_accounts, cost_centers, profit_centers)
    dims = build_dims(trees, staged)
    classified = classify_lines(staged, dims)
    return FinanceModel(staged, trees, dims, build_date_dim(staged), classified,
                        finance_fact_rows(classified))
