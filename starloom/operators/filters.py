"""Saved multi-select report filters applied to ledger lines.

A saved filter is a set of (axis, code) rows; an axis without rows is not filtered,
and a line matches when its value on every filtered axis is one of the codes. Instead
of testing every line against every filter, lines are first aggregated by their code
combination (account, cost centre, profit centre). Each combination is exploded into
its three (axis, value) pairs and equi-joined with the filter rows (a fixed, size-checked
broadcast table); a combination matches a filter when it hits as many axes as the
filter restricts. Line-level outputs join the matching combinations back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import normalise_code

# Axis name -> column of the ledger line compared on that axis.
AXIS_COLUMNS = {"gl_account": "gl_norm", "cost_center": "cost_center_code",
                "profit_center": "profit_center_code"}
COMBO = list(AXIS_COLUMNS.values())

BROADCAST_FILTER_ROW_LIMIT = 5_000_000


def normalised_filter_codes(report_filters: DataFrame) -> DataFrame:
    """Distinct (filter_id, axis, value); account codes lose edge space and one '.0'."""
    value = F.when(F.col("axis") == "gl_account", normalise_code(F.col("code"))).otherwise(
        F.col("code"))
    return report_filters.select("filter_id", "axis", value.alias("value")).distinct()


def match_combinations(combos: DataFrame, report_filters: DataFrame) -> DataFrame:
    """(filter_id, gl_norm, cost_center_code, profit_center_code) for matching combos."""
    codes = normalised_filter_codes(report_filters)
    rows = report_filters.count()
    codes = F.broadcast(codes) if rows <= BROADCAST_FILTER_ROW_LIMIT else codes
    axes = codes.groupBy("filter_id").agg(F.count_distinct("axis").alias("n_axes"))
    pairs = combos.select(*COMBO, F.explode(F.array(*[
        F.struct(F.lit(axis).alias("axis"), F.col(col).alias("value"))
        for axis, col in AXIS_COLUMNS.items()])).alias("p"))
    pairs = pairs.select(*COMBO, "p.axis", "p.value").filter(F.col("value").isNotNull())
    hits = (pairs.join(codes, ["axis", "value"])
            .groupBy("filter_id", *COMBO).agg(F.count(F.lit(1)).alias("hits")))
    return (hits.join(F.broadcast(axes) if rows <= BROADCAST_FILTER_ROW_LIMIT else axes,
                      "filter_id")
            .filter(F.col("hits") == F.col("n_axes")).select("filter_id", *COMBO))


def combo_join_condition(left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for c in COMBO:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond
