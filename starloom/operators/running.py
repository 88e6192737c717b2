"""Running totals over a whole table, without a task that holds all of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import assign_dense_keys

BLOCK_ROWS = 10_000


def running_total(rows: DataFrame, order: list[str], value: str) -> DataFrame:
    """Add ``place`` (1, 2, ... in ``order``) and ``running``, the sum of ``value`` up to that place.

    ``rows`` must be unique on ``order``. Rows are numbered in one distributed sort and summed
    in blocks of ``BLOCK_ROWS`` places; only the blocks' sums pass through a single window.
    """
    placed = assign_dense_keys(rows, order, "place").withColumn(
        "_block", F.floor((F.col("place") - 1) / BLOCK_ROWS))
    sums = placed.groupBy("_block").agg(F.sum(value).alias("_sum"))
    earlier = sums.select("_block", (F.sum("_sum").over(Window.orderBy("_block")) - F.col("_sum")).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_block").orderBy("place"))
    return (placed.withColumn("running", within).join(earlier, "_block")
            .withColumn("running", F.col("running") + F.col("_before")).drop("_block", "_before"))
