"""Run-length versions of a value along an ordered sequence per key (history tables).

``change_versions`` starts a new version at a key's first row and wherever the value
differs from the previous row's. The scan is split in two levels so that a key with a
large share of the rows is not sorted in one task:

1. rows are cut into chunks by (key, chunk date); inside a chunk a window gives the
   previous row and the local count of changes;
2. a small per-chunk summary (first and last value, change count) is scanned per key to
   give each chunk the value before it and the number of versions before it;
3. joining the summary back fixes each chunk's first row and offsets local counts.

``valid_to`` of a version is the ``valid_from`` of the next one, found by an equi-join
on (key, version + 1) rather than a per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import written


def change_versions(df: DataFrame, key: str, order: list[str], value: str,
                    chunk: str) -> DataFrame:
    """Versions per ``key``: ``version``, ``value``, ``valid_from``, ``valid_to``, ``lines``.

    ``order`` must make rows unique within a key and start with ``chunk`` (a date);
    ``valid_from`` is the chunk date of the version's first row. NULL values are
    expected to be filtered out by the caller.
    """
    order_struct = F.struct(*order)
    local = Window.partitionBy(key, chunk).orderBy(*order)
    # Rows and versions are each read twice below, so both are written once.
    rows = written(df.select(key, value, *order), "version-rows").withColumn("_ord", order_struct)
    rows = rows.withColumn("_prev", F.lag(value).over(local)).withColumn(
        "_pos", F.row_number().over(local))
    rows = rows.withColumn("_change", F.when(F.col("_pos") == 1, F.lit(0)).otherwise(
        (F.col(value) != F.col("_prev")).cast("int")))
    rows = rows.withColumn("_local", F.sum("_change").over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary = rows.groupBy(key, chunk).agg(
        F.min_by(value, "_ord").alias("_first_value"),
        F.max_by(value, "_ord").alias("_last_value"),
        F.sum("_change").alias("_changes"))
    per_key = Window.partitionBy(key).orderBy(chunk)
    summary = summary.withColumn("_before_value", F.lag("_last_value").over(per_key))
    summary = summary.withColumn(
        "_chunk_start",
        (F.col("_before_value").isNull()
         | (F.col("_first_value") != F.col("_before_value"))).cast("int"))
    summary = summary.withColumn(
        "_versions_before",
        F.coalesce(F.sum(F.col("_chunk_start") + F.col("_changes")).over(
            per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    joined = rows.join(summary.select(key, chunk, "_chunk_start", "_versions_before"),
                       [key, chunk])
    joined = joined.withColumn(
        "version",
        (F.col("_versions_before") + F.col("_chunk_start") + F.col("_local")).cast("int"))
    versions = written(joined.groupBy(key, "version").agg(
        F.min_by(value, "_ord").alias(value),
        F.min(chunk).alias("valid_from"),
        F.count(F.lit(1)).alias("lines")), "versions")
    nxt = versions.select(F.col(key).alias("_nk"), (F.col("version") - 1).alias("_nv"),
                          F.col("valid_from").alias("valid_to"))
    return versions.join(nxt, (versions[key] == nxt["_nk"]) & (versions["version"] == nxt["_nv"]),
                         "left").drop("_nk", "_nv")
