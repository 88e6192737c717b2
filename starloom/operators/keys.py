"""Deduplication and surrogate keys.

- ``first_wins``: keep one row per key, the one smallest by explicit ordering columns
  (a database's "insert ... on conflict do nothing" in arrival order). Planned as a
  ranked window, which Spark limits per key before the shuffle (WindowGroupLimit), so a
  hot key does not ship all its rows.
- ``min_tuple``: smallest tuple per group with NULLs last, as an aggregate with partial
  (map-side) aggregation.
- ``assign_dense_keys``: keys ``start .. start+n-1`` in natural-key order without a
  single-partition window: range-partition and sort, checkpoint, count rows per
  partition (one number per partition reaches the driver), then add each partition's
  offset to the row's position inside it.
- ``upsert_members``: extend an existing dimension with new natural keys; existing keys
  stay, new keys lie above the largest existing key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import materialize

_POSITION_BITS = 33


def first_wins(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (which must make rows distinct)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rank", F.row_number().over(w))
            .filter(F.col("_first_rank") == 1).drop("_first_rank"))


def tuple_nulls_last(*cols: Column | str) -> Column:
    """A struct ordering like the columns ascending with NULLs last in each position."""
    parts = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        parts += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*parts)


def min_tuple(cols: list[str], carry: list[str] | None = None) -> Column:
    """Aggregate: the smallest (cols..., carry...) tuple, NULLs last per position.

    Use ``.getField(f"v{i}")`` on the result for position ``i``.
    """
    return F.min(tuple_nulls_last(*(cols + (carry or []))))


def unpack_tuple(struct_col: str, names: list[str]) -> list[Column]:
    return [F.col(struct_col).getField(f"v{i}").alias(n) for i, n in enumerate(names)]


def assign_dense_keys(df: DataFrame, order_cols: list[str], key_col: str,
                      start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number distinct rows ``start, start+1, ...`` in ``order_cols`` order (NULLs first).

    ``df`` must be unique on ``order_cols``. The numbering is the same on every run for
    the same rows.
    """
    spark = df.sparkSession
    members = materialize(df)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (members.repartitionByRange(n, *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"),
                                         _POSITION_BITS)))
    ordered = materialize(ordered)
    counts = sorted((r["_part"], r["count"]) for r in
                    ordered.groupBy("_part").count().collect())
    offsets, running = [], start
    for part, count in counts:
        offsets.append((part, running))
        running += count
    schema = T.StructType([T.StructField("_part", T.IntegerType()),
                           T.StructField("_offset", T.LongType())])
    offset_df = spark.createDataFrame(offsets, schema)
    return (ordered.join(F.broadcast(offset_df), "_part")
            .withColumn(key_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_offset"))


def null_safe_join_condition(left: DataFrame, right: DataFrame,
                             cols: list[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def upsert_members(existing: DataFrame, incoming: DataFrame, natural_key: list[str],
                   key_col: str) -> DataFrame:
    """Existing members plus new natural keys of ``incoming``.

    ``existing`` holds ``key_col`` and the natural key (a key listed twice keeps its
    smallest surrogate). ``incoming`` holds the natural key and a ``lines`` count.
    Output: one row per natural key (NULL equals NULL) with ``key_col``, ``is_new`` and
    ``lines`` (0 for members not used by ``incoming``). New keys start above the
    largest existing key, in natural-key order.
    """
    old = existing.select(*natural_key, F.col(key_col).alias("_old_key"),
                          F.lit(0).cast("bigint").alias("lines"))
    new = incoming.select(*natural_key, F.lit(None).cast("bigint").alias("_old_key"),
                          F.col("lines").cast("bigint"))
    merged = (old.unionByName(new).groupBy(*natural_key)
              .agg(F.min("_old_key").alias("_old_key"), F.sum("lines").alias("lines")))
    merged = materialize(merged)
    top = existing.agg(F.max(key_col)).first()[0]
    start = (top or 0) + 1
    fresh = assign_dense_keys(merged.filter(F.col("_old_key").isNull()).select(*natural_key),
                              natural_key, "_new_key", start=start)
    cond = null_safe_join_condition(merged, fresh, natural_key)
    joined = merged.join(fresh, cond, "left")
    return joined.select(
        *[merged[c] for c in natural_key],
        F.coalesce(F.col("_old_key"), F.col("_new_key")).alias(key_col),
        F.col("_old_key").isNull().alias("is_new"),
        F.col("lines"))
