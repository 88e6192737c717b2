"""Exact top-k item pairs by number of shared baskets, without listing pairs as rows.

A pair can only be shared by as many baskets as its rarer item, so pairs among the ``n``
most frequent items are counted first. If the item ranked ``n + 1`` is in fewer baskets
than the k-th pair found, no other pair can reach the top k and the answer is exact.
Otherwise every item in at least that many baskets is a candidate, and one more round
over exactly those items is exact by the same bound.

Within a round each basket keeps only candidate items (so a basket holds at most as many
entries as there are candidates), baskets are grouped whole, and each task counts the
pairs of its baskets in NumPy and emits one (pair, count) row per distinct pair it saw.
Spark then sums those partial counts by pair. The driver only sees item ranks, two
counts per round and the final k rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.keys import assign_dense_keys
from starloom.session import materialize

FIRST_ROUND_ITEMS = 512
# Candidate item tables up to this many rows are broadcast; larger ones are joined.
BROADCAST_ITEM_LIMIT = 500_000

_PAIR_SCHEMA = T.StructType([T.StructField("pair_id", T.LongType()),
                             T.StructField("baskets", T.LongType())])


# Partial counts held by one task are merged once they pass this many entries, so a task's
# memory follows the distinct pairs it has seen, not the number of batches.
COMPACT_ENTRIES = 4_000_000


def _merge(ids: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    u, inverse = np.unique(np.concatenate(ids), return_inverse=True)
    return u, np.bincount(inverse, weights=np.concatenate(counts)).astype(np.int64)


def _count_pairs(n_items: int):
    """Partition function: pair counts of whole baskets given as sorted item indexes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, counts, held = [], [], 0
        for pdf in batches:
            baskets = [np.asarray(b, dtype=np.int64) for b in pdf["items"]]
            by_size: dict[int, list[np.ndarray]] = {}
            for b in baskets:
                if len(b) > 1:
                    by_size.setdefault(len(b), []).append(b)
            for size, group in by_size.items():
                block = np.sort(np.vstack(group), axis=1)
                left, right = np.triu_indices(size, 1)
                pair = (block[:, left] * n_items + block[:, right]).ravel()
                u, c = np.unique(pair, return_counts=True)
                ids.append(u)
                counts.append(c)
                held += len(u)
            if held > COMPACT_ENTRIES:
                u, c = _merge(ids, counts)
                ids, counts, held = [u], [c], len(u)
        if not ids:
            return
        u, total = _merge(ids, counts)
        yield pd.DataFrame({"pair_id": u, "baskets": total})

    return run


def _pair_counts(basket_items: DataFrame, items: DataFrame, n_items: int, rows: int | None = None) -> DataFrame:
    """(idx_a, idx_b, baskets) for pairs of the ``items`` sharing a basket.

    Indexes lie below ``n_items``; ``rows`` is the number of items if it is smaller.
    """
    if (rows or n_items) <= BROADCAST_ITEM_LIMIT:
        items = F.broadcast(items)
    kept = basket_items.join(items.select("item", "idx"), "item")
    baskets = kept.groupBy("basket").agg(F.collect_list("idx").alias("items"))
    partial = baskets.select("items").mapInPandas(_count_pairs(n_items), _PAIR_SCHEMA)
    return (partial.groupBy("pair_id").agg(F.sum("baskets").alias("baskets"))
            .select((F.col("pair_id") / n_items).cast("long").alias("idx_a"),
                    (F.col("pair_id") % n_items).alias("idx_b"), "baskets"))


def _named_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    names_a = items.select(F.col("idx").alias("idx_a"), F.col("item").alias("name_a"),
                           F.col("baskets").alias("count_a"))
    names_b = items.select(F.col("idx").alias("idx_b"), F.col("item").alias("name_b"),
                           F.col("baskets").alias("count_b"))
    named = pairs.join(names_a, "idx_a").join(names_b, "idx_b")
    a_first = F.col("name_a") < F.col("name_b")
    return named.select(
        F.when(a_first, F.col("name_a")).otherwise(F.col("name_b")).alias("item_a"),
        F.when(a_first, F.col("name_b")).otherwise(F.col("name_a")).alias("item_b"),
        "baskets",
        F.when(a_first, F.col("count_a")).otherwise(F.col("count_b")).alias("count_a"),
        F.when(a_first, F.col("count_b")).otherwise(F.col("count_a")).alias("count_b"))


def _ranked_pairs(pairs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    return _named_pairs(pairs, items).orderBy(F.desc("baskets"), "item_a", "item_b").limit(k)


def top_cooccurring_pairs(basket_items: DataFrame, k: int) -> DataFrame:
    """The ``k`` item pairs in most baskets, ties by (item_a, item_b), item_a < item_b.

    ``basket_items`` has columns ``basket`` and ``item`` (non-null); repeated rows count
    once. Returns rank, item_a, item_b, baskets, count_a, count_b, total_baskets.
    """
    distinct = materialize(basket_items.select("basket", "item").dropDuplicates())
    item_counts = distinct.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    ranked = assign_dense_keys(item_counts.withColumn("_fewer", -F.col("baskets")),
                               ["_fewer", "item"], "idx", start=0).drop("_fewer")
    total_baskets = distinct.select("basket").distinct().count()

    n_items = FIRST_ROUND_ITEMS
    items = ranked.filter(F.col("idx") < n_items)
    top = materialize(_ranked_pairs(_pair_counts(distinct, items, n_items), items, k))
    kth = top.agg(F.min("baskets"), F.count(F.lit(1))).first()
    found, kth_count = kth[1], (kth[0] or 0)
    next_item = ranked.filter(F.col("idx") == n_items).select("baskets").first()
    outside = next_item[0] if next_item else 0
    if not (found >= k and outside < kth_count) and outside > 0:
        threshold = kth_count if found >= k else 1
        candidates = ranked.filter(F.col("baskets") >= threshold)
        n_items = candidates.count()
        top = materialize(_ranked_pairs(_pair_counts(distinct, candidates, n_items),
                                        candidates, k))
    order = Window.orderBy(F.desc("baskets"), "item_a", "item_b")
    return top.select(F.row_number().over(order).alias("rank"), "item_a", "item_b",
                      "baskets", "count_a", "count_b",
                      F.lit(total_baskets).cast("long").alias("total_baskets"))


def top_cooccurring_pairs_per_group(basket_items: DataFrame, k: int) -> DataFrame:
    """The ``k`` item pairs in most baskets of each group, with the columns of the ungrouped report.

    ``basket_items`` has columns ``group``, ``basket`` and ``item`` (non-null); a basket
    belongs to one group. The bound above is applied to each group: those whose first round
    isn't proven exact are counted again over all items that can still matter.
    """
    distinct = materialize(basket_items.select("group", F.struct("group", "basket").alias("basket"),
                                               F.struct("group", "item").alias("item")).dropDuplicates())
    counts = distinct.groupBy("group", "item").agg(F.count("*").alias("baskets"))
    ranked = materialize(assign_dense_keys(counts.withColumn("_fewer", -F.col("baskets")), ["group", "_fewer", "item"], "idx", start=0)
                         .drop("_fewer"))
    first = ranked.groupBy("group").agg(F.min("idx").alias("first"))
    place = ranked.join(first, "group").withColumn("place", F.col("idx") - F.col("first"))
    all_items = ranked.count()
    best = Window.partitionBy("group").orderBy(F.desc("baskets"), "item_a", "item_b")

    def top_of(items: DataFrame) -> DataFrame:
        items = materialize(items.select("group", "item", "baskets", "idx"))
        pairs = _named_pairs(_pair_counts(distinct.select("basket", "item"), items, all_items, items.count()), items)
        return materialize(pairs.withColumn("group", F.col("item_a.group")).withColumn("rank", F.row_number().over(best))
                           .filter(F.col("rank") <= k))

    top = top_of(place.filter(F.col("place") < FIRST_ROUND_ITEMS))
    reached = top.groupBy("group").agg(F.count("*").alias("found"), F.min("baskets").alias("kth"))
    outside = place.filter(F.col("place") == FIRST_ROUND_ITEMS).select("group", F.col("baskets").alias("outside"))
    threshold = F.when(F.coalesce("found", F.lit(0)) >= k, F.col("kth")).otherwise(F.lit(1))
    again = materialize(outside.join(reached, "group", "left").withColumn("threshold", threshold)
                        .filter(F.col("outside") >= F.col("threshold")).select("group", "threshold"))
    if not again.isEmpty():
        wider = top_of(ranked.join(again, "group").filter(F.col("baskets") >= F.col("threshold")))
        top = top.join(again, "group", "left_anti").unionByName(wider)
    totals = distinct.select("group", "basket").distinct().groupBy("group").agg(F.count("*").alias("total_baskets"))
    return top.join(totals, "group").select("group", "rank", F.col("item_a.item").alias("item_a"), F.col("item_b.item").alias("item_b"),
                                            "baskets", "count_a", "count_b", "total_baskets")
