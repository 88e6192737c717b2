"""Connected components of links between ids, and splitting of large groups into block pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize

# A table of this many narrow rows at most is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links`` (a, b); a component is its smallest id.

    Alternates two star steps: every id hands its larger neighbours, then its smaller ones,
    to the smallest id it knows. The number of rounds grows with the logarithm of the
    longest chain. Minima are taken by aggregation and joined back, so an id with very many
    links does not need one task.
    """
    stars = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        # There are no more minima than links, whose number is known by now.
        side = F.broadcast if state[0] <= BROADCAST_ROWS else (lambda minima: minima)
        stars = stars.coalesce(state[0] // BROADCAST_ROWS + 1)
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(side(lowest), "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(side(lowest), "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())


def pair_blocks(rows: DataFrame, key: str, member: str, weight: Column, limit: int) -> DataFrame:
    """Repeat rows so that any two of one ``key`` meet in a group of bounded weight.

    A key whose weights add up to more than ``limit`` is cut into blocks by a hash of
    ``member``; ``left`` and ``right`` name the two blocks that meet and ``block`` the row's
    own. Keys with a single row are left out.
    """
    sizes = (rows.groupBy(key).agg(F.count("*").alias("rows"), F.sum(weight).alias("total"))
             .filter("rows > 1").select(key, F.ceil(F.col("total") / limit).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))
    return (rows.join(sizes, key).withColumn("block", block).withColumn("pair", F.explode(meets))
            .select("*", "pair.left", "pair.right").drop("pair", "blocks"))


def local_components(linked: np.ndarray) -> np.ndarray:
    """Smallest row number reachable from each row of a symmetric link matrix."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        reached = np.where(linked, labels[None, :], len(labels)).min(axis=1)
        reached = np.minimum(reached, reached[reached])
        if (reached == labels).all():
            return labels
        labels = reached


def component_links(ids: np.ndarray, linked: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) of ``ids`` that give the components of a symmetric link matrix.

    Where two blocks meet, only links between their own components are given, one for each
    component: what lies inside a block comes from its comparison with itself.
    """
    labels = local_components(linked)
    first = np.arange(len(ids))
    if (block != block[0]).any():
        first = np.flatnonzero(local_components(linked & (block[:, None] == block[None, :])) == first)
    first = first[labels[first] != first]
    return ids[first], ids[labels[first]]


def small_side(rows: DataFrame) -> DataFrame:
    """Mark a narrow, materialised table for broadcast if it is small enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
