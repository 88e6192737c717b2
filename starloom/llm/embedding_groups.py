"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned (on a bounded sample) so that the signs of a rotated vector make a
balanced binary code. Each byte of the code is a table: vectors of one label that agree in
a byte meet there, and their cosine is computed from the original vectors in double
precision. A pair at the lowest cosine that links differs in about 4 of 64 bits and shares
no byte once in about 1,000 cases. A pair that agrees in several bytes is counted in the
first only. Crowded tables are compared in pairs of bounded blocks, and tasks return link
counts and what connects their rows, never all pairs.

Equal vectors of one label are one class, compared once. Vectors that are null, empty or
zero, or hold null or non-finite components, and rows without label link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.components import connected_components, local_components, pair_blocks
from starloom.session import materialize
from starloom.sources import read_table

SAMPLE_VECTORS = 10_000
BITS = 64
BLOCK = 512
BUCKET_ROWS = 4000


def learn_rotation(vectors: np.ndarray, bits: int = BITS, rounds: int = 30, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are balanced codes with little quantisation error."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    axes = np.linalg.svd(centred.T @ centred)[0][:, :bits]
    reduced = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
        turn = (left @ right).T
    return mean, axes @ turn


def pack(embedding: Column | str) -> Column:
    """The vector as bytes of doubles, or null if it can't be compared."""

    @arrow_udf("binary")
    def packed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for row in column:
                values = row.values if row.is_valid else None
                usable = values is not None and len(values) and not values.null_count
                vector = np.asarray(values, np.float64) if usable else np.zeros(1)
                out.append(vector.tobytes() if np.isfinite(vector).all() and vector.any() else None)
            yield pa.array(out, pa.binary())

    return packed(embedding)


def codes(vector: Column | str, mean: np.ndarray, projection: np.ndarray) -> Column:
    """Binary code of a packed vector; vectors of other lengths are cut or padded for it."""

    @arrow_udf("binary")
    def coded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = np.zeros((len(column), len(mean)))
            for i, value in enumerate(column.to_pylist()):
                vector = unit(np.frombuffer(value))[:len(mean)]
                rows[i, :len(vector)] = vector
            yield pa.array([c.tobytes() for c in np.packbits((rows - mean) @ projection > 0, axis=1)], pa.binary())

    return coded(vector)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))


def link_vectors(table: pa.Table, cosine: float) -> pa.Table:
    """Links of each row inside its groups: (a, b, links) with ``b`` in the same component."""
    table = table.sort_by([("key", "ascending"), ("left", "ascending"), ("right", "ascending")])
    group = np.stack([table[c].to_numpy() for c in ("key", "left", "right")])
    starts = np.flatnonzero(np.r_[True, (np.diff(group) != 0).any(axis=0)])
    ids, copies, block, place = (table[c].to_numpy() for c in ("node", "copies", "block", "place"))
    vectors, code = table["vector"].to_pylist(), table["code"].to_pylist()
    out = []
    for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
        own = unit(np.stack([np.frombuffer(v) for v in vectors[start:end]]))
        linked = own @ own.T >= cosine
        np.fill_diagonal(linked, False)
        if group[1, start] != group[2, start]:
            linked &= block[start:end, None] != block[None, start:end]
        bits = np.stack([np.frombuffer(c, np.uint8) for c in code[start:end]])
        for k in range(place[start]):
            linked &= bits[:, None, k] != bits[None, :, k]
        rows = np.flatnonzero(linked.any(axis=1))
        if len(rows):
            root = local_components(linked)[rows]
            out.append((ids[start:end][rows], ids[start:end][root], (linked[rows] @ copies[start:end])))
    a, b, links = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*out, strict=True) if out else ([], [], [])))
    return pa.table({"a": a, "b": b, "links": links.astype(np.int64)})


def embedding_groups(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label)."""
    rows = materialize(vectors.select("vec_id", "label", pack("embedding").alias("vector")))
    usable = rows.filter("vector IS NOT NULL AND label IS NOT NULL AND vec_id IS NOT NULL")
    classes = usable.distinct().groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    sample = [np.frombuffer(r.vector) for r in
              usable.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).collect()]
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    length = max(map(len, sample))
    mean, projection = learn_rotation(unit(np.stack([v for v in sample if len(v) == length])))
    classes = materialize(classes.withColumn("code", codes("vector", mean, projection)))

    tables = F.sequence(F.lit(1), F.length("code"))
    posted = classes.withColumn("place", F.explode(tables)).withColumn(
        "key", F.xxhash64("label", F.length("vector"), "place", F.expr("substring(code, place, 1)")))
    lists = materialize(pair_blocks(posted.withColumn("place", F.col("place") - 1), "key", "node", F.lit(1), BLOCK)
                        .select("key", "left", "right", "block", "place", "node", "copies", "vector", "code"))
    buckets = F.lit(max(1, lists.count() // BUCKET_ROWS))
    found = materialize(lists.withColumn("bucket", F.pmod(F.xxhash64("key", "left", "right"), buckets)).groupBy("bucket")
                        .applyInArrow(lambda table: link_vectors(table, cosine), "a bigint, b bigint, links bigint"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    known = (classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label."""
    return embedding_groups(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
