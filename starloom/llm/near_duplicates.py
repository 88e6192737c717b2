"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

1. Each text becomes a set of word shingles and a MinHash signature. Texts with equal sets
   form one class, which its smallest id stands for.
2. Classes are posted under each (coordinate, value) of a prefix of the signature. Two
   signatures that agree in ``MATCHES`` of ``COORDINATES`` places agree somewhere in any
   ``COORDINATES - MATCHES + 1`` of them, so the rest need not be posted. Within a posting
   list all agreements are counted; pairs below the threshold are skipped. At the lowest
   similarity that links, a pair misses the threshold once in over 100,000 cases.
3. Candidate pairs form clusters; inside each, full shingle sets are intersected exactly.

Posting lists and clusters are compared in pairs of bounded blocks, and tasks return only
what connects their rows, never all pairs. Words are runs of non-space characters with A-Z
in lower case. Texts with fewer words than a shingle are one shingle; null, empty and blank
texts have none and link with nothing. Rows with the same ``doc_id`` are one document; a
null ``doc_id`` links with nothing and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.components import component_links, connected_components, pair_blocks, small_side
from starloom.llm.text_batches import limit_batches, text_slices
from starloom.session import materialize
from starloom.sources import read_table

COORDINATES = 64
MATCHES = 36
PREFIX = COORDINATES - MATCHES + 1
POSTING_BLOCK = 512
# Shingles in a block of a cluster; a row counts as ROW_WEIGHT more, which bounds the rows too.
SET_BLOCK = 100_000
ROW_WEIGHT = 200
BUCKET_ROWS = 4000
_ODD = np.random.default_rng(5).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(6).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles."""
    split = [(text or "").encode("utf-8", "replace").lower().split() for text in texts]
    flat = np.array([word for parts in split for word in parts], dtype=object)
    hashes = mix(pd.util.hash_array(flat, categorize=False)) if len(flat) else np.empty(0, np.uint64)
    out, start = [], 0
    for parts in split:
        own, start = hashes[start:start + len(parts)], start + len(parts)
        width = min(words, len(own))
        joined = sum((own[k:len(own) - width + 1 + k] * _PLACES[k] for k in range(width)), np.empty(0, np.uint64)
                     if not width else np.uint64(width))
        out.append(np.unique(mix(joined)))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each of ``COORDINATES`` hash functions over a non-empty set."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[start:start + 4096, None] * _ODD).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32)


def sketch(text: Column | str, words: int) -> Column:
    """Struct: set size, hash of the set, posted coordinates, and one byte per coordinate."""
    limit_batches()
    kind = "struct<n_shingles:bigint,set_key:bigint,posted:array<int>,bytes:binary>"

    @arrow_udf(kind)
    def sketches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sizes, keys, signs = [], [], []
            for part in text_slices(column):
                for own in shingle_sets(part.to_pylist(), words):
                    sizes.append(len(own))
                    keys.append(mix(own * _PLACES[1]).sum(dtype=np.uint64))
                    signs.append(signature(own) if len(own) else None)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64), pa.int64()),
                 pa.array([None if s is None else s[:PREFIX].view(np.int32) for s in signs], pa.list_(pa.int32())),
                 pa.array([None if s is None else (s & 255).astype(np.uint8).tobytes() for s in signs], pa.binary())],
                ["n_shingles", "set_key", "posted", "bytes"])

    return sketches(text)


def shingle_bytes(text: Column | str, words: int) -> Column:
    """A text's sorted shingle hashes as binary."""
    limit_batches()

    @arrow_udf("binary")
    def sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([s.tobytes() for part in text_slices(column) for s in shingle_sets(part.to_pylist(), words)],
                           pa.binary())

    return sets(text)


def links_table(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    a, b = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*links, strict=True) if links else ([], [])))
    return pa.table({"a": a, "b": b})


def count_matches(table: pa.Table) -> pa.Table:
    """Connect rows of each posting list whose signatures agree often enough."""
    table = table.sort_by([("key", "ascending"), ("left", "ascending"), ("right", "ascending")])
    ids = table["node"].to_numpy()
    group = np.stack([table[c].to_numpy() for c in ("key", "left", "right")])
    starts = np.flatnonzero(np.r_[True, (np.diff(group) != 0).any(axis=0)])
    signs = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    blocks, links = table["block"].to_numpy(), []
    for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
        own = signs[start:end]
        agree = np.zeros((len(own), len(own)), np.uint8)
        for k in range(COORDINATES):
            agree += own[:, None, k] == own[None, :, k]
        links.append(component_links(ids[start:end], agree >= MATCHES, blocks[start:end]))
    return links_table(links)


def compare_sets(table: pa.Table, percent: int) -> pa.Table:
    """Connect rows whose full shingle sets are similar enough, by exact intersection sizes."""
    sets = [np.frombuffer(value, np.uint64) for value in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1
    rows, columns = rows[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((counts > 1).sum()), 2048):
        low, high = np.searchsorted(columns, [first, first + 2048])
        part = np.zeros((len(sets), 2048), np.float32)
        part[rows[low:high], columns[low:high] - first] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common.astype(np.int64)
    linked = 100 * common.astype(np.int64) >= percent * union
    return links_table([component_links(table["node"].to_numpy(), linked, table["block"].to_numpy())])


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent; ``component_id`` is the smallest id that
    links lead to, and only that document is ``kept``.
    """
    sketches = materialize(documents.select("doc_id", sketch("text", words).alias("s")).select("doc_id", "s.*"))
    known = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(known.groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.first("posted").alias("posted"), F.first("bytes").alias("bytes")))

    posted = classes.select("node", F.posexplode("posted")).select(F.xxhash64("pos", "col").alias("key"), "node")
    lists = materialize(pair_blocks(posted, "key", "node", F.lit(1), POSTING_BLOCK)
                        .join(classes.select("node", "bytes"), "node"))
    buckets = F.lit(max(1, lists.count() // BUCKET_ROWS))
    candidates = (lists.withColumn("bucket", F.pmod(F.xxhash64("key", "left", "right"), buckets))
                  .groupBy("bucket").applyInArrow(count_matches, "a bigint, b bigint"))
    clusters = materialize(with_roots(connected_components(candidates)))

    texts = documents.select(F.col("doc_id").alias("node"), "text").join(small_side(clusters), "node")
    sets = materialize(texts.select("node", "component", shingle_bytes("text", words).alias("shingles")))
    blocks = pair_blocks(sets, "component", "node", F.length("shingles") / 8 + ROW_WEIGHT, SET_BLOCK)
    # One hashed key, as rows that already lie together by component would stay in one task.
    links = (blocks.withColumn("blocks", F.xxhash64("component", "left", "right")).groupBy("blocks")
             .applyInArrow(lambda table: compare_sets(table, percent), "a bigint, b bigint"))
    # Rows that share an id but not a text are one document all the same.
    same = materialize(known.groupBy("doc_id").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b")).filter("a <> b")
                       .select("doc_id"))
    repeated = (known.join(small_side(same), "doc_id").join(classes.select("set_key", "node"), "set_key")
                .select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    groups = connected_components(links.union(repeated))

    found = classes.join(groups, "node", "left").select(
        "set_key", "n_shingles", F.least("node", F.coalesce("component", "node")).alias("component_id"))
    joined = sketches.select("doc_id", "n_shingles", "set_key").join(found, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


def with_roots(components: DataFrame) -> DataFrame:
    """Add the row of each component's smallest id, which has no link to a smaller one."""
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    return components.union(roots)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(documents, words=4)
