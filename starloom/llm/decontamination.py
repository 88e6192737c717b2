"""Benchmark decontamination with SimHash windows, in DataFrame operations only.

A document leaks a benchmark item if a window as long as the item has nearly the same
five-word shingles, at least one of them at its place in the item. Only such windows, found
by joining shingles, are fingerprinted; other offsets of the same passage are not tried. A
fingerprint has 64 bits; each is the sign of a sum over the window's shingles, weighted by
their letters. The bits are cut into ``RADIUS + 1`` blocks: fingerprints that differ in at
most ``RADIUS`` bits agree in one block, so joining on item and block finds all of them, and
a window is only compared with items that it shares a shingle with. At the lowest similarity
that counts, about one bit in seven differs and a pair lies beyond the radius once in about
100,000 cases. The weighted Jaccard similarity of the shingles then decides.

Words are runs of letters and digits in lower case. An item of fewer than five words has no
shingle and would turn up in many clean sentences; it leaks where it fills a whole line of a
document. Items without words are not searched. Null and empty texts leak nothing, rows with a
null id are never reported, and rows that share a ``doc_id`` are reported once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import small_side
from starloom.session import materialize
from starloom.sources import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BITS = 64
RADIUS = 23


def text_words(text: Column | str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def positions(words: str) -> Column:
    """Start of every shingle, counted from 0; none for fewer words than a shingle has."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def shingle(words: str, at: Column) -> Column:
    return F.xxhash64(*(F.get(F.col(words), at + k) for k in range(SHINGLE_WORDS)))


def weighted_shingles(words: str) -> Column:
    """Every shingle in order as (hash, letters)."""
    letters = lambda at: sum((F.length(F.get(F.col(words), at + k)) for k in range(SHINGLE_WORDS)), F.lit(0))
    return F.transform(positions(words), lambda at: F.struct(shingle(words, at).alias("hash"), letters(at).alias("weight")))


def fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``fingerprint``, the SimHash of each row's ``shingles``; ``keys`` name the row."""
    bit = lambda b: F.sum(F.when(F.shiftright("s.hash", b).bitwiseAND(F.lit(1)) == 1, F.col("s.weight"))
                          .otherwise(-F.col("s.weight"))).alias(f"bit{b}")
    sums = windows.select(*keys, F.explode("shingles").alias("s")).groupBy(*keys).agg(*(bit(b) for b in range(BITS)))
    whole = reduce(lambda x, y: x.bitwiseOR(y), (
        F.when(F.col(f"bit{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
        for b in range(BITS)))
    return windows.join(sums.select(*keys, whole.alias("fingerprint")), keys)


def fingerprint_blocks(fingerprint: str) -> Column:
    """(number, value) of the ``RADIUS + 1`` blocks of a fingerprint."""
    edges = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(k).alias("number"), F.shiftrightunsigned(fingerprint, low)
                              .bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
                     for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False))))


def shingle_similarity(left: str, right: str) -> Column:
    """Jaccard similarity of two arrays of shingles, weighted by letters."""
    total = lambda shingles: F.aggregate(shingles, F.lit(0), lambda acc, s: acc + s["weight"])
    return total(F.array_intersect(left, right)) / total(F.array_union(left, right))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every leaked item of a document.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. ``first_word`` is
    where the most similar window begins, counted in words from 0.
    """
    named = (benchmark.select("item_id", text_words("text").alias("words"))
             .filter(F.size("words") >= SHINGLE_WORDS).withColumn("shingles", weighted_shingles("words")))
    named = materialize(named.select("item_id", F.xxhash64("shingles").alias("item"), "shingles").dropDuplicates(["item_id", "item"]))
    items = named.drop("item_id").dropDuplicates(["item"])
    marks = materialize(items.select("item", F.size("shingles").alias("width"), F.posexplode("shingles").alias("place", "s"))
                        .select(F.col("s.hash").alias("hash"), "place", "width", "item").distinct())

    worded = documents.filter("doc_id IS NOT NULL").select("doc_id", text_words("text").alias("words"))
    shingles = worded.select("doc_id", F.posexplode(F.transform(positions("words"), lambda at: shingle("words", at)))
                             .alias("at", "hash"))
    starts = (shingles.join(small_side(marks), "hash")
              .groupBy("doc_id", "width", F.greatest(F.lit(0), F.col("at") - F.col("place")).alias("start"))
              .agg(F.collect_set("item").alias("items")))
    starts = materialize(starts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "width", "items")).alias("windows")))

    hit = (documents.select("doc_id", "text").join(small_side(starts), "doc_id")
           .select("doc_id", "windows", text_words("text").alias("words"))
           .select("doc_id", "windows", weighted_shingles("words").alias("all")))
    windows = (hit.select("doc_id", "all", F.explode("windows").alias("w"))
               .select("doc_id", "w.start", "w.items", F.slice("all", F.col("w.start") + 1, F.col("w.width")).alias("shingles"))
               .withColumn("content", F.xxhash64("shingles")))
    # Copies of a passage have the same content; each distinct one is compared once.
    windows = materialize(windows.filter(F.size("shingles") > 0))
    contents = windows.select("content", "shingles").dropDuplicates(["content"])

    posted = lambda rows, name: (fingerprints(rows, [name]).select(name, F.col("fingerprint").alias(f"{name}_bits"))
                                 .withColumn("block", F.explode(fingerprint_blocks(f"{name}_bits"))))
    sharing = windows.select("content", F.explode("items").alias("item")).distinct()
    near = (sharing.join(posted(contents, "content"), "content").join(posted(items, "item"), ["item", "block"])
            .filter(F.bit_count(F.col("content_bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
            .select("content", "item").distinct())
    pairs = (near.join(contents, "content").join(items.withColumnRenamed("shingles", "wanted"), "item")
             .select("content", "item", shingle_similarity("shingles", "wanted").alias("similarity"))
             .filter(F.col("similarity") >= SIMILARITY).join(named.select("item", "item_id"), "item"))
    leaks = (windows.select("doc_id", "start", "content").join(pairs, "content")
             .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"),
                                               F.max_by("start", F.struct("similarity", -F.col("start"))).alias("first_word")))
    return leaks.unionByName(find_short_items(documents, benchmark))


def find_short_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaks of items of fewer than five words: lines of a document with just these words."""
    short = lambda words: F.size(words).between(1, SHINGLE_WORDS - 1)
    items = materialize(benchmark.select("item_id", text_words("text").alias("words")).filter(short("words")).distinct())
    lines = F.split("text", r"\R")
    hits = (documents.filter("doc_id IS NOT NULL")
            .select("doc_id", F.posexplode(F.transform(lines, text_words)).alias("line", "words")).filter(short("words"))
            .join(small_side(items), "words").groupBy("doc_id", "item_id", "words").agg(F.min("line").alias("line")))
    before = F.array_join(F.slice(lines, 1, F.col("line")), "\n")
    return (documents.select("doc_id", "text").join(small_side(materialize(hits)), "doc_id")
            .filter(text_words(F.get(lines, F.col("line"))) == F.col("words"))
            .groupBy("doc_id", "item_id").agg(F.lit(1.0).alias("similarity"), F.min(F.size(text_words(before))).alias("first_word")))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that leaked into the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
