"""From raw documents to token ids: five stages, each over all that the one before kept.

``STAGES`` lists the stages in order. A stage takes ``(spark, docs, data_dir)`` and returns
a table with the columns of ``docs``; the last one adds token ids. ``run`` writes each
result as Parquet below ``spark.checkpoint.dir`` and reads it again as the next input, so
a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import small_side
from starloom.llm.decontamination import find_leaks
from starloom.llm.language_id import fit_language_model, predict_language
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.llm.secret_scan import fit_secret_tagger, redact, scan_secrets
from starloom.llm.sentencepiece_codec import encode, read_model
from starloom.llm.text_batches import unused_name
from starloom.session import materialize, scratch_path, written
from starloom.sources import read_table


def keep_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts of undetermined language only: null texts and texts without a letter.

    Any other text is kept, whichever language is predicted and however low its score.
    """
    language = unused_name(docs, "language")
    predicted = docs.withColumn(language, predict_language("text", fit_language_model(docs)))
    return predicted.filter(F.col(language)["score"] > 0).select(docs.columns)


def number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for every row, written once so that it stays the same, and the key's name."""
    key = unused_name(docs, "row")
    return written(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group, whatever its ``doc_id``."""
    rows, key = number_rows(docs)
    groups = near_duplicate_groups(rows.select(F.col(key).alias("doc_id"), "text"))
    copies = materialize(groups.filter("NOT kept").select(F.col("doc_id").alias(key)))
    return rows.join(small_side(copies), key, "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that hold a benchmark item, also those without a ``doc_id``."""
    rows, key = number_rows(docs)
    leaks = find_leaks(rows.select(F.col(key).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaking = materialize(leaks.select(F.col("doc_id").alias(key)).distinct())
    return rows.join(small_side(leaking), key, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret; null and empty texts stay as they are."""
    spans = unused_name(docs, "spans")
    scanned = docs.withColumn(spans, scan_secrets("text", fit_secret_tagger(docs)))
    clean = scanned.withColumn("text", redact(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's SentencePiece ids and their number; null and empty texts have the end id alone.

    Columns of these names that the documents bring are replaced.
    """
    return docs.withColumn("token_ids", encode("text", read_model())).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language_id", keep_language),
    ("near_duplicates", keep_distinct),
    ("decontamination", drop_leaks),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
