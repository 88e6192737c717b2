"""Bounded samples of labelled documents for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DRAWS = 1_000_003


def balanced_sample(labels: DataFrame, label: str, documents: DataFrame,
                    sample_rows: int, passages: int, length: int) -> DataFrame:
    """At most ``sample_rows`` labelled documents, every label about as often.

    ``labels`` has ``doc_id`` and the ``label`` column, ``documents`` has ``doc_id`` and
    ``text``. Rows are picked by a hash of ``doc_id``. Returns ``label``, ``weight`` (how
    many labelled rows one sampled row stands for) and ``passages``: up to that many
    stretches of ``length`` characters, spread evenly over the text. Rows with a null id,
    label or text are left out; an id counts once.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    every = Window.partitionBy()
    rates = known.groupBy(label).count().select(
        label, (F.lit(float(sample_rows)) / F.count("*").over(every) / F.col("count")).alias("rate"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS)) / F.lit(float(_DRAWS)) / F.col("rate")
    keys = (known.join(F.broadcast(rates), label).withColumn("draw", draw).filter("draw < 1")
            .orderBy("draw", "doc_id", label).limit(sample_rows)
            .select("doc_id", label, F.greatest(F.lit(1.0), 1 / F.col("rate")).alias("weight")))
    return (documents.filter("text IS NOT NULL").select("doc_id", "text")
            .join(F.broadcast(keys), "doc_id")
            .select("doc_id", label, "weight", spread_passages("text", passages, length).alias("passages"))
            .dropDuplicates(["doc_id"]).drop("doc_id"))


def spread_passages(text: str, count: int, length: int) -> Column:
    """Up to ``count`` stretches of at most ``length`` characters, evenly over the text."""
    places = F.greatest(F.lit(1), F.least(F.lit(count), F.ceil(F.length(text) / length).cast("int")))
    step = F.length(text) / places
    size = F.least(F.lit(length), F.ceil(step).cast("int"))
    return F.transform(F.sequence(F.lit(0), places - 1),
                       lambda i: F.substring(F.col(text), F.floor(i * step).cast("int") + 1, size))
