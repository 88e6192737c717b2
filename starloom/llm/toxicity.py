"""Toxicity scores from compression distance with two zstandard dictionaries.

Both dictionaries hold the same passages of ordinary text; the toxic one also holds the
words that toxic training texts use far more often than ordinary ones. A window of text
that the toxic dictionary compresses to fewer bytes than the ordinary one therefore
repeats toxic wording. The byte gains of all windows of a text are summarised and turned
into a probability by a logistic curve, calibrated on training rows that did not shape
the dictionaries.

Null and empty texts have one empty window without gain and get the score of that.
Without a toxic training row every score is 0. The dictionaries come from a bounded, hashed
sample of labelled rows; scoring covers every byte of every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.samples import balanced_sample
from starloom.llm.text_batches import limit_batches, text_slices
from starloom.sources import read_table

WINDOW = 128
SAMPLE_ROWS = 6000
PASSAGES = 8
PASSAGE_CHARS = 1000
BASE_PASSAGES = 200
BASE_CHARS = 300
MIN_ROWS = 3
MIN_EVIDENCE = 10.0
THRESHOLD = 0.7
_WORDS = re.compile(r"\w+")


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries, and the calibrated weights of the gain summary."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    shape = zstandard.ZstdCompressionParameters.from_level(6, source_size=WINDOW, dict_size=8000)
    params = zstandard.ZstdCompressionParameters(
        write_content_size=False, write_checksum=False, write_dict_id=False,
        **{name: getattr(shape, name) for name in ("window_log", "chain_log", "hash_log", "search_log",
                                                   "min_match", "target_length", "strategy")})
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=params).compress


def summarise_gains(text: str, ordinary: Callable, toxic: Callable) -> list[float]:
    """Mean, top and counted byte gains over all windows of a text."""
    data = text.lower().encode("utf-8", "replace")
    gains = np.array([len(ordinary(window)) - len(toxic(window)) for window in
                      (data[i:i + WINDOW] for i in range(0, max(1, len(data)), WINDOW))])
    top = np.sort(gains)[-3:]
    return [gains.mean(), top[-1], top.mean(), (gains >= 2).mean(), (gains >= 3).mean(),
            (gains >= 4).mean(), np.log1p((gains >= 3).sum()), 1.0]


def drop_copies(texts: list[str]) -> list[str]:
    """Texts that mostly repeat earlier ones left out, so that copies don't count as evidence."""
    seen: set[tuple[str, ...]] = set()
    kept = []
    for text in texts:
        words = text.split()
        shingles = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))}
        if len(shingles & seen) < 0.3 * len(shingles):
            kept.append(text)
        seen |= shingles
    return kept


def telling_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words over-represented in toxic texts by a likelihood-ratio test, strongest last."""
    rows = [Counter(word for text in texts for word in set(_WORDS.findall(text)))
            for texts in (toxic, ordinary)]
    sizes = np.array([max(1, len(toxic)), max(1, len(ordinary))], float)
    evidence = {}
    for word, count in rows[0].items():
        seen = np.array([count, rows[1][word]], float)
        expected = seen.sum() * sizes / sizes.sum()
        if count >= MIN_ROWS and seen[0] > expected[0]:
            evidence[word] = 2 * float((seen * np.log(np.maximum(seen, 1e-9) / expected)).sum())
    return sorted((w for w, e in evidence.items() if e > MIN_EVIDENCE), key=lambda w: (evidence[w], w))


def fit_logistic(features: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton steps for a lightly regularised, weighted logistic regression."""
    scale = features.std(axis=0) + 1e-9
    scale[-1] = 1.0
    x, coef = features / scale, np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ coef, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(coef))
        coef -= np.linalg.solve(curve, x.T @ (weight * (p - target)) + 0.1 * coef)
    return coef / scale


def train_toxicity(texts: list[str], labels: list[int], weights: list[float]) -> ToxicityModel:
    """Build the dictionaries from two thirds of the rows and calibrate on the rest."""
    texts = [text.lower() for text in texts]
    part = np.arange(len(texts)) % 3 == 2
    build = [(text, label) for text, label, held in zip(texts, labels, part, strict=True) if not held]
    toxic = drop_copies([text for text, label in build if label])
    ordinary = drop_copies([text for text, label in build if not label])
    base = "\n".join(text[:BASE_CHARS] for text in ordinary[:BASE_PASSAGES]).encode("utf-8", "replace")
    words = " ".join(telling_words(toxic, ordinary)).encode("utf-8", "replace")
    model = ToxicityModel(base or b" ", words + b"\n" + (base or b" "), np.zeros(0))
    pair = compressor(model.ordinary), compressor(model.toxic)
    rows = np.flatnonzero(part) if len(set(np.array(labels)[part])) > 1 else np.arange(len(texts))
    features = np.array([summarise_gains(texts[i], *pair) for i in rows])
    weight = np.array(weights, float)[rows]
    model.weights = fit_logistic(features, np.array(labels, float)[rows], weight / weight.mean())
    return model


def fit_toxicity_model(labels: DataFrame, documents: DataFrame,
                       sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on at most ``sample_rows`` documents that ``labels`` (doc_id, toxic) marks."""
    sample = (balanced_sample(labels, "toxic", documents, sample_rows, PASSAGES, PASSAGE_CHARS)
              .select("toxic", "weight", F.array_join("passages", "\n").alias("text"))
              .withColumn("mix", F.xxhash64("text")).toPandas())
    if not (sample["toxic"] == 1).any():
        return ToxicityModel(b" ", b" ", np.array([0.0] * 7 + [-30.0]))
    sample = sample.sort_values("mix")
    return train_toxicity(sample["text"].tolist(), sample["toxic"].tolist(), sample["weight"].tolist())


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability (double, 0 to 1) that a text is toxic."""
    limit_batches()

    @arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = compressor(model.ordinary), compressor(model.toxic)
        for column in columns:
            scores = [1 / (1 + np.exp(-np.clip(np.dot(summarise_gains(text or "", *pair), model.weights), -30, 30)))
                      for part in text_slices(column) for text in part.to_pylist()]
            yield pa.array(scores, pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    model = fit_toxicity_model(labels, documents)
    scored = documents.select("doc_id", held_out.alias("held_out"), score_toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
