"""Language identification with a byte-level convolutional network.

The network reads fixed-length windows of a text's UTF-8 bytes. Each filter of width ``w``
is ``w`` tables of one weight per byte value (an embedding folded into the filter), so a
convolution is a sum of table look-ups. Max pooling over the window feeds a softmax layer.
It is trained in NumPy on the driver from a bounded, hashed sample of labelled rows;
scoring covers every window of every text.

Null texts and texts without a letter are ``und`` with score 0. A language that the
training rows lack is never predicted; without any labelled text all is ``und``, and only
texts without a letter have score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.samples import balanced_sample
from starloom.llm.text_batches import limit_batches, text_slices
from starloom.sources import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
SAMPLE_ROWS = 4000
WINDOWS_PER_ROW = 4
UNDETERMINED = "und"


@dataclass
class ByteConvNet:
    """Filter tables per width (width, 256, filters), output weights, bias, and languages."""

    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    languages: list[str]

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rectified maxima of all filters over each window, and where they lie."""
        maxima, places = [], []
        for table in self.tables:
            length = windows.shape[1] - len(table) + 1
            response = table[0][windows[:, :length]]
            for k in range(1, len(table)):
                response += table[k][windows[:, k:k + length]]
            place = response.argmax(axis=1)
            maxima.append(np.take_along_axis(response, place[:, None, :], axis=1)[:, 0])
            places.append(place)
        return np.maximum(np.concatenate(maxima, axis=1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.pooled(windows)[0] @ self.weights + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def byte_windows(texts: list[str], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in zero-padded rows of ``window`` bytes, and each text's row count."""
    data = [text.encode("utf-8", "replace") for text in texts]
    rows = np.array([max(1, -(-len(d) // window)) for d in data], np.int64)
    out = np.zeros(int(rows.sum()) * window, np.uint8)
    for start, d in zip((np.cumsum(rows) - rows) * window, data, strict=True):
        out[start:start + len(d)] = np.frombuffer(d, np.uint8)
    return out.reshape(-1, window), rows


def train_network(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64,
                  rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Fit the network with Adam on windows of labelled text, classes weighted equally."""
    rng = np.random.default_rng(seed)
    languages, target = np.unique(labels, return_inverse=True)
    # A quarter of the windows is shortened, so that short texts are familiar too.
    texts = [t[:int(rng.integers(8, 64))] if rng.random() < 0.25 else t for t in texts]
    windows = np.concatenate([byte_windows([t[:WINDOW]])[0][:1] for t in texts])
    weight = (len(target) / (len(languages) * np.bincount(target)))[target]
    net = ByteConvNet([rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32), [str(x) for x in languages])
    params = [*net.tables, net.weights, net.bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(target)), max(1, len(target) // batch)):
            step += 1
            x, (hidden, places) = windows[rows], net.pooled(windows[rows])
            error = softmax(hidden @ net.weights + net.bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error *= weight[rows, None] / len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            grads = []
            for i, (table, place) in enumerate(zip(net.tables, places, strict=True)):
                grad = np.zeros_like(table)
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(table)):
                    values = np.take_along_axis(x, place + k, axis=1)
                    np.add.at(grad[k], (values, np.arange(FILTERS)[None, :]), part)
                grads.append(grad)
            grads += [hidden.T @ error, error.sum(axis=0)]
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteConvNet:
    """Train on a bounded sample of ``labelled`` rows (doc_id, text, lang)."""
    sample = balanced_sample(labelled, "lang", labelled, sample_rows, WINDOWS_PER_ROW, WINDOW)
    windows = sample.select("lang", F.explode("passages").alias("window")).toPandas()
    windows = windows[windows["window"].str.strip() != ""].sort_values(["lang", "window"])
    if windows.empty:
        return train_network([""], [UNDETERMINED], epochs=0)
    return train_network(windows["window"].tolist(), windows["lang"].tolist())


def predict_language(text: Column | str, net: ByteConvNet) -> Column:
    """Struct column ``lang_pred``, ``score``: the language likeliest over all windows."""
    text = F.col(text) if isinstance(text, str) else text
    languages = np.array(net.languages)
    limit_batches()

    @arrow_udf("struct<lang_pred:string,score:double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, scores = [np.empty(0, languages.dtype)], [np.empty(0)]
            for part in text_slices(column):
                windows, rows = byte_windows([t or "" for t in part.to_pylist()])
                each = np.concatenate([net.probabilities(windows[i:i + 128])
                                       for i in range(0, len(windows), 128)])
                mean = np.add.reduceat(each, np.cumsum(rows) - rows) / rows[:, None]
                names.append(languages[mean.argmax(axis=1)])
                scores.append(mean.max(axis=1).astype(float))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(names).tolist(), pa.string()),
                 pa.array(np.clip(np.concatenate(scores), 0, 1), pa.float64())],
                ["lang_pred", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(none)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the ids is held out of learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = fit_language_model(documents.filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             predict_language("text", net).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))
