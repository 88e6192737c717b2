"""Secret scans: fixed rules plus a linear-chain conditional random field.

Three rules find assignments of a credential, cloud access keys and long hexadecimal
strings. A conditional random field then tags every token of a text as the begin, the
inside or the outside of a secret, and adds what the rules miss. It looks at a token's
shape (length, kinds of characters and how often they change), the shapes of its
neighbours, the character before it, a credential word shortly before, and how many tokens
of the whole text hold digits. Viterbi decoding runs only where it can matter: a token
whose "outside" score leads by more than two transitions can change is outside on every
best path, so the stretches between such tokens are decoded on their own.

The field is trained in NumPy on a bounded sample of documents. What the rules find there
counts as secret, and made-up credentials of common formats are put in between, so that
other formats are learned too. As with assigned values, a tagged span of fewer than
``MIN_TAGGED_CHARS`` characters is no secret. Null texts are empty and hold nothing.
"""

from __future__ import annotations

import re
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

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_CHARS = 12
KINDS = ("assign", "access", "hex", "tagged")
MIN_TAGGED_CHARS = 12
SAMPLE_ROWS = 2000
PASSAGES = 4
PASSAGE_CHARS = 1000
# Of the training sequences without a secret, this share is used.
PLAIN_SHARE = 0.1

_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"credential", b"bearer")
_ASSIGN_WORDS = tuple(k.decode() for k in _KEYWORDS[:6])
_IS_HEX = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))
LOWER, UPPER, DIGIT, SYMBOL, FOREIGN = range(1, 6)
_CHAR_KIND = np.zeros(256, np.uint8)
for _kind, _chars in ((LOWER, b"abcdefghijklmnopqrstuvwxyz"), (UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                      (DIGIT, b"0123456789"), (SYMBOL, b"_+/-"), (FOREIGN, bytes(range(128, 256)))):
    _CHAR_KIND[list(_chars)] = _kind
_BEFORE = np.zeros(256, np.uint8)
for _kind, _chars in enumerate((b"=", b":", b"\"'`", b"@", b".", b" \t\n"), 1):
    _BEFORE[list(_chars)] = _kind
BEGIN, INSIDE, OUTSIDE = range(3)
# Values of each feature: own shape, shape before, shape after, character before,
# tokens since a credential word, share of tokens with digits in the text.
FEATURES = (4096, 4096, 4096, 8, 4, 4)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the rules find, in code points, end exclusive."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if b"\1" * 16 in text.encode("utf-8", "replace").translate(_IS_HEX):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


@dataclass
class Tokens:
    """Byte ranges of all tokens of joined texts, their text's number, and feature values."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    features: np.ndarray


def tokenise(data: bytes, text_starts: np.ndarray) -> Tokens:
    raw = np.frombuffer(data, np.uint8)
    kinds = _CHAR_KIND[raw]
    edges = np.diff((kinds > 0).astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    texts = np.searchsorted(text_starts, starts, side="right") - 1
    if not len(starts):
        return Tokens(starts, ends, texts, np.empty((0, len(FEATURES)), np.int64))
    changes = np.diff(kinds, prepend=0) != 0
    count = lambda flags: np.add.reduceat(flags, starts, dtype=np.int32)  # separators count as none
    size = ends - starts
    digits, uppers, changed = count(kinds == DIGIT), count(kinds == UPPER), count(changes & (kinds > 0))
    lowers, symbols, foreign = count(kinds == LOWER), count(kinds == SYMBOL), count(kinds == FOREIGN)
    shape = np.searchsorted([5, 8, 12, 16, 20, 32, 64], size, side="right")
    for part, values in ((np.where(digits == size, 2, digits > 0), 4), (np.minimum(uppers, 2), 4),
                         (lowers > 0, 2), (symbols > 0, 2), (foreign > 0, 2),
                         (np.searchsorted([3, 5, 8], changed, side="right"), 4)):
        shape = shape * values + part
    same = np.diff(texts) == 0
    before, after = np.zeros_like(shape), np.zeros_like(shape)
    before[1:], after[:-1] = shape[:-1] * same, shape[1:] * same
    since = np.zeros(len(starts), np.int64)
    lowered = data.lower()
    for word in _KEYWORDS:
        at = lowered.find(word)
        while at >= 0:
            token = np.searchsorted(starts, at, side="right") - 1
            for step in (1, 2, 3):
                if token + step < len(starts) and texts[token + step] == texts[token]:
                    since[token + step] = max(since[token + step], 4 - step)
            at = lowered.find(word, at + len(word))
    per_text = np.bincount(texts, minlength=len(text_starts))
    share = np.bincount(texts, digits > 0, minlength=len(text_starts)) / np.maximum(per_text, 1)
    file = np.searchsorted([0.02, 0.1, 0.3], share)[texts]
    left = _BEFORE[raw[np.maximum(starts - 1, 0)]] * (starts > 0)
    return Tokens(starts, ends, texts, np.stack([shape, before, after, left, since, file], axis=1))


@dataclass
class SecretTagger:
    """Scores of (feature value, tag) per feature, and of going from one tag to the next."""

    emissions: list[np.ndarray]
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[:, i]] for i, table in enumerate(self.emissions))

    def decode(self, tokens: Tokens) -> np.ndarray:
        """The best tag of every token; every text begins and ends outside."""
        scores = self.scores(tokens.features)
        tags = np.full(len(scores), OUTSIDE, np.int8)
        lead = scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE])
        open_ = np.flatnonzero(lead <= 2 * np.ptp(self.transitions))
        if not len(open_):
            return tags
        new = np.flatnonzero((np.diff(open_, prepend=-2) != 1) | (np.diff(tokens.texts[open_], prepend=-1) != 0))
        firsts, sizes = open_[new], np.diff(new, append=len(open_))
        order = np.argsort(-sizes, kind="stable")
        firsts, sizes = firsts[order], sizes[order]
        # All stretches advance together, the longest first; back pointers are kept per step.
        best, back = self.transitions[OUTSIDE] + scores[firsts], []
        for step in range(1, int(sizes[0])):
            live = int(np.searchsorted(-sizes, -step, side="left"))
            ways = best[:live, :, None] + self.transitions[None]
            back.append(ways.argmax(axis=1))
            best[:live] = ways.max(axis=1) + scores[firsts[:live] + step]
        tag = (best + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for step in range(int(sizes[0]) - 1, -1, -1):
            live = int(np.searchsorted(-sizes, -step, side="left"))
            tags[firsts[:live] + step] = tag[:live]
            if step:
                tag[:live] = back[step - 1][np.arange(live), tag[:live]]
        return tags


def train_tagger(features: np.ndarray, tags: np.ndarray, epochs: int = 60, rate: float = 0.1,
                 decay: float = 1e-3) -> SecretTagger:
    """Maximise the conditional likelihood of tag sequences (sequence, position) with Adam."""
    rows, length = tags.shape
    model = SecretTagger([np.zeros((size, 3)) for size in FEATURES], np.zeros((3, 3)))
    params = [*model.emissions, model.transitions]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    truth = np.eye(3)[tags]
    seen = np.zeros((3, 3))
    np.add.at(seen, (tags[:, :-1], tags[:, 1:]), 1)
    for epoch in range(1, epochs + 1):
        scores = model.scores(features.reshape(-1, len(FEATURES))).reshape(rows, length, 3)
        moves = model.transitions
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        error = np.exp(ahead + behind - total[:, None, None]) - truth
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        grads = []
        for i, table in enumerate(model.emissions):
            grads.append(np.stack([np.bincount(features[..., i].ravel(), error[..., tag].ravel(), len(table))
                                   for tag in range(3)], axis=1))
        grads.append(pairs.sum(axis=(0, 1)) - seen)
        for p, g, m, v in zip(params, grads, first, second, strict=True):
            g = g / rows + decay * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** epoch)) / (np.sqrt(v / (1 - 0.99 ** epoch)) + 1e-8)
    return model


def made_up_secret(rng: np.random.Generator) -> tuple[str, str]:
    """Words before a credential, and a random credential of a common format."""
    draw = lambda chars, size: "".join(rng.choice(list(chars), size))
    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    mixed = digits + lower + lower.upper()
    formats = (("", "ghp_" + draw(mixed, 36)), ("Bearer ", "eyJ" + draw(mixed, 17) + "." + draw(mixed, 40)),
               ("password is ", draw(mixed, int(rng.integers(12, 24)))), ("", "sk_live_" + draw(mixed, 24)),
               ("secret ", draw(mixed + "+/", 40)), ("", "xoxb-" + draw(digits, 12) + "-" + draw(mixed, 24)),
               ("token ", draw(digits + lower, int(rng.integers(16, 40)))), ("", "AIza" + draw(mixed, 35)))
    return formats[int(rng.integers(len(formats)))]


def training_sequences(texts: list[str], length: int = 24, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Token sequences of equal length with their tags; made-up secrets go into every third text."""
    rng = np.random.default_rng(seed)
    features, tags = [], []
    for number, text in enumerate(texts):
        spans = [(start, end) for start, kind, end in rule_spans(text)]
        if number % 3 == 0:
            words, secret = made_up_secret(rng)
            at = text.find(" ", int(rng.integers(0, max(1, len(text))))) + 1
            spans = [(s, e) for s, e in spans if e <= at] + [(at + len(words), at + len(words) + len(secret))]
            text = text[:at] + words + secret + " " + text[at:]
            spans += [(start, end) for start, kind, end in rule_spans(text) if start > at + len(words) + len(secret)]
        data = text.encode("utf-8", "replace")
        tokens = tokenise(data, np.zeros(1, np.int64))
        tag = np.full(len(tokens.starts), OUTSIDE)
        for start, end in spans:
            first, last = (len(text[:place].encode("utf-8", "replace")) for place in (start, end))
            value = re.search(rb"[:=][ \"']*", data[first:last])
            first += value.end() if value and data[first:first + 4].isalpha() and value.end() < last - first else 0
            inside = np.flatnonzero((tokens.starts < last) & (tokens.ends > first))
            tag[inside], tag[inside[:1]] = INSIDE, BEGIN
        for i in range(0, len(tag) - length + 1, length):
            if (tag[i:i + length] == OUTSIDE).all() and rng.random() > PLAIN_SHARE:
                continue
            features.append(tokens.features[i:i + length])
            tags.append(tag[i:i + length])
    return np.array(features, np.int64).reshape(-1, length, len(FEATURES)), np.array(tags, np.int64).reshape(-1, length)


def fit_secret_tagger(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SecretTagger:
    """Train on passages of at most ``sample_rows`` documents (doc_id, text)."""
    labels = documents.select("doc_id", F.lit(1).alias("any"))
    sample = balanced_sample(labels, "any", documents, sample_rows, PASSAGES, PASSAGE_CHARS)
    passages = sample.select(F.explode("passages").alias("text")).toPandas()["text"]
    features, tags = training_sequences(sorted(passages))
    if not len(tags):
        return SecretTagger([np.zeros((size, 3)) + [0, 0, 9] for size in FEATURES], np.zeros((3, 3)))
    return train_tagger(features, tags)


def find_spans(texts: list[str], tagger: SecretTagger) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of all secrets of each text; tagged ones never overlap the rules'."""
    found = [rule_spans(text) for text in texts]
    data = [text.encode("utf-8", "replace") for text in texts]
    joined, starts = b"\n".join(data), np.cumsum([0, *(len(d) + 1 for d in data)])[:-1]
    tokens = tokenise(joined, starts)
    tags = tagger.decode(tokens)
    secret = np.flatnonzero(tags != OUTSIDE)
    if not len(secret):
        return [sorted(spans) for spans in found]
    follows = (tags[secret] == INSIDE) & (np.diff(secret, prepend=-2) == 1) & (np.diff(tokens.texts[secret], prepend=-1) == 0)
    groups = np.flatnonzero(~follows)
    first, last = secret[groups], secret[np.append(groups[1:], len(secret)) - 1]
    # Characters before each byte, counted once for all texts.
    before = np.concatenate([[0], np.cumsum((np.frombuffer(joined, np.uint8) & 0xC0) != 0x80)])
    numbers = tokens.texts[first]
    begins, ends = (before[place] - before[starts[numbers]] for place in (tokens.starts[first], tokens.ends[last]))
    for number in np.unique(numbers):
        own = (numbers == number) & (ends - begins >= MIN_TAGGED_CHARS)
        found[number] += apart_from(sorted(found[number]), begins[own], ends[own])
    return [sorted(spans) for spans in found]


def apart_from(spans: list[tuple[int, int, int]], begins: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """Tagged spans from ``begins`` to ``ends`` that overlap none of the sorted ``spans``."""
    starts = np.array([start for start, _, _ in spans], np.int64)
    reach = np.maximum.accumulate(np.array([0, *(end for _, _, end in spans)], np.int64))
    free = reach[np.searchsorted(starts, ends, side="left")] <= begins
    return [(int(begin), 3, int(end)) for begin, end in zip(begins[free], ends[free], strict=True)]


def scan_secrets(text: Column | str, tagger: SecretTagger) -> Column:
    """Array column of (kind, start, end): all secrets of a text in order of their start."""
    limit_batches()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = [[(KINDS[kind], start, end) for start, kind, end in spans] for part in text_slices(column)
                    for spans in find_spans([text or "" for text in part.to_pylist()], tagger)]
            yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows],
                           pa.list_(span))

    return scan(text)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda state, s: F.when(s["end"] <= state["at"], state).otherwise(F.struct(
        F.concat(state["done"], F.when(s["start"] >= state["at"], F.concat(
            F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise(F.lit(""))).alias("done"),
        s["end"].alias("at")))
    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per rule, a digest of the rules' spans, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = documents.select("doc_id", scan_secrets("text", fit_secret_tagger(documents)).alias("spans"))
    written = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(
        "doc_id", *(count(kind) for kind in KINDS[:3]),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        written("spans").alias("spans"))
