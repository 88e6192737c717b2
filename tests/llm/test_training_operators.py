"""Packing, whitening and the prefix trie against plain versions, on rows made up for the tests."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import packing, prefix_trie, whitening
from starloom.llm.eigenvalues import count_above, leading_eigenpairs
from starloom.llm.word_tokens import WordTokenizer

TEXTS = [None, "", "   ", " " * 1_000_000, "It's I'LL don'ts", "ÅÆß Σας ΟΔΟΣ naïve café", "a\x1cb c d e​f",
         "<|endoftext|> x<|startoftext|>y", "12³ ½ ªº µ × ÷ J̌", "日本語 テスト \x00a \x7f b", "word " * 9000, "x" * 5000,
         "It's I'LL don'ts"]


def test_word_table_gives_the_ids_of_the_library():
    tokenizer = packing.read_tokenizer()
    library, table = Tokenizer.from_str(tokenizer), WordTokenizer(tokenizer)
    texts = [text or "" for text in TEXTS]
    for _ in range(2):  # the second time all words are known
        assert [ids.tolist() for ids in table.encode(texts)] == [
            library.encode(text, add_special_tokens=False).ids for text in texts]
    assert table.encode([]) == []


def read_sequences(sequences):
    """Ids of each document, put together from its segments; checks that they lie gapless."""
    documents = {}
    for row in sequences:
        ids, end = np.frombuffer(row.input_ids, "<u4"), 0
        for segment in row.segments:
            assert segment.offset == end
            end += segment.length
            documents.setdefault(segment.doc_id, []).append((segment.start, ids[segment.offset:end].tolist()))
        assert end == len(ids)
    for parts in documents.values():
        parts.sort()
    return documents


def test_packed_texts_hold_every_id_once_with_little_padding(spark):
    texts = TEXTS + ["short text number %d" % i * (i % 40) for i in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS segments", "2 AS length")
    tokenizer = packing.read_tokenizer()
    sequences = packing.pack_texts(rows, tokenizer).collect()
    library = Tokenizer.from_str(tokenizer)
    for doc_id, parts in read_sequences(sequences).items():
        expected = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [start for start, _ in parts] == [sum(len(ids) for _, ids in parts[:i]) for i in range(len(parts))]
        assert [i for _, ids in parts for i in ids] == expected
    assert len(read_sequences(sequences)) == len(texts)
    lengths = [len(row.input_ids) // 4 for row in sequences]
    assert max(lengths) <= 2048 and len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(2048 - n for n in lengths if n & (n - 1)) < 0.01 * sum(lengths)
    assert packing.pack_texts(rows.limit(0), tokenizer).count() == 0


def test_instruction_samples_respect_all_three_limits(spark):
    draw = random.Random(3)
    samples = [(i, [i] * n, [draw.random() < 0.4 for _ in range(n)]) for i, n in enumerate(draw.choices(range(150), k=400))]
    samples += [(1000, None, None), (None, [7, 7], [True, False])]
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=20)
    rows = spark.createDataFrame(samples, "doc_id bigint, token_ids array<int>, loss_mask array<boolean>")
    sequences = packing.pack_samples(rows, limits).collect()
    for row in sequences:
        assert len(row.input_ids) // 4 == len(row.loss_mask) <= 64
        assert len(row.segments) <= 3 and sum(row.loss_mask) <= 20
    found = {i: [x for _, ids in parts for x in ids] for i, parts in read_sequences(sequences).items()}
    assert found == {i: ids for i, ids, _ in samples if ids}
    assert sum(sum(row.loss_mask) for row in sequences) == sum(sum(mask or []) for _, _, mask in samples)


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 3, 3, 1, 0, 0], [5, 5 + 1e-9, 4, 1, 1e-3, 0], [0, 0], [2], range(30)])
def test_sliced_spectrum_equals_a_full_decomposition(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = (turn * np.array(spectrum, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 6)
    expected = sorted((v for v in spectrum if v > 0), reverse=True)[:6]
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert count_above(matrix, 0.5) == sum(v > 0.5 for v in spectrum)


def test_whitened_vectors_equal_a_direct_computation(spark):
    draw = np.random.default_rng(2)
    good = [(i, [float(c) for c in draw.standard_normal(5) * [9, 5, 3, 2, 1]]) for i in range(200)]
    good += [(500 + i, good[0][1]) for i in range(100)]  # copies count once in the covariance
    bad = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [math.nan] * 5), (903, [math.inf] * 5), (904, [1.0]), (905, [])]
    rows = spark.createDataFrame(good + bad, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS n", "'a' AS x")
    found = whitening.whiten(rows, components=3).toPandas().sort_values(["vec_id", "component"])
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in good])
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    expected = (x - fit.mean(axis=0)) @ axes[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 3)), np.abs(expected), atol=1e-8)
    assert found["deviation"].tolist()[::3] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(found["explained"][:3], values[:1:-1] / values.sum()) and found["identity_error"].max() < 1e-9
    assert set(found["n"]) == {len(fit)}


def test_vectors_without_variance_have_no_components(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(rows).count() == 0
    assert whitening.whiten(rows.limit(0)).count() == 0


def plain_trie(conversations):
    members, ends, children = {}, {}, {}
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below, words = children.get(path, []), len(re.findall(prefix_trie.WORD, path[-1][1])) if path else 0
        leaves[path] = sum(leaves[child] for child in below) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[child] for child in below)
    return {(min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children.get(path, [])), leaves[path],
             saved[path], hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest())
            for path, ids in members.items()}


@pytest.mark.parametrize("task_turns", [200, prefix_trie.TASK_TURNS])
def test_trie_equals_a_plain_one(spark, monkeypatch, task_turns):
    monkeypatch.setattr(prefix_trie, "TASK_TURNS", task_turns)
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["a b", "c", "", None, "d\te f"]))
    conversations = [(i, [turn() for _ in range(draw.randrange(6))]) for i in range(-5, 300)]
    conversations += [(1000 + i, [("user", "same words here")] * 3) for i in range(150)]  # one very common conversation
    conversations += [(2000, [("user", "again")] * 300), (2001, [("user", "again")] * 290 + [("user", "other")]), (2002, None)]
    schema = "conv_id bigint, turns array<struct<role:string,text:string>>"
    rows = spark.createDataFrame([*conversations, (None, [("user", "nobody's")])], schema).selectExpr("*", "1 AS path", "2 AS depth")
    found = [tuple(row) for row in prefix_trie.conversation_trie(rows).collect()]
    assert set(found) == plain_trie(conversations) and len(found) == len(set(found))
    assert prefix_trie.conversation_trie(rows.limit(0)).count() == 0
