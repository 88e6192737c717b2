"""Operators on pairs against brute force over small rows with nulls, copies and short texts."""

import itertools
import random

import numpy as np
import pytest

from starloom.llm import near_duplicates
from starloom.llm.components import connected_components
from starloom.llm.decontamination import find_leaks
from starloom.llm.embedding_groups import embedding_groups
from starloom.llm.near_duplicates import near_duplicate_groups


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(ids, 2):
            if linked(a, b) and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def shingles(text, words):
    parts = (text or "").lower().split()
    return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


@pytest.fixture(scope="module")
def edited_texts():
    rng = random.Random(4)
    base = [f"w{rng.randrange(900)}" for _ in range(60)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "two words"), (5, "TWO  words"), (6, "two words more")]
    for number in range(10, 60):
        words = list(base)
        for _ in range(number % 7):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        rows.append((number, " ".join(words)))
    return rows


@pytest.mark.parametrize("block", [near_duplicates.POSTING_BLOCK, 7])  # the small one cuts the group into many blocks
def test_near_duplicates_match_brute_force(spark, monkeypatch, edited_texts, block):
    monkeypatch.setattr(near_duplicates, "POSTING_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", block * near_duplicates.ROW_WEIGHT)
    docs = spark.createDataFrame(edited_texts + [edited_texts[-1]], "doc_id bigint, text string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs, words=4).collect()}
    sets = {i: shingles(t, 4) for i, t in edited_texts}
    label = smallest_reachable(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert {i: r.component_id for i, r in got.items()} == label
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i for i, r in got.items() if r.kept} == {i for i, c in label.items() if i == c}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_embedding_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.12).tolist(), i % 2) for i in range(90)]
    rows += [(90, rows[0][1], 0), (91, None, 0), (92, [0.0] * 16, 0), (93, [float("nan")] * 16, 0), (94, rows[0][1], None)]
    got = {r.vec_id: r for r in embedding_groups(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:91]}
    linked = lambda a, b: usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.98
    label = smallest_reachable(list(usable), linked)
    found = sum(got[i].n_links for i in usable)
    expected = sum(linked(a, b) for a, b in itertools.permutations(usable, 2))
    assert 0.9 * expected <= found <= expected
    assert sum(got[i].component_id == label[i] for i in usable) >= 0.9 * len(usable)
    assert all(got[i].n_links == 0 and got[i].kept for i in (91, 92, 93, 94))


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    words = [f"term{i}" for i in range(200)]
    item = " ".join(words[:30])
    changed = " ".join([*words[:29], "other"])
    docs = [(1, f"Before it. {item.upper()}, after"), (2, " ".join(words[100:160])), (3, None), (4, ""),
            (5, f"x y z {changed} end"), (6, " ".join(words[:12])), (1, item), (None, item)]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                       spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id bigint, text string"))
    got = {(r.doc_id, r.item_id): r for r in leaks.collect()}
    assert set(got) == {(1, 7), (5, 7)}
    assert got[1, 7].similarity == 1.0
    assert got[5, 7].first_word == 3


def test_short_items_leak_where_they_fill_a_line(spark):
    docs = [(1, "A list.\r\nToo, SHORT!\nend"), (2, "this is too short a text"), (3, "too short"), (4, "too\nshort"), (5, None)]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"),
                       spark.createDataFrame([(8, "too short"), (9, "?!"), (10, "")], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.similarity, r.first_word) for r in leaks.collect()} == {(1, 8, 1.0, 2), (3, 8, 1.0, 0)}


def test_leaks_match_a_search_of_every_aligned_window(spark):
    # Made-up texts of few words, so that items share shingles with each other and with clean texts.
    rng = np.random.default_rng(5)
    vocabulary = ["a", "bb", "ccc", "dddd", "eeeee", "ffffff"]
    draw = lambda n: [vocabulary[i] for i in rng.integers(0, len(vocabulary), n)]
    items = {i: draw(12 + 3 * i) for i in range(6)}
    items[6] = items[2]
    docs = {}
    for i in range(120):
        passage = list(items[i % 7])
        for _ in range(i % 4):
            passage[rng.integers(0, len(passage))] = "changed"
        docs[i] = draw(i % 9) + passage + draw(20)

    def shingles(words):
        return {tuple(words[k:k + 5]): sum(map(len, words[k:k + 5])) for k in range(len(words) - 4)}

    expected = {}
    for (doc, text), (item, wanted) in itertools.product(docs.items(), items.items()):
        want = shingles(wanted)
        for start in range(len(text) - 4):
            window = text[start:start + len(wanted)]
            if start and not any(window[k:k + 5] == wanted[k:k + 5] for k in range(len(window) - 4)):
                continue
            have = shingles(window)
            union = have | want
            similarity = sum(want[s] for s in have.keys() & want.keys()) / sum(union.values())
            if similarity >= 0.8 and similarity > expected.get((doc, item), (0, 0))[0]:
                expected[doc, item] = similarity, start
    leaks = find_leaks(spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id bigint, text string"),
                       spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id bigint, text string"))
    got = {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in leaks.collect()}
    assert len(expected) > 20
    assert got.keys() == expected.keys()
    assert all(abs(got[k][0] - expected[k][0]) < 1e-9 and got[k][1] == expected[k][1] for k in got)
