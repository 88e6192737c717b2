import itertools
import random
from collections import Counter

from starloom.operators import cooccurrence
from starloom.operators.cooccurrence import top_cooccurring_pairs, top_cooccurring_pairs_per_group


def brute_force(rows, k):
    baskets = {}
    for basket, item in rows:
        baskets.setdefault(basket, set()).add(item)
    pairs = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            pairs[(a, b)] += 1
    ranked = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(ranked)]


def basket_rows(seed=7):
    rng = random.Random(seed)
    items = [f"P{i:03d}" for i in range(60)] + ["é-accent", "Z", "z", "10", "9"]
    weights = [1.0 / (i + 1) for i in range(len(items))]
    rows = []
    for b in range(400):
        size = rng.choice([1, 2, 2, 3, 4, 6])
        for item in rng.choices(items, weights, k=size):
            rows.append((f"INV{b}", item))
    # One very large basket, repeated lines and a basket holding one item twice.
    rows += [("BIG", item) for item in items] + [("BIG", items[0])] * 5
    rows += [("TWICE", "P001"), ("TWICE", "P001")]
    return rows


def test_pairs_match_brute_force_first_round(spark):
    rows = basket_rows()
    df = spark.createDataFrame(rows, "basket string, item string")
    got = [(r["rank"], r["item_a"], r["item_b"], r["baskets"])
           for r in top_cooccurring_pairs(df, 25).collect()]
    assert got == brute_force(rows, 25)


def test_pairs_exact_when_candidates_need_second_round(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "FIRST_ROUND_ITEMS", 3)
    rows = basket_rows(seed=11)
    df = spark.createDataFrame(rows, "basket string, item string")
    result = top_cooccurring_pairs(df, 40).collect()
    got = [(r["rank"], r["item_a"], r["item_b"], r["baskets"]) for r in result]
    assert got == brute_force(rows, 40)
    counts = Counter(item for _, item in set(rows))
    for r in result:
        assert (r["count_a"], r["count_b"]) == (counts[r["item_a"]], counts[r["item_b"]])
        assert r["total_baskets"] == len({b for b, _ in rows})


def test_fewer_pairs_than_requested(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "x"), ("c", "z")]
    df = spark.createDataFrame(rows, "basket string, item string")
    got = [(r["rank"], r["item_a"], r["item_b"], r["baskets"])
           for r in top_cooccurring_pairs(df, 10).collect()]
    assert got == [(1, "x", "y", 1)]


def test_pairs_of_each_group_are_exact(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "FIRST_ROUND_ITEMS", 6)  # enough for one group only
    groups = {"a": basket_rows(seed=1), "b": basket_rows(seed=2)[:300], "A": [("x", "p"), ("x", "q"), ("y", "q")], "lonely": [("x", "p")]}
    rows = [(group, *row) for group, own in groups.items() for row in own]
    found = top_cooccurring_pairs_per_group(spark.createDataFrame(rows, "group string, basket string, item string"), 12).collect()
    for group, own in groups.items():
        got = sorted((r["rank"], r["item_a"], r["item_b"], r["baskets"]) for r in found if r["group"] == group)
        assert got == brute_force(own, 12)
        counts = Counter(item for _, item in set(own))
        assert all((r["count_a"], r["count_b"], r["total_baskets"]) == (counts[r["item_a"]], counts[r["item_b"]], len({b for b, _ in own}))
                   for r in found if r["group"] == group)
