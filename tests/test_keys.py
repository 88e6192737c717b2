
from starloom.operators.keys import assign_dense_keys, first_wins, upsert_members
from starloom.operators.sequences import change_versions


def test_first_wins_keeps_smallest_order(spark):
    df = spark.createDataFrame([("a", "f2", 1, 10), ("a", "f1", 9, 20), ("b", "f1", 3, 30),
                                ("a", "f1", 2, 40)], "k string, f string, r int, v int")
    got = {r["k"]: r["v"] for r in first_wins(df, ["k"], ["f", "r"]).collect()}
    assert got == {"a": 40, "b": 30}


def test_dense_keys_do_not_depend_on_partitions(spark):
    rows = [(f"s{i % 37}", None if i % 5 == 0 else f"d{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "sc string, d string").distinct()
    expected = sorted(df.collect(), key=lambda r: (r["sc"], r["d"] is not None, r["d"] or ""))
    few = assign_dense_keys(df, ["sc", "d"], "k").orderBy("k").collect()
    many = assign_dense_keys(df, ["sc", "d"], "k", start=1, partitions=7).orderBy("k").collect()
    for got in (few, many):
        assert [r["k"] for r in got] == list(range(1, len(expected) + 1))
        assert [(r["sc"], r["d"]) for r in got] == [(r["sc"], r["d"]) for r in expected]


def test_upsert_members_keeps_keys_and_adds_above(spark):
    existing = spark.createDataFrame([(5, "A", None), (9, "A", None), (7, "B", "x")],
                                     "key long, code string, attr string")
    incoming = spark.createDataFrame([("A", None, 3), ("C", "y", 1), ("B", "z", 2)],
                                     "code string, attr string, lines long")
    got = {(r["code"], r["attr"]): (r["key"], r["is_new"], r["lines"]) for r in
           upsert_members(existing, incoming, ["code", "attr"], "key").collect()}
    assert got[("A", None)] == (5, False, 3)
    assert got[("B", "x")] == (7, False, 0)
    assert got[("B", "z")] == (10, True, 2)
    assert got[("C", "y")] == (11, True, 1)


def test_change_versions_against_brute_force(spark):
    import datetime as dt
    base = dt.date(2023, 1, 1)
    # Made-up price sequence with repeats across days and a price returning later.
    seq = [("p1", 0, 1, 5), ("p1", 0, 2, 5), ("p1", 1, 1, 6), ("p1", 3, 1, 5), ("p1", 3, 2, 5),
           ("p1", 4, 1, 7), ("p2", 0, 1, 1), ("p2", 10, 1, 1)]
    df = spark.createDataFrame([(k, base + dt.timedelta(days=d), r, v) for k, d, r, v in seq],
                               "k string, day date, r int, v int")
    got = sorted(tuple(r) for r in change_versions(df, "k", ["day", "r"], "v", "day").select(
        "k", "version", "v", "valid_from", "valid_to", "lines").collect())
    def d(n):
        return base + dt.timedelta(days=n)
    assert got == [("p1", 1, 5, d(0), d(1), 2), ("p1", 2, 6, d(1), d(3), 1),
                   ("p1", 3, 5, d(3), d(4), 2), ("p1", 4, 7, d(4), None, 1),
                   ("p2", 1, 1, d(0), None, 2)]
