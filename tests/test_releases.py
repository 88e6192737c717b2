"""Releases of tables, declared rules and the stored customer history, on rows made up for the tests."""

import datetime as dt
import random

import pytest

from starloom.operators.rules import TableRules, broken_rules, require_rules, shape, split_complete
from starloom.plans import customer_history as ch
from starloom.sources.releases import ReleaseStore


def values(df, column="id"):
    return sorted(row[column] for row in df.collect())


def test_readers_see_a_release_only_once_it_is_complete(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path / "store"))
    assert store.newest() == 0
    first = store.prepare()
    first.write("a", spark.range(2))
    first.write("b", spark.range(3))
    assert store.newest() == 0
    first.publish()
    stopped = store.prepare()  # a load that ends after its first table
    stopped.write("a", spark.range(9))
    assert values(store.read("a")) == [0, 1] and values(store.read("b")) == [0, 1, 2]
    again = store.prepare()
    again.write("a", spark.range(1))
    again.keep("b")
    assert again.publish() == 2
    assert values(store.read("a")) == [0] and values(store.read("b")) == [0, 1, 2] and values(store.read("a", 1)) == [0, 1]
    with pytest.raises(RuntimeError, match="repeat this one"):
        stopped.publish()  # another load was faster
    assert values(store.read("a")) == [0]


def test_replacing_a_table_may_read_its_old_state(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path / "store"))
    add = lambda old: spark.range(1) if old is None else old.union(spark.range(5, 6))
    store.replace("a", add)
    store.replace("b", add)
    assert values(store.replace("a", add)) == [0, 5]
    with pytest.raises(ZeroDivisionError):
        store.replace("a", lambda old: 1 / 0)
    assert values(store.read("a")) == [0, 5] and values(store.read("b")) == [0]


def test_each_broken_rule_is_counted(spark):
    rules = {"member": TableRules("id BIGINT NOT NULL, name STRING", (("id",),)),
             "fact": TableRules("id INT NOT NULL, member BIGINT, day DATE NOT NULL", (), {"member": ("member", "id")})}
    members = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c"), (None, "d")], "id bigint, name string")
    fact = spark.createDataFrame([("1", 1, "2024-01-01", 0), ("2", 7, None, 0), ("3", None, None, 0)],
                                 "id string, member int, day string, other int")
    tables = {"member": members, "fact": shape(fact, rules["fact"])}
    assert tables["fact"].dtypes == [("id", "int"), ("member", "bigint"), ("day", "date")]
    assert {tuple(row) for row in broken_rules(tables, rules).collect()} == {
        ("member", "required: id", 2), ("member", "unique: id", 2), ("fact", "required: day", 2),
        ("fact", "member: member in member", 1)}
    with pytest.raises(ValueError, match=r"fact, required: day \(2 rows\)"):
        require_rules(tables, rules)
    good, bad = split_complete(tables["fact"], rules["fact"])
    assert values(good) == [1] and [(row.id, row.missing) for row in bad.collect()] == [(2, "day"), (3, "day")]
    require_rules({"member": members.filter("name = 'a'"), "fact": good}, rules)


def test_merged_history_equals_a_full_one(spark, tmp_path):
    draw = random.Random(8)
    lines = [(draw.choice("abc"), draw.choice(["NZ", "AU", "nz", None]), dt.date(2024, 1, draw.randrange(1, 20)), f"f{draw.randrange(4)}", i)
             for i in range(60)] + [("d", None, dt.date(2024, 1, 5), "f0", 90), ("e", "NZ", dt.date(2024, 1, 5), "f1", 91)]
    rows = spark.createDataFrame(lines, "customer_id string, country string, invoice_date date, src_file string, src_row bigint")
    store = ReleaseStore(spark, str(tmp_path / "store"))
    first = ch.merge_customer_lines(store, rows.filter("src_file IN ('f0', 'f2')"))
    later = rows.filter("src_file IN ('f1', 'f3')")
    found = {tuple(row) for row in ch.merge_customer_lines(store, later).select(*ch.country_history(rows).columns).collect()}

    expected = set()
    for customer in "abcde":
        own = sorted((line for line in lines if line[0] == customer), key=lambda line: line[2:])
        known = [line for line in own if line[1]] or own[:1]
        starts = [line for i, line in enumerate(known) if not i or line[1] != known[i - 1][1]]
        for i, (_, country, day, *_) in enumerate(starts):
            end = starts[i + 1][2] if i + 1 < len(starts) else None
            expected.add((customer, i + 1, country, day, end, end is None))
    assert found == expected
    ch.merge_customer_lines(store, later)
    assert store.newest() == 2  # nothing new to release
    changes = {(row.customer_id, row.version): row.change for row in ch.history_changes(first, store.read(ch.HISTORY)).collect()}
    assert changes["d", 1] == "same" and changes["e", 1] == "new"


def test_changes_tell_closed_versions_from_new_ones(spark):
    day = dt.date(2024, 1, 1)
    schema = "customer_id string, version int, country string, valid_from date, valid_to date, is_current boolean"
    before = spark.createDataFrame([("a", 1, "NZ", day, None, True), ("b", 1, None, day, None, True)], schema)
    after = spark.createDataFrame([("a", 1, "NZ", day, dt.date(2024, 2, 1), False), ("a", 2, "AU", dt.date(2024, 2, 1), None, True),
                                   ("b", 1, None, day, None, True)], schema)
    assert sorted((r.customer_id, r.version, r.change) for r in ch.history_changes(before, after).collect()) == [
        ("a", 1, "closed"), ("a", 2, "new"), ("b", 1, "same")]
