"""Reruns and restarts of dimension loads."""

import os

from starloom.plans.warehouse import upsert_dimension


def keys(dimension):
    return {row.code: row.key for row in dimension.select("code", "key").collect()}


def load(spark, path, codes, run):
    return keys(upsert_dimension(spark, path, spark.createDataFrame([(c,) for c in codes], "code string"),
                                 ["code"], "key", run))


def test_repeating_an_older_run_changes_no_key(spark, tmp_path):
    path = str(tmp_path / "dim")
    load(spark, path, ["b", "a"], 1)
    after_second = load(spark, path, ["a", "c", "d"], 2)
    assert load(spark, path, ["b", "a"], 1) == after_second
    # A repeated run may bring members that its first attempt lacked.
    again = load(spark, path, ["a", "b", "e"], 1)
    assert again == {**after_second, "e": 5}


def test_a_stopped_first_write_can_be_retried(spark, tmp_path):
    path = tmp_path / "dim"
    os.makedirs(path / "run=1" / "_temporary")
    assert load(spark, str(path), ["x"], 1) == {"x": 1}
