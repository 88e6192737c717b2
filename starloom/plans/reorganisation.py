"""Ledger loads that survive a reorganisation of the trees.

The stored star is merged with each load's lines and trees. Members keep their keys and
attributes for good; one whose leaf has left the tree becomes invalid, keeps its facts and
takes no new ones, and turns valid again if the leaf comes back. Facts are kept in one part per
load, and only grains that are not stored yet are added, so repeating a load adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_dense_keys
from starloom.operators.rules import shape
from starloom.plans import finance as fin
from starloom.plans.release import WAREHOUSE_RULES
from starloom.plans.sales import resolve_members
from starloom.session import written
from starloom.sources.releases import ReleaseStore

FACT = "fact_financial_transaction"
# Dimension -> its code column; tables and keys are named after the dimension.
DIMENSIONS = {"gl_account": "gl_code", "cost_center": "cost_center_code", "profit_center": "profit_center_code"}
FACT_KEYS = [*[f"{name}_key" for name in DIMENSIONS], "date_key"]


def merge_members(stored: DataFrame | None, found: DataFrame, leaves: DataFrame, code: str, key: str) -> DataFrame:
    """Stored members as they are plus the ``found`` ones not stored yet; ``valid`` tells who is among ``leaves``."""
    start = 1
    if stored is not None:
        found = found.join(stored.select(code), code, "left_anti")
        start += stored.agg(F.max(key)).first()[0] or 0
    members = assign_dense_keys(found, [code], key, start=start)
    if stored is not None:
        members = stored.unionByName(members.select(*stored.columns))
    reached = leaves.select(F.col("code").alias(code), F.lit(True).alias("_reached")).distinct()
    return members.join(reached, code, "left").withColumn("valid", F.coalesce("_reached", F.lit(False))).drop("_reached")


def stored_facts(store: ReleaseStore, number: int | None = None) -> DataFrame | None:
    """All facts of a release, with the ``load`` that wrote them."""
    number = number or store.newest()
    parts = {name: path for name, path in store.paths(number).items() if name.startswith(FACT)} if number else {}
    facts = None
    for name, path in parts.items():
        part = store.spark.read.parquet(path).withColumn("load", F.lit(int(name[len(FACT) + 1:])))
        facts = part if facts is None else facts.unionByName(part)
    return facts


def merge_ledger_load(store: ReleaseStore, lines: DataFrame, gl_accounts: DataFrame, cost_centers: DataFrame,
                      profit_centers: DataFrame) -> int:
    """Merge one load into the stored star; returns the number of its release."""
    before = store.newest()
    known = store.paths(before) if before else {}
    release = store.prepare()
    model = fin.build_finance_model(written(fin.stage_transactions(lines), "ledger-staging"), gl_accounts, cost_centers, profit_centers)
    fact = model.fact.withColumn("date_key", fin.smart_date_key(F.col("txn_date")))
    parts = {"gl_account": (model.dims.gl, model.trees.gl), "cost_center": (model.dims.cost, model.trees.cost),
             "profit_center": (model.dims.profit, model.trees.profit)}
    for name, code in DIMENSIONS.items():
        table, (found, tree) = f"dim_{name}", parts[name]
        members = merge_members(store.read(table, before) if table in known else None, found, tree.paths.filter("is_leaf"),
                                code, f"{name}_key")
        members = release.write(table, shape(members, WAREHOUSE_RULES[table]))
        fact = resolve_members(fact, members.filter("valid"), [code], f"{name}_key").filter(F.col(f"{name}_key").isNotNull())
    facts = stored_facts(store, before)
    if facts is not None:
        fact = fact.join(facts.select(*FACT_KEYS), FACT_KEYS, "left_anti")
    for name in known:
        if name.startswith(FACT):
            release.keep(name)
    release.write(f"{FACT}_{release.number:08d}", shape(fact, WAREHOUSE_RULES[FACT]))
    return release.publish()


def member_use(store: ReleaseStore) -> DataFrame:
    """(dimension, code, valid, facts_before, facts_after): facts per member up to the first load and later."""
    facts, use = stored_facts(store), None
    for name, code in DIMENSIONS.items():
        counts = facts.groupBy(f"{name}_key").agg(F.count_if(F.col("load") == 1).alias("facts_before"),
                                                  F.count_if(F.col("load") > 1).alias("facts_after"))
        own = store.read(f"dim_{name}").join(counts, f"{name}_key", "left").select(
            F.lit(name).alias("dimension"), F.col(code).cast("string").alias("code"), "valid",
            *[F.coalesce(count, F.lit(0)).alias(count) for count in ("facts_before", "facts_after")])
        use = own if use is None else use.unionByName(own)
    return use
