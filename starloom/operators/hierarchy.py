"""Parent/child trees: expansion into root-to-node paths, leaves and level columns.

A tree arrives as an adjacency list (code, parent, name, type). ``expand_tree`` builds the
paths by doubling: every row starts as a chain of one, and in each round a chain whose top
is not a root yet is put below the chains that end at its parent. Chains double in length,
so a tree of depth d takes about log2(d) joins. A chain never holds a key twice: cycles
reachable through a duplicated code end instead of looping, and other cycles die out.
Nodes that no root reaches (orphans, unreachable cycles) never appear.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize

PATH_SEPARATOR = " > "

# Largest set of paths, in bytes of text, that is broadcast to each task.
BROADCAST_PATH_BYTES = 64_000_000


@dataclass(frozen=True)
class TreeSpec:
    """How to read one tree table.

    ``trim_match``: parent and code are compared with spaces trimmed, and a parent that
    is only spaces marks a root (cost and profit centres). Otherwise the raw values are
    compared and only a NULL parent marks a root (the account tree).
    """

    code: str
    parent: str
    name: str
    node_type: str
    trim_match: bool


GL_TREE = TreeSpec("gl_code", "parent_gl_code", "gl_name", "node_type", trim_match=False)
COST_TREE = TreeSpec("node_code", "parent_code", "node_name", "level", trim_match=True)
PROFIT_TREE = TreeSpec("node_code", "parent_code", "node_name", "level", trim_match=True)


def _match_key(c: Column, spec: TreeSpec) -> Column:
    return F.trim(c) if spec.trim_match else c


def root_condition(parent: Column, spec: TreeSpec) -> Column:
    if spec.trim_match:
        return parent.isNull() | (F.trim(parent) == F.lit(""))
    return parent.isNull()


@dataclass
class ExpandedTree:
    """Paths of a tree and the measured size of their texts."""

    paths: DataFrame
    path_bytes: int


def broadcast_within(df: DataFrame, size: int) -> DataFrame:
    """Mark ``df`` for broadcast if its measured ``size`` in bytes allows it."""
    return F.broadcast(df) if size <= BROADCAST_PATH_BYTES else df


def _join_paths(upper: str, lower: str) -> Column:
    return F.concat(F.col(upper), F.lit(PATH_SEPARATOR), F.col(lower))


def _chain_counts(chains: DataFrame) -> tuple[int, int]:
    """Unfinished chains, and the bytes that all chains take."""
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c in ("name_path", "type_path")]
    codes = F.octet_length(F.concat_ws("", F.col("code_path")))
    row = chains.agg(F.count_if(~F.col("rooted")), F.sum(text[0] + text[1] + 2 * codes + 100)).first()
    return row[0], row[1] or 0


def expand_tree(nodes: DataFrame, spec: TreeSpec) -> ExpandedTree:
    """One row per root-to-node path.

    Output columns: ``code``, ``name``, ``node_type``, ``parent`` (as stored), ``depth``
    (1 for roots), ``name_path`` and ``type_path`` (joined with ``' > '``, NULL when any
    part is NULL), ``is_leaf`` (no row names this code as parent, compared untrimmed),
    ``match_key`` and ``code_path`` (array of codes as stored, root first).
    """
    rows = nodes.select(
        F.col(spec.code).alias("code"),
        F.col(spec.name).alias("name"),
        F.col(spec.node_type).alias("node_type"),
        F.col(spec.parent).alias("parent"),
        _match_key(F.col(spec.code), spec).alias("match_key"),
        _match_key(F.col(spec.parent), spec).alias("top_parent"),
        F.col(spec.name).cast("string").alias("name_path"),
        F.col(spec.node_type).cast("string").alias("type_path"),
        F.array(F.col(spec.code).cast("string")).alias("code_path"),
    ).withColumn("keys", F.array("match_key"))
    # A root whose blank parent equals a blank code also hangs below that code.
    below = F.col("top_parent").isNotNull() & F.col("match_key").isNotNull()
    starts = F.array_compact(F.array(F.when(root_condition(F.col("parent"), spec), F.lit(True)),
                                     F.when(below, F.lit(False))))
    chains = materialize(rows.withColumn("rooted", F.explode(starts)))
    finished = chains.filter("rooted")
    unfinished, total = _chain_counts(chains)
    while unfinished:
        lower = chains.filter("NOT rooted")
        upper = finished.unionByName(lower).select(
            F.col("match_key").alias("end_key"),
            *[F.col(c).alias(f"upper_{c}") for c in ("top_parent", "name_path", "type_path", "code_path", "keys", "rooted")])
        joined = (lower.join(broadcast_within(upper, total), F.col("top_parent") == F.col("end_key"))
                  .filter(~F.arrays_overlap("upper_keys", "keys")))
        chains = materialize(joined.select(
            "code", "name", "node_type", "parent", "match_key", F.col("upper_top_parent").alias("top_parent"),
            _join_paths("upper_name_path", "name_path").alias("name_path"),
            _join_paths("upper_type_path", "type_path").alias("type_path"),
            F.concat("upper_code_path", "code_path").alias("code_path"),
            F.concat("upper_keys", "keys").alias("keys"), F.col("upper_rooted").alias("rooted")))
        finished = finished.unionByName(chains.filter("rooted"))
        unfinished, size = _chain_counts(chains)
        total += size

    parents = nodes.select(F.col(spec.parent).alias("leaf_probe")).filter(
        F.col("leaf_probe").isNotNull()).distinct()
    paths = (finished.join(broadcast_within(parents, total), F.col("code") == F.col("leaf_probe"), "left")
             .select("code", "name", "node_type", "parent", "match_key", F.size("code_path").alias("depth"),
                     "name_path", "type_path", "code_path", F.col("leaf_probe").isNull().alias("is_leaf")))
    return ExpandedTree(paths, total)


def path_levels(path: Column, count: int, prefix: str, suffix: str) -> list[Column]:
    """The first ``count`` parts of a ``' > '`` path; ``''`` past its end, NULL if NULL."""
    return [F.split_part(path, F.lit(PATH_SEPARATOR), F.lit(i)).alias(f"{prefix}{i}{suffix}")
            for i in range(1, count + 1)]


def hierarchy_paths(nodes: DataFrame, spec: TreeSpec) -> DataFrame:
    """Public shape of a path expansion: code, name, type, depth, both paths, leaf flag."""
    paths = expand_tree(nodes, spec).paths
    return paths.select("code", "name", "node_type", F.col("depth").cast("int"),
                        "name_path", "type_path", "is_leaf")


def unreachable_nodes(nodes: DataFrame, spec: TreeSpec, paths: DataFrame) -> DataFrame:
    """Rows that lie on none of the tree's root ``paths``, with a reason.

    Rows are compared whole, as one row of a code may be reached and another not.

    ``missing_parent``: no row's code matches the parent under the tree's rule.
    ``cycle``: following parents from the row returns to it. Otherwise
    ``below_unreachable``. Parent chains are followed by pointer doubling, so the number
    of join rounds grows with log2 of the depth, not the depth.
    """
    own = [F.coalesce(F.to_json(F.struct(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(columns)])), F.lit(""))
           for columns in ([spec.code, spec.parent, spec.name, spec.node_type], ["code", "parent", "name", "node_type"])]
    keyed = nodes.select(
        own[0].alias("row"),
        F.col(spec.code).cast("string").alias("code"),
        F.col(spec.parent).cast("string").alias("parent_code"),
        _match_key(F.col(spec.code).cast("string"), spec).alias("k"),
        _match_key(F.col(spec.parent).cast("string"), spec).alias("pk"),
        root_condition(F.col(spec.parent), spec).alias("is_root"),
    )
    unreached = keyed.join(paths.select(own[1].alias("row")).distinct(), "row", "left_anti")
    key_set = keyed.select(F.col("k").alias("known")).distinct()
    flagged = (unreached.join(key_set, unreached["pk"] == key_set["known"], "left")
               .withColumn("missing", ~F.col("is_root") & F.col("known").isNull())
               .drop("known"))

    # Pointer doubling over distinct (key -> parent key) edges: after round r each key
    # knows the set of ancestors within 2^r steps; a key finding itself is on a cycle.
    edges = keyed.filter(~F.col("is_root")).select("k", "pk").distinct()
    reach_set = materialize(edges.select("k", F.col("pk").alias("anc")))
    known = reach_set.count()
    for _ in range(_doubling_rounds(nodes)):
        extended = (reach_set.alias("a")
                    .join(reach_set.alias("b"), F.col("a.anc") == F.col("b.k"))
                    .select(F.col("a.k").alias("k"), F.col("b.anc").alias("anc")))
        reach_set = materialize(reach_set.unionByName(extended).distinct())
        grown = reach_set.count()
        if grown == known:
            break
        known = grown
    cyclic = reach_set.filter(F.col("k") == F.col("anc")).select(
        F.col("k").alias("cyc")).distinct()
    out = (flagged.join(cyclic, flagged["k"] == cyclic["cyc"], "left")
           .select("code", "parent_code",
                   F.when(F.col("missing"), "missing_parent")
                   .when(F.col("cyc").isNotNull(), "cycle")
                   .otherwise("below_unreachable").alias("reason")))
    return out


def _doubling_rounds(nodes: DataFrame) -> int:
    rows = max(nodes.count(), 2)
    return max(1, (rows - 1).bit_length())
