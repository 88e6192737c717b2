"""Prefix trie of conversations, found and aggregated by truncation peeling.

A node is a distinct sequence of first turns; its members are the conversations that start
with it. Nodes are found from the deepest level up: the conversations that end at a depth meet
the nodes that survive from below, equal sequences merge, their totals are final, and every
node loses its last turn to be merged again one level higher.

All levels are peeled in one pass over conversations sorted by their turns, in tasks that each
hold a range of them. Only nodes on a task's first and last conversation may go on in another
task; they are handed on half counted, as at most two rows a task, and peeled again until one
task holds the rest. So the number of shuffles grows neither with the depth nor with the size
of a group, and conversations of any popularity are spread over tasks.

Turns are compared by a 128-bit digest of role and text; null roles and texts are empty.
Conversations without turns are members of the root; those without an id are left out. An
empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import small_side
from starloom.session import written

# Words are runs of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
TASK_TURNS = 500_000
CHUNK_IDS = 100_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string, node_key binary, parent_key binary")
PARTS = ("array<struct<depth:bigint,n_convs:bigint,conv_id:bigint,n_children:bigint,n_leaves:bigint,"
         "saved_tokens:bigint,ends_sha256:string>>")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PART = pa.struct([(name, pa.int64()) for name in ("depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")]
                  + [("ends_sha256", pa.string())])
_PEELED = pa.schema([(part.split()[0], {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[part.split()[1]])
                     for part in NODE.split(", ")]
                    + [("path", pa.binary()), ("words", pa.list_(pa.int64())), ("parts", pa.list_(_PART))])


def turn_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words): digests of all turns one after another, and words per turn."""
    role = lambda turn: F.coalesce(turn["role"], F.lit(""))
    text = lambda turn: F.coalesce(turn["text"], F.lit(""))
    digest = lambda turn: F.md5(F.concat(F.length(role(turn)).cast("string"), F.lit(":"), role(turn), text(turn)))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    return conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.regexp_count(text(turn), F.lit(WORD)).cast("long")).alias("words"))


def list_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal paths in sorted rows as comma-joined ids, in chunks of bounded size."""
    path, words, ids = None, None, []

    def chunk() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "path": pa.array([path], pa.binary()), "words": pa.array([words], pa.list_(pa.int64())),
            "conv_id": [ids[0]], "n_convs": [len(ids)], "ids": [",".join(map(str, ids))]})

    for batch in batches:
        for conv_id, own, own_words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if ids and (own != path or len(ids) == CHUNK_IDS):
                yield chunk()
                ids = []
            path, words = own, own_words
            ids.append(conv_id)
    if ids:
        yield chunk()


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted chunks, with a digest over all ids."""
    path, words, first, count, digest = None, None, 0, 0, None

    def row() -> pa.RecordBatch:
        depth = len(path) // DIGEST_BYTES
        part = {"depth": depth, "n_convs": count, "conv_id": first, "n_children": 0, "n_leaves": 0, "saved_tokens": 0,
                "ends_sha256": digest.hexdigest()}
        return pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "words": pa.array([words], pa.list_(pa.int64())),
                                           "parts": pa.array([[part]], pa.list_(_PART))})

    for batch in batches:
        for own, own_words, conv_id, n_convs, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if digest is None or own != path:
                if digest is not None:
                    yield row()
                path, words, first, count, digest = own, own_words, conv_id, 0, hashlib.sha256()
            digest.update((b"," if count else b"") + ids.encode())
            count += n_convs
    if digest is not None:
        yield row()


def distinct_conversations(paths: DataFrame) -> DataFrame:
    """(path, words, parts) of every distinct conversation, with who ends there.

    Ids are joined per range of (path, id) first, so a path that very many conversations share
    reaches its last task as a few long texts.
    """
    chunks = (paths.select("conv_id", "path", "words").repartitionByRange("path", "conv_id")
              .sortWithinPartitions("path", "conv_id")
              .mapInArrow(list_ends, "path binary, words array<bigint>, conv_id bigint, n_convs bigint, ids string"))
    return (chunks.repartition("path").sortWithinPartitions("path", "conv_id")
            .mapInArrow(digest_ends, f"path binary, words array<bigint>, parts {PARTS}"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // DIGEST_BYTES
    x, y = np.frombuffer(a[:size], np.uint8), np.frombuffer(b[:size], np.uint8)
    return int(np.argmax(x != y)) // DIGEST_BYTES


def node_key(path: bytes, depth: int) -> bytes:
    return hashlib.md5(path[:depth * DIGEST_BYTES]).digest()


class Level:
    """Nodes or parts of one depth: the sorted row each lies on, and its totals."""

    def __init__(self, rows: np.ndarray, totals: dict[str, np.ndarray]):
        self.rows, self.totals = rows, totals

    def __len__(self) -> int:
        return len(self.rows)

    def pick(self, which: np.ndarray) -> Level:
        return Level(self.rows[which], {name: values[which] for name, values in self.totals.items()})

    def join(self, other: Level) -> Level:
        both = Level(np.concatenate([self.rows, other.rows]),
                     {name: np.concatenate([values, other.totals[name]]) for name, values in self.totals.items()})
        return both.pick(np.argsort(both.rows, kind="stable"))


def part_levels(parts: list[list[dict]]) -> dict[int, Level]:
    """Parts of all rows by their depth."""
    flat = [(part["depth"], row, part) for row, own in enumerate(parts) for part in own]
    flat.sort(key=lambda item: item[:2])
    levels, start = {}, 0
    depths = np.array([depth for depth, _, _ in flat])
    for end in [*np.flatnonzero(np.diff(depths)) + 1, len(flat)]:
        own = [part for _, _, part in flat[start:end]]
        totals = {name: np.array([part[name] for part in own], np.int64) for name in [*SUMS, "conv_id"]}
        totals["ends_sha256"] = np.array([part["ends_sha256"] or "" for part in own], object)
        levels[int(depths[start])] = Level(np.array([row for _, row, _ in flat[start:end]]), totals)
        start = end
    return levels


def peel(table: pa.Table, last: bool, later: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes of sorted conversations, and unless this is the ``last`` round the rest."""
    paths, words = table["path"].to_pylist(), table["words"].to_pylist()
    levels = part_levels(table["parts"].to_pylist())
    shared = np.array([-1, *(shared_turns(a, b) for a, b in zip(paths, paths[1:], strict=False))])
    open_parts: dict[int, list[dict]] = {0: [], len(paths) - 1: []}
    waiting: dict[str, list] | None = None  # finished nodes of the level below, without their parents
    survivors = None
    for depth in range(max(levels), -1, -1):
        level = levels.get(depth)
        if survivors is not None and len(survivors):
            level = survivors if level is None else survivors.join(level)
        if level is None:
            continue
        breaks = np.flatnonzero(shared < depth)
        group = np.searchsorted(breaks, level.rows, side="right")
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        nodes = Level(level.rows[starts], {name: np.add.reduceat(level.totals[name], starts) for name in SUMS} | {
            "conv_id": np.minimum.reduceat(level.totals["conv_id"], starts),
            "ends_sha256": np.maximum.reduceat(level.totals["ends_sha256"], starts)})
        group = group[starts]
        unfinished = np.zeros(len(nodes), bool) if last else (group == 1) | (group == len(breaks))
        if waiting:
            parent = np.searchsorted(group, np.searchsorted(breaks, waiting["row"], side="right"))
            known = ~unfinished[parent]
            waiting["parent_conv_id"] = pa.array(nodes.totals["conv_id"][parent], pa.int64(), mask=~known)
            waiting["parent_key"] = [None if k else node_key(paths[row], depth) for k, row in zip(known, waiting["row"], strict=True)]
            yield finished(waiting)
        for i in np.flatnonzero(unfinished):
            part = {name: int(nodes.totals[name][i]) for name in [*SUMS, "conv_id"]}
            open_parts[0 if group[i] == 1 else len(paths) - 1].append(
                part | {"depth": depth, "ends_sha256": nodes.totals["ends_sha256"][i] or None})
        nodes = nodes.pick(~unfinished)
        totals = nodes.totals
        said = np.array([words[row][depth - 1] if depth else 0 for row in nodes.rows], np.int64)
        totals["saved_tokens"] = totals["saved_tokens"] + (totals["n_convs"] - 1) * said
        totals["n_leaves"] = np.where(totals["n_children"] == 0, 1, totals["n_leaves"])
        waiting = totals | {"row": nodes.rows, "depth": np.full(len(nodes), depth)} if len(nodes) else None
        if waiting:
            waiting["node_key"] = [node_key(paths[row], depth) if later else None for row in nodes.rows]
        survivors = Level(nodes.rows, totals | {"n_children": np.ones(len(nodes), np.int64), "ends_sha256": np.full(len(nodes), "", object)})
    if waiting:
        yield finished(waiting | {"parent_conv_id": pa.nulls(len(waiting["row"]), pa.int64())})
    rest = [{"path": paths[row][:parts[0]["depth"] * DIGEST_BYTES], "words": words[row][:parts[0]["depth"]], "parts": parts}
            for row, parts in open_parts.items() if parts]
    if rest:
        yield pa.RecordBatch.from_pylist(rest, _PEELED)


def finished(nodes: dict) -> pa.RecordBatch:
    """A batch of nodes in the form of ``_PEELED``."""
    rows = len(nodes["row"])
    ends = [digest or NO_ENDS for digest in nodes["ends_sha256"]]
    columns = nodes | {"ends_sha256": ends}
    return pa.RecordBatch.from_arrays([pa.array(columns[field.name], field.type) if field.name in columns
                                       else pa.nulls(rows, field.type) for field in _PEELED], schema=_PEELED)


def peel_round(rows: DataFrame, last: bool, later: bool) -> DataFrame:
    def peel_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from peel(pa.Table.from_batches(held), last, later)

    return written(rows.sortWithinPartitions("path").mapInArrow(
        peel_task, f"{NODE}, path binary, words array<bigint>, parts {PARTS}"), "trie-round")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of ``conversations`` (conv_id, turns: array of role and text).

    Per node: its smallest member ``conv_id``, ``depth``, the parent's ``conv_id`` (root:
    null), numbers of members, children and leaves below it, the words that its subtree saves
    if every shared turn is processed once, and a digest of the members that end there.
    """
    spark = conversations.sparkSession
    rows, later, rounds, before = written(distinct_conversations(turn_paths(conversations)), "trie-paths"), False, [], 0
    while True:
        count, turns = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("words") + 1), F.lit(0))).first()
        # Two rows a task remain, so one task can soon hold them, unless they are longer than a task's share.
        last = later and (turns <= TASK_TURNS or count >= before)
        tasks = turns // TASK_TURNS + (1 if later else spark.sparkContext.defaultParallelism)
        rows, before = rows.coalesce(1) if last else rows.repartitionByRange(tasks, "path"), count
        peeled = peel_round(rows, last, later)
        rounds.append(peeled.filter("parts IS NULL").drop("path", "words", "parts"))
        if last:
            break
        rows, later = peeled.filter("parts IS NOT NULL").select("path", "words", "parts"), True
    nodes, late = rounds[0], rounds[1]
    for extra in rounds[2:]:
        late = late.union(extra)
    parents = small_side(late.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("late_parent")))
    return nodes.union(late).join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "late_parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
