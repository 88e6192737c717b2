r"""Chat formatting at token level.

A conversation becomes one row of token ids. Role and text of every turn are encoded
separately as ordinary text, and ids outside the vocabulary are spliced in between::

    TURN role ROLE_END text TURN_END  TURN role ROLE_END text TURN_END ...

The loss mask is the running sum of +1 where an assistant's text begins and -1 where it
ends. As text, the three ids read ``### ``, ``: `` and ``</turn>`` with a line end. Those
strings can also occur in what people write, so content is escaped before it is encoded: a
backslash is doubled and a backslash is put before ``###`` and ``</turn>``. Roles are
escaped too, and in them ``: ``. Both forms can therefore be read back without loss.

Turns are ordered by turn number, then role and text; repeated rows stay repeated turns.
Null roles and texts are empty. A conversation is one training sample and one output row,
so its turns meet in one task.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.text_batches import limit_batches

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the rank files split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEARNED_ROLE = "assistant"
TURN, ROLE_END, TURN_END = 0, 1, 2
MARKS = ("### ", ": ", "</turn>\n")
# The library can't take white space of any length in one piece.
_LONG_SPACE = re.compile(r"(\s{10000})")
_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|: ")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|: )")


def escape(text: str, control: re.Pattern = _CONTROL) -> str:
    return control.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class ChatTokenizer:
    """A byte-level BPE vocabulary plus three reserved ids after its last one."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.first_mark = max(table.values()) + 1

    def encode(self, text: str) -> list[int]:
        return [token for part in _LONG_SPACE.split(text) for token in self.encoding.encode_ordinary(part)]

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())

    def assemble(self, turns: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and loss mask of one conversation."""
        ids: list[int] = []
        switches: list[tuple[int, int]] = []
        for turn in turns:
            role, text = turn["role"], self.encode(escape(turn["text"]))
            ids += [self.first_mark + TURN, *self.encode(escape(role, _ROLE_CONTROL)), self.first_mark + ROLE_END]
            if role == LEARNED_ROLE:
                switches += [(len(ids), 1), (len(ids) + len(text), -1)]
            ids += [*text, self.first_mark + TURN_END]
        steps = np.zeros(len(ids) + 1, np.int32)
        for place, step in switches:
            steps[place] += step
        return np.array(ids, np.int32), np.cumsum(steps)[:-1] > 0

    def read_back(self, ids: np.ndarray, mask: np.ndarray) -> dict:
        """Turns, learned text and formatted text, from token ids and mask alone."""
        marks = np.flatnonzero(ids >= self.first_mark)
        parts = [self.decode(part[1:]) for part in np.split(ids, marks)[1:]]
        formatted = "".join(MARKS[mark - self.first_mark] + part for mark, part in zip(ids[marks], parts, strict=True))
        turns = [{"role": unescape(role), "text": unescape(text)}
                 for role, text in zip(parts[TURN::3], parts[ROLE_END::3], strict=True)]
        # Texts are unescaped one by one: an escape never spans two of them.
        edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
        learned = "".join(unescape(self.decode(ids[a:b])) for a, b in zip(edges[::2], edges[1::2], strict=True))
        return {"turns": turns, "loss_text": learned, "formatted": formatted}


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def format_conversations(turns: DataFrame, ranks: bytes) -> DataFrame:
    """One row per ``conv_id`` with ``token_ids`` and ``loss_mask``, from rows
    (conv_id, turn, role, text)."""
    limit_batches()

    @arrow_udf("struct<token_ids:array<int>,loss_mask:array<boolean>>")
    def assemble(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ChatTokenizer(ranks)
        for column in columns:
            samples = [tokenizer.assemble(row.as_py()) for row in column]
            yield pa.StructArray.from_arrays(
                [pa.array([ids for ids, _ in samples], pa.list_(pa.int32())),
                 pa.array([mask for _, mask in samples], pa.list_(pa.bool_()))], ["token_ids", "loss_mask"])

    part = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("turns"))
    spoken = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return grouped.select("conv_id", assemble(spoken).alias("s")).select("conv_id", "s.token_ids", "s.loss_mask")


def read_formatted(token_ids: Column | str, loss_mask: Column | str, ranks: bytes) -> Column:
    """Struct column of ``turns``, ``loss_text`` and ``formatted`` text of formatted samples."""
    kind = "struct<turns:array<struct<role:string,text:string>>,loss_text:string,formatted:string>"

    @arrow_udf(kind)
    def read(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = ChatTokenizer(ranks)
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        form = pa.struct([("turns", pa.list_(turn)), ("loss_text", pa.string()), ("formatted", pa.string())])
        for ids, mask in columns:
            yield pa.array([tokenizer.read_back(np.asarray(i.values), np.asarray(m.values.to_numpy(zero_copy_only=False), bool))
                            for i, m in zip(ids, mask, strict=True)], form)

    return read(token_ids, loss_mask)


def conversation_digests(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Format conversations and describe what the formatted samples say when read back."""
    samples = format_conversations(turns, ranks)
    said = samples.select("conv_id", read_formatted("token_ids", "loss_mask", ranks).alias("r")).select("conv_id", "r.*")
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return said.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", spoken), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
