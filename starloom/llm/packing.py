"""Packing of training examples into sequences by vector bin packing.

A sequence has three limits: tokens, segments (pieces of examples) and loss-bearing tokens.
Each task packs the examples of its own partition in one pass, without a shuffle:

- An example longer than a sequence is cut into full sequences and a rest.
- Rests wait in a pool of bounded size. A sequence is filled by the dot-product heuristic:
  of the pieces that still fit, it takes the one whose (tokens, segments, loss) vector points
  most into the free room.
- Room for more than ``SLACK`` tokens that no piece fits is filled with the head of a longer
  piece. If nothing may be added, the sequence is cut back to a power of two, as such
  lengths are trained without padding, and the rest returns to the pool.

Null and empty texts are their end id alone; empty samples take part in no sequence. Repeated
rows are packed each for itself, and null ids stay null. Sequence ids are unique, not dense.
A repeated task packs the same way as long as its partition holds the same rows in the same
order, as files do; write a shuffled input to a table first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_batches import limit_batches, text_slices
from starloom.llm.word_tokens import WordTokenizer
from starloom.sources import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
POOL_PIECES = 2048
SLACK = 8
BATCH_SEQUENCES = 1024
_EMPTY = 1e18  # size of a free place in the pool, which fits nowhere

SEGMENTS = "array<struct<doc_id:bigint,start:bigint,length:bigint,offset:bigint,doc_tokens:bigint>>"
SEQUENCES = f"sequence_id bigint, input_ids binary, loss_mask binary, segments {SEGMENTS}"
_SEGMENT = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "offset", "doc_tokens")])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Consecutive ids of one example; ``loss`` marks those that bear loss (None: all)."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    loss: np.ndarray | None
    doc_tokens: int

    def size(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) if self.loss is None else int(self.loss.sum())

    def cut(self, at: int) -> tuple[Piece, Piece]:
        loss = (None, None) if self.loss is None else (self.loss[:at], self.loss[at:])
        return (Piece(self.doc_id, self.start, self.ids[:at], loss[0], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at:], loss[1], self.doc_tokens))


class Packer:
    """Pool of waiting pieces; ``add`` and ``drain`` yield finished sequences."""

    def __init__(self, limits: Limits, pool_pieces: int = POOL_PIECES):
        self.limits = limits
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.pieces: list[Piece | None] = [None] * (pool_pieces + 2)
        self.sizes = np.full((pool_pieces + 2, 3), _EMPTY)
        self.free = list(range(pool_pieces + 2))
        self.pool_pieces = pool_pieces

    def put(self, piece: Piece) -> None:
        place = self.free.pop()
        self.pieces[place], self.sizes[place] = piece, piece.size()

    def take(self, place: int) -> Piece:
        piece, self.pieces[place], self.sizes[place] = self.pieces[place], None, _EMPTY
        self.free.append(place)
        return piece

    def waiting(self) -> int:
        return len(self.pieces) - len(self.free)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.limits.tokens:
            at = self.head(piece, self.full)
            whole, piece = piece.cut(at)
            if at == self.limits.tokens:
                yield [whole]
            else:
                self.put(whole)
                yield from self.settle()
        if len(piece.ids):
            self.put(piece)
            yield from self.settle()

    def settle(self) -> Iterator[list[Piece]]:
        while self.waiting() >= self.pool_pieces:
            yield self.fill()

    def drain(self) -> Iterator[list[Piece]]:
        while self.waiting():
            yield self.fill()

    def head(self, piece: Piece, room: np.ndarray) -> int:
        """Number of first ids of ``piece`` that the room takes."""
        at = min(len(piece.ids), int(room[0]))
        if piece.loss is not None:
            at = min(at, int(np.searchsorted(np.cumsum(piece.loss), room[2], side="right")))
        return min(at, int(room[2])) if piece.loss is None else at

    def fill(self) -> list[Piece]:
        """Take one sequence out of the pool."""
        chosen, room = [], self.full.copy()
        while True:
            fits = (self.sizes <= room).all(axis=1)
            if not fits.any():
                break
            place = int(np.argmax(np.where(fits, self.sizes @ (room / self.full**2), -1)))
            room -= self.sizes[place]
            chosen.append(self.take(place))
        if room[0] > SLACK and room[1] >= 1 and self.waiting():
            place = int(np.argmax(self.sizes[:, 0] % _EMPTY))
            at = self.head(self.pieces[place], room)
            if at:
                first, rest = self.take(place).cut(at)
                chosen.append(first)
                self.put(rest)
                room[0] -= at
        if room[0] > SLACK:
            self.cut_back(chosen, int(self.full[0] - room[0]))
        return chosen

    def cut_back(self, chosen: list[Piece], length: int) -> None:
        """Keep the first ids up to a power of two and return the others to the pool."""
        spare = length - (1 << length.bit_length() - 1)
        while spare:
            piece = chosen.pop()
            if len(piece.ids) > spare:
                piece, rest = piece.cut(len(piece.ids) - spare)
                chosen.append(piece)
                self.put(rest)
                return
            spare -= len(piece.ids)
            self.put(piece)


def sequence_batches(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
    """Rows of ``SEQUENCES``; ids carry the partition number in front, so they are unique."""
    number = TaskContext.get().partitionId() << 33
    rows: list[dict] = []
    for pieces in sequences:
        ends = np.cumsum([len(piece.ids) for piece in pieces])
        rows.append({
            "sequence_id": number, "input_ids": np.concatenate([p.ids for p in pieces]).astype("<u4").tobytes(),
            "loss_mask": None if pieces[0].loss is None else b"".join(p.loss.astype(np.uint8).tobytes() for p in pieces),
            "segments": [{"doc_id": p.doc_id, "start": p.start, "length": len(p.ids), "offset": int(end) - len(p.ids),
                          "doc_tokens": p.doc_tokens} for p, end in zip(pieces, ends, strict=True)]})
        number += 1
        if len(rows) == BATCH_SEQUENCES:
            yield as_batch(rows)
            rows = []
    if rows:
        yield as_batch(rows)


def as_batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"sequence_id": pa.int64(), "input_ids": pa.binary(), "loss_mask": pa.binary(), "segments": pa.list_(_SEGMENT)}
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))


def pack_all(pieces: Iterator[Piece], limits: Limits) -> Iterator[list[Piece]]:
    packer = Packer(limits)
    for piece in pieces:
        yield from packer.add(piece)
    yield from packer.drain()


@lru_cache(maxsize=1)
def worker_tokenizer(tokenizer: str) -> WordTokenizer:
    """One word table for all tasks of a Python worker."""
    return WordTokenizer(tokenizer)


def pack_texts(documents: DataFrame, tokenizer: str, end_id: int = END_ID, limits: Limits = Limits()) -> DataFrame:
    """Training sequences of all texts of ``documents`` (doc_id, text), each with an end id.

    ``tokenizer`` is the text of a tokenizer file. Returns one row per sequence: its ids as
    little-endian 32-bit integers, one byte per id that says whether it bears loss (null: all
    do), and the segments it is made of.
    """
    limit_batches()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        words = worker_tokenizer(tokenizer)
        for batch in batches:
            ids, row = batch.column(0).to_pylist(), 0
            for part in text_slices(batch.column(1)):
                for tokens in words.encode([text or "" for text in part.to_pylist()]):
                    yield Piece(ids[row], 0, np.append(tokens, np.int32(end_id)), None, len(tokens) + 1)
                    row += 1

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: sequence_batches(pack_all(pieces(batches), limits)), SEQUENCES)


def pack_samples(samples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Training sequences of instruction samples (doc_id, token_ids, loss_mask), as ``pack_texts``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, ids, loss in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids, loss = np.array(ids or [], np.int32), np.array(loss or [], bool)
                yield Piece(doc_id, 0, ids, np.resize(loss, len(ids)) if len(loss) else np.zeros(len(ids), bool), len(ids))

    return samples.select(F.col("doc_id").cast("long"), "token_ids", "loss_mask").mapInArrow(
        lambda batches: sequence_batches(pack_all(pieces(batches), limits)), SEQUENCES)


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file's text; it travels with the tasks, so executors need no copy."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every part of every document lies in the packed sequences, with a checksum of its ids."""
    sequences = pack_texts(read_table(spark, data_dir, "documents"), read_tokenizer())
    parts = sequences.select("sequence_id", "input_ids", F.inline("segments"))
    own = F.substring("input_ids", (F.col("offset") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return parts.select("doc_id", "start", "length", F.crc32(own).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
