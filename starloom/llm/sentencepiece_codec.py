"""SentencePiece encoding and decoding with a table of distinct chunks.

A piece of the supported models carries the white-space marker only at its start, so no
merge crosses from the end of one marked word into the next. A text is therefore cut into
marked words (its leading spaces and what follows up to the next space); every distinct
one is segmented once by the library, and the ids of a text are joined back by position.
The table of distinct words lives in the task and is started anew when it reaches
``TABLE_CHUNKS`` entries, so memory is bounded and no word position is ever shuffled.

Null and empty texts give no piece ids (only the end id, if asked for). Literal marker
characters count as spaces, as they do in the library. Models that add a normalisation
table, strip extra spaces or let pieces cross a marker are refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.text_batches import limit_batches, text_slices
from starloom.sources import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
TABLE_CHUNKS = 200_000
_SPACED = re.compile(" +[^ ]*")


def load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_chunkable(model: bytes) -> None:
    """Raise unless marked words can be segmented on their own."""
    processor = load_processor(model)
    pieces = (processor.id_to_piece(i) for i in range(processor.vocab_size()))
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError("pieces of this model cross white-space markers")
    probe = "ﬁ  x "
    if processor.decode(processor.encode(probe)) != probe:
        raise ValueError("this model normalises its input")


class ChunkTable(dict):
    """Marked word -> row number in the flat arrays of piece ids; grows as words appear."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.processor = processor
        self.new: list[str] = []
        self.ids = np.empty(0, np.int32)
        self.sizes = np.empty(0, np.int64)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = row = len(self)
        self.new.append(chunk)
        return row

    def segment_new(self) -> None:
        # The library puts one marker before every text, which stands for the first space.
        lists = self.processor.encode([chunk[1:] for chunk in self.new], num_threads=1)
        marker = self.processor.piece_to_id(MARKER)
        lists = [ids or [marker] for ids in lists]
        self.sizes = np.concatenate([self.sizes, [len(ids) for ids in lists]]).astype(np.int64)
        self.ids = np.concatenate([self.ids, *(np.array(ids, np.int32) for ids in lists)])
        self.new = []


def split_chunks(text: str) -> list[str]:
    """The marked words of a text; joined they give the text after one space."""
    if not text:
        return []
    text = " " + text.replace(MARKER, " ")
    if "  " in text or text[-1] == " ":
        return _SPACED.findall(text)
    return [" " + word for word in text[1:].split(" ")]


def encode_batch(texts: list[str | None], table: ChunkTable, end_id: int | None) -> pa.Array:
    """Piece ids of each text as one Arrow list column."""
    rows, counts = [], []
    for text in texts:
        chunks = split_chunks(text)
        rows.append(np.fromiter(map(table.__getitem__, chunks), np.int64, len(chunks)))
        counts.append(len(chunks))
    if table.new:
        table.segment_new()
    rows = np.concatenate(rows) if rows else np.empty(0, np.int64)
    sizes, begins = table.sizes[rows], (np.cumsum(table.sizes) - table.sizes)[rows]
    ends = np.cumsum(sizes)
    ids = table.ids[np.repeat(begins - (ends - sizes), sizes) + np.arange(int(sizes.sum()))]
    offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
    if end_id is not None:
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def encode(text: Column | str, model: bytes, add_end: bool = True) -> Column:
    """Column of piece ids (array<int>) of a text column."""
    check_chunkable(model)
    limit_batches()

    @arrow_udf("array<int>")
    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = load_processor(model)
        end_id = processor.eos_id() if add_end else None
        table = ChunkTable(processor)
        for column in columns:
            out = []
            for part in text_slices(column):
                if len(table) > TABLE_CHUNKS:
                    table = ChunkTable(processor)
                out.append(encode_batch(part.to_pylist(), table, end_id))
            yield pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return pieces(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """Column of texts that the library decodes from a column of piece ids (null: empty)."""

    @arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = load_processor(model)
        for column in columns:
            yield pa.array([processor.decode(row.as_py() or []) for row in column], pa.string())

    return texts(ids)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model file's bytes; they travel with the tasks, so executors need no copy."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of every document's piece ids, and of the text they decode to."""
    model = read_model()
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", encode("text", model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode("ids", model), 256).alias("decoded_sha256"))
