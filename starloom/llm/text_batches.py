"""Work through Arrow columns of text in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def limit_batches() -> None:
    """Let Spark hand texts to Python in batches of about ``BATCH_BYTES``.

    Sets the active session's batch size, as the usual one is meant for short values.
    """
    SparkSession.active().conf.set(BATCH_SETTING, str(BATCH_BYTES))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string column, each of about ``slice_bytes`` or one long text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0))
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(column)], strict=True):
        yield column.slice(start, end - start)


def unused_name(rows: DataFrame, name: str) -> str:
    """``name`` with so many underscores in front that no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = "_" + name
    return name
