"""Whitening of embeddings: uncorrelated leading components of unit variance.

Entries are put on an integer grid, ``floor(scale * entry) + shift``, so that sums are exact
and equal vectors can be told. Mean and covariance come from each distinct grid vector
once, so frequent copies do not bend the components; the covariance is added up from centred
values in tasks, and only one matrix of the embedding's dimension reaches the driver. Its
leading eigenpairs come from spectrum slicing (``eigenvalues``).

Vectors that are null or hold null, NaN or infinite entries are left out, as are vectors whose
length differs from the most frequent one. Entries beyond ``LARGEST`` grid steps count as
that. Repeated rows are all returned. A component without variance does not exist, so equal
vectors alone, or no vectors, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.eigenvalues import leading_eigenpairs
from starloom.session import written
from starloom.sources import read_table

COMPONENTS = 16
SCALE = 64
SHIFT = 1_000_000
LARGEST = float(2**40)
WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
            "identity_error double")


def grid_vectors(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """(vec_id, x) of every usable row of ``vectors`` (vec_id, embedding)."""
    entries = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("entries"))
    finite = F.forall("entries", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    entries = entries.filter(F.col("entries").isNotNull() & (F.size("entries") > 0) & finite)
    usual = entries.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), "size").first()
    step = lambda c: F.floor(F.least(F.greatest(c * scale, F.lit(-LARGEST)), F.lit(LARGEST))) + shift
    return (entries.filter(F.size("entries") == (usual["size"] if usual else 0))
            .select("vec_id", F.transform("entries", step).alias("x")))


@dataclass
class Centre:
    """Exact mean of the fit list: ``total / n`` in each dimension."""

    n: int
    total: list[int]

    def __post_init__(self) -> None:
        self.base = np.array([total // self.n for total in self.total], np.int64)
        self.rest = np.array([total % self.n for total in self.total], np.int64)

    def apart(self, x: np.ndarray) -> np.ndarray:
        """``x - total / n`` in double precision, without cancellation."""
        return (x - self.base).astype(float) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of ``(n * x - total) ** 2`` over the dimensions; null beyond 64 bits."""
        steps = x - self.base
        largest = (int(np.abs(steps).max(initial=0)) + 1) * self.n
        if largest**2 * x.shape[1] < 2**63:
            return ((steps * self.n - self.rest) ** 2).sum(axis=1).tolist()
        exact = ((steps.astype(object) * self.n - self.rest.astype(object)) ** 2).sum(axis=1)
        return [value if value < 2**63 else None for value in exact]


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def find_centre(fit: DataFrame) -> Centre | None:
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = matrix(batch.column(0)).sum(axis=0)
                yield pa.RecordBatch.from_pydict({
                    "place": pa.array(range(len(sums)), pa.int32()), "total": pa.array(sums, pa.int64()),
                    "rows": pa.array([batch.num_rows] * len(sums), pa.int64())})

    sums = (fit.mapInArrow(totals, "place int, total bigint, rows bigint").groupBy("place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("rows").alias("rows"))
            .orderBy("place").collect())
    return Centre(sums[0]["rows"], [int(row["total"]) for row in sums]) if sums else None


def covariance(fit: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean outer product of ``centred`` values, added up in tasks."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = centred(matrix(batch.column(0)))
                part = values.T @ values
                total = part if total is None else total + part
        if total is not None:
            rows, columns = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_pydict({"i": rows.ravel(), "j": columns.ravel(), "value": total.ravel()})

    found = (fit.mapInArrow(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
             .toPandas().sort_values(["i", "j"]))
    size = int(len(found) ** 0.5)
    result = found["value"].to_numpy().reshape(size, size) / n
    return (result + result.T) / 2


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``whitened`` is the centred vector along the component over its standard deviation,
    ``explained`` the component's part of all variance, ``deviation`` the exact squared
    distance from the mean (times ``n`` squared) and ``identity_error`` how far the whitened
    values of the ``n`` distinct vectors are from being uncorrelated with unit variance.
    """
    grid = grid_vectors(vectors, scale, shift)
    fit = written(grid.select("x").distinct(), "whitening-fit")
    centre = find_centre(fit)
    spread = covariance(fit, centre.n, centre.apart) if centre else np.empty((0, 0))
    values, axes = leading_eigenpairs(spread, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    projection = axes / np.sqrt(values)
    error = np.abs(covariance(fit, centre.n, lambda x: centre.apart(x) @ projection) - np.eye(len(values))).max()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, k = matrix(batch.column(1)), len(values)
                rows = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column(0).take(pa.array(rows)),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "deviation": pa.array(centre.deviation(x), pa.int64()).take(pa.array(rows)),
                    "whitened": (centre.apart(x) @ projection).ravel()})

    projected = grid.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        project, "vec_id bigint, component int, deviation bigint, whitened double")
    explained = F.array(*[F.lit(float(value)) for value in values / np.trace(spread)])
    return projected.select("vec_id", "component", F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
                            F.element_at(explained, F.col("component")).alias("explained"),
                            F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
