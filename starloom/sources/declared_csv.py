"""CSV files with declared column types that keep the rows which break them.

Spark's own reader either turns an unreadable value into null without a word or stops at it,
and doesn't check that required values are there. Here all cells are read as text, parsed
by each column's declaration, and a row that lacks a required value or holds an unreadable one
carries the reason in ``refusal``. Loads split on that column and can count it per file.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import decimal_number_text, integer_code, na_to_null, parse_day_first, strip_edges
from starloom.sources.csv_files import read_text_csv

MISSING, MALFORMED = "missing", "malformed"


@dataclass(frozen=True)
class Declared:
    """A column of a file: how its text becomes a value, and whether a value must be there."""

    name: str
    parse: Callable[[Column], Column]
    required: bool = True


def as_text(cell: Column) -> Column:
    return cell


def as_whole_number(cell: Column) -> Column:
    return integer_code(strip_edges(cell))


def as_day_first_time(cell: Column) -> Column:
    return parse_day_first(strip_edges(cell))


def as_number(cell: Column) -> Column:
    text = strip_edges(cell)
    return F.when(decimal_number_text(text), text.try_cast("double"))


def parse_declared(rows: DataFrame, columns: list[Declared]) -> DataFrame:
    """Typed columns of text ``rows``, and the first broken declaration as ``refusal``.

    A cell is missing when it is null or an NA token; white space alone is a value.
    ``refusal`` reads ``missing: <column>`` or ``malformed: <column>``; missing values are
    told first. Columns that aren't declared stay as they are.
    """
    names = {column.name for column in columns}
    cells = rows.withColumns({column.name: na_to_null(column.name) for column in columns})
    typed = cells.select(*[name for name in rows.columns if name not in names],
                         *[column.parse(F.col(column.name)).alias(column.name) for column in columns],
                         *[F.col(column.name).isNull().alias(f"_no_{column.name}") for column in columns])
    told = [F.when(F.col(f"_no_{c.name}"), F.lit(f"{MISSING}: {c.name}")) for c in columns if c.required]
    told += [F.when(F.col(c.name).isNull() & ~F.col(f"_no_{c.name}"), F.lit(f"{MALFORMED}: {c.name}"))
             for c in columns if c.parse is not as_text]
    refusal = F.coalesce(F.lit(None).cast("string"), *told)
    return typed.withColumn("refusal", refusal).drop(*[f"_no_{column.name}" for column in columns])


def read_declared_csv(spark: SparkSession, path: str, columns: list[Declared], numbered: bool = False) -> DataFrame:
    """Rows of the header CSV files at ``path`` with declared types, ``refusal`` and ``_source_path``.

    ``numbered`` files begin with the line's number, ``src_row``.
    """
    lead = ["src_row"] if numbered else []
    rows = read_text_csv(spark, path, [*lead, *[column.name for column in columns]])
    if numbered:
        rows = rows.withColumn("src_row", F.col("src_row").cast("long"))
    return parse_declared(rows, columns)


def receipts(rows: DataFrame, file_column: str = "file") -> DataFrame:
    """(file, rows, accepted, missing, malformed) per file of rows with ``refusal``."""
    refused = lambda kind: F.count_if(F.coalesce(F.startswith("refusal", F.lit(kind)), F.lit(False))).alias(kind)
    return rows.groupBy(F.col(file_column).alias("file")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("refusal").isNull()).alias("accepted"), refused(MISSING), refused(MALFORMED))


def require_value(rows: DataFrame, column: str) -> None:
    """Fail when a row has no value in ``column``."""
    bad = rows.filter(F.col(column).isNull()).limit(1).collect()
    if bad:
        raise ValueError(f"a row has no {column}: {bad[0].asDict()}")
