"""Declared columns and rules of tables, and the checks that follow from them.

A table is declared once: its columns as a DDL text, where NOT NULL marks required ones, its
unique keys, and which columns must find a row in another table. ``shape`` brings rows into
the declared form, ``broken_rules`` counts what breaks a rule, and ``split_complete`` parts
rows that lack a required value from the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableRules:
    """What a table promises; ``references`` maps a column to (table, column)."""

    columns: str
    unique: tuple[tuple[str, ...], ...] = ()
    references: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]


def shape(rows: DataFrame, rules: TableRules) -> DataFrame:
    """The declared columns in their declared types; other columns go."""
    return rows.select(*[F.col(column.name).cast(column.dataType) for column in rules.schema])


def missing_column(required: list[str]) -> Column:
    """Name of the first required column without a value, else null."""
    return F.coalesce(F.lit(None).cast("string"), *[F.when(F.col(name).isNull(), F.lit(name)) for name in required])


def split_complete(rows: DataFrame, rules: TableRules) -> tuple[DataFrame, DataFrame]:
    """Complete rows, and the others with the missing column's name as ``missing``."""
    marked = rows.withColumn("missing", missing_column(rules.required))
    return marked.filter("missing IS NULL").drop("missing"), marked.filter("missing IS NOT NULL")


def broken_rules(tables: dict[str, DataFrame], rules: dict[str, TableRules]) -> DataFrame:
    """(table_name, rule, rows) for every rule that some rows break.

    Required columns take one scan per table, whatever their number. Rows of a repeated key
    count from the second on; a missing reference is no broken one.
    """
    parts = []
    for name, own in rules.items():
        rows = tables[name]
        if own.required:
            counts = rows.agg(*[F.count_if(F.col(column).isNull()).alias(column) for column in own.required])
            parts.append(counts.unpivot([], own.required, "rule", "rows").select(
                F.lit(name).alias("table_name"), F.concat(F.lit("required: "), "rule").alias("rule"), "rows"))
        for key in own.unique:
            repeated = rows.groupBy(*key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("rows"))
            parts.append(repeated.select(F.lit(name).alias("table_name"), F.lit("unique: " + ", ".join(key)).alias("rule"), "rows"))
        for column, (other, target) in own.references.items():
            members = tables[other].select(F.col(target).alias(column)).distinct()
            orphans = rows.filter(F.col(column).isNotNull()).join(members, column, "left_anti").agg(F.count("*").alias("rows"))
            parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit(f"member: {column} in {other}").alias("rule"), "rows"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.filter("rows > 0")


def require_rules(tables: dict[str, DataFrame], rules: dict[str, TableRules]) -> None:
    """Fail with the list of broken rules, if any."""
    broken = broken_rules(tables, rules).collect()  # at most one row per rule
    if broken:
        raise ValueError("broken rules: " + "; ".join(f"{row.table_name}, {row.rule} ({row['rows']} rows)" for row in broken))
