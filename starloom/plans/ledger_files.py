"""Intake of the ledger's CSV files: the daily feed and the three trees.

``read_ledger_files`` reads a landing folder with declared types. ``take_in_ledger_files`` also
writes the refused rows with their reason and gives each file a receipt; the nightly load
reads the same files and keeps every feed line, as its own staging rules decide about those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import warehouse as wh
from starloom.sources import FINANCE_SOURCE_COLUMNS, read_text_csv, write_csv_per_group
from starloom.sources.declared_csv import (Declared, as_day_first_time, as_number, as_text, as_whole_number, read_declared_csv,
                                           receipts, require_value)

_PARSERS = {"date": as_day_first_time, "gl_account_code": as_whole_number, "amount": as_number}
FEED = [Declared(name, _PARSERS.get(name, as_text), required=name != "date") for name in FINANCE_SOURCE_COLUMNS]
ACCOUNTS = [Declared("gl_code", as_whole_number), Declared("gl_name", as_text), Declared("node_type", as_text),
            Declared("parent_gl_code", as_whole_number, required=False)]
CENTERS = [Declared("node_code", as_text), Declared("node_name", as_text), Declared("level", as_text),
           Declared("parent_code", as_text, required=False)]
TREES = {"gl_accounts": ACCOUNTS, "cost_centers": CENTERS, "profit_centers": CENTERS}


def file_name() -> Column:
    """The delivered file's name from the folder that holds it."""
    folder = F.regexp_extract("_source_path", r"file=([^/]+)/[^/]+$", 1)
    # The file path is URL-encoded once more than the folder name.
    return F.url_decode(F.url_decode(folder))


def write_ledger_files(feed: DataFrame, trees: dict[str, DataFrame], folder: str) -> None:
    """Write feed lines and trees as header CSV files, each below ``file=<name>``."""
    lines = feed.dropDuplicates(["src_file", "src_row"]).withColumn("file", F.col("src_file"))
    write_csv_per_group(lines, f"{folder}/feed", "file", ["src_row", *FINANCE_SOURCE_COLUMNS], sort_cols=["src_row"])
    for name, rows in trees.items():
        write_csv_per_group(rows.withColumn("file", F.lit(f"{name}.csv")), f"{folder}/{name}", "file",
                            [column.name for column in TREES[name]])


@dataclass(frozen=True)
class LedgerFiles:
    """Typed rows of all files with ``file`` and ``refusal``."""

    feed: DataFrame
    trees: dict[str, DataFrame]


def read_ledger_files(spark: SparkSession, folder: str) -> LedgerFiles:
    """Files of a landing folder with declared types; an account without a code fails the run."""
    feed = read_declared_csv(spark, f"{folder}/feed", FEED, numbered=True)
    trees = {name: read_declared_csv(spark, f"{folder}/{name}", columns) for name, columns in TREES.items()}
    named = lambda rows: rows.withColumn("file", file_name()).drop("_source_path")
    require_value(trees["gl_accounts"], "gl_code")
    return LedgerFiles(named(feed), {name: named(rows) for name, rows in trees.items()})


def take_in_ledger_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """One receipt per file; accepted and refused rows are written below ``target``."""
    files = read_ledger_files(spark, folder)
    counted = None
    for name, rows in {"feed": files.feed, **files.trees}.items():
        rows.write.mode("overwrite").parquet(f"{target}/{name}")
        taken = spark.read.parquet(f"{target}/{name}")
        refused = taken.filter("refusal IS NOT NULL").select(
            "file", F.col("refusal").alias("reason"), F.to_json(F.struct(*[c for c in taken.columns if c not in ("file", "refusal")])).alias("row"))
        refused.write.mode("overwrite").parquet(f"{target}/refused/table={name}")
        own = receipts(taken)
        counted = own if counted is None else counted.union(own)
    return counted


def load_ledger_files(spark: SparkSession, folder: str, target: str, run: int = 1) -> DataFrame:
    """The nightly ledger load from a landing folder; returns rows per written table."""
    feed = read_text_csv(spark, f"{folder}/feed", ["src_row", *FINANCE_SOURCE_COLUMNS])
    feed = feed.select(file_name().alias("src_file"), F.col("src_row").cast("long").alias("src_row"), *FINANCE_SOURCE_COLUMNS)
    trees = read_ledger_files(spark, folder).trees
    return wh.run_finance_load(spark, feed, *[trees[name].drop("file", "refusal") for name in TREES], target, run)
