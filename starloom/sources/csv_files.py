"""CSV files of the daily extracts: all-text reading and per-file writing.

Daily extracts hold free text with commas, double quotes and line breaks. They are
read with an explicit all-string schema (no inference, so every run agrees),
``multiLine`` so quoted line breaks stay inside a cell, and ``"`` as the escape
character so doubled quotes round-trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source columns of the shop extract, in file order.
SALES_SOURCE_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
    "CustomerID", "Country", "Discount", "PaymentMethod", "ShippingCost", "Category",
    "SalesChannel", "ReturnStatus", "ShipmentProvider", "WarehouseLocation", "OrderPriority",
]

# Source columns of the ledger feed, in file order.
FINANCE_SOURCE_COLUMNS = [
    "date", "profit_center_code", "cost_center_code", "gl_account_code", "amount",
    "currency", "region", "city", "service_line",
]

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_text_csv(spark: SparkSession, path: str, columns: list[str],
                  with_source: bool = True) -> DataFrame:
    """Read header CSV files as text only.

    With ``with_source`` the file path of each row is added as ``_source_path``.
    """
    reader = spark.read.schema(text_schema(columns))
    for key, value in _CSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    if with_source:
        df = df.select("*", df["_metadata.file_path"].alias("_source_path"))
    return df


def write_csv_per_group(df: DataFrame, path: str, group_col: str, columns: list[str],
                        sort_cols: list[str] | None = None, unique_cols: list[str] | None = None) -> None:
    """Write one header CSV file per value of ``group_col`` (a ``group_col=...`` folder).

    Hash-partitioning on the group column puts each group in exactly one task, so each
    folder holds one file; empty strings are written as ``""`` so that they differ from
    NULL, which is written as an empty field. Rows of a group that are equal in
    ``unique_cols`` are written once; the same partitioning serves to find them.
    """
    # The writer sorts again by a name that may be null, but takes sorted rows of other names as they are.
    out = df.withColumn(group_col, F.coalesce(F.col(group_col).cast("string"), F.lit(""))).repartition(group_col)
    if unique_cols:
        out = out.dropDuplicates([group_col, *unique_cols])
    if sort_cols:
        out = out.sortWithinPartitions(group_col, *sort_cols)
    (out.select(group_col, *columns)
        .write.mode("overwrite")
        .partitionBy(group_col)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))
