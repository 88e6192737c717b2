"""Readers and writers for the raw extracts, reference trees and star tables."""

from starloom.sources.tables import read_table, write_table
from starloom.sources.csv_files import (
    SALES_SOURCE_COLUMNS,
    FINANCE_SOURCE_COLUMNS,
    read_text_csv,
    write_csv_per_group,
)

__all__ = [
    "FINANCE_SOURCE_COLUMNS",
    "SALES_SOURCE_COLUMNS",
    "read_table",
    "read_text_csv",
    "write_csv_per_group",
    "write_table",
]
