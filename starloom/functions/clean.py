"""Tolerant parsing of raw text cells as built-in column expressions.

Every raw extract arrives as text. These helpers turn a cell into a typed value without
Python UDFs: NA tokens and blanks become NULL, integers accept underscores between
digits, money accepts exponents and is rounded half up to cents, and dates are read
day-first by trying a fixed list of formats in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing when they are the whole cell (before stripping): the
# default NA spellings of common CSV readers.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Date formats tried in order on day-first date text; the first that parses wins.
DAY_FIRST_FORMATS = ["d/M/yyyy H:mm[:ss]", "d/M/yyyy", "d-M-yyyy", "yyyy-MM-dd[ HH:mm:ss]"]
# The first two formats with the month in front.
MONTH_FIRST_FORMATS = ["M/d/yyyy H:mm[:ss]", "M/d/yyyy"]

# Characters stripped from both ends of a cell: space, tab, line feed, carriage
# return, vertical tab, form feed.
_EDGE_WHITE_SPACE = " \t\n\r\x0b\x0c"
_INT_TEXT = r"^[+-]?[0-9]+(_[0-9]+)*$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_MONEY_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY_TEXT = r"^[+-]?(?i)(inf|infinity)$"
_CODE_TEXT = r"^[+-]?[0-9]+(\.0)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(_EDGE_WHITE_SPACE))


def na_to_null(c: Column | str) -> Column:
    """NULL when the cell is NULL or exactly one of ``NA_TOKENS`` (no stripping first)."""
    c = _col(c)
    return F.when(~c.isin(NA_TOKENS), c)


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL cell that is empty once edge white space is removed."""
    return strip_edges(c) == F.lit("")


def clean_text(c: Column | str) -> Column:
    """NA token -> NULL, then strip edge white space; an empty result is NULL."""
    c = _col(c)
    return F.when(~c.isin(NA_TOKENS) & (F.ltrim(c, F.lit(_EDGE_WHITE_SPACE)) != F.lit("")), strip_edges(c))


def int32_parts(cleaned: Column) -> tuple[Column, Column]:
    """First pass of integer parsing: (well_formed, exact value as decimal(38,0))."""
    well_formed = cleaned.rlike(_INT_TEXT)
    return well_formed, F.regexp_replace(cleaned, "_", "").try_cast("decimal(38,0)")


def int32_from_parts(well_formed: Column, big: Column) -> tuple[Column, Column]:
    """Second pass: ``(value, out_of_range)`` from the columns of ``int32_parts``."""
    out_of_range = well_formed & (
        big.isNull() | (big > F.lit(2147483647)) | (big < F.lit(-2147483648)))
    out_of_range = F.coalesce(out_of_range, F.lit(False))
    return F.when(well_formed & ~out_of_range, big.cast("int")), out_of_range


def parse_int32(cleaned: Column) -> tuple[Column, Column]:
    """Parse cleaned integer text: sign, digits, single underscores between digits.

    Returns ``(value, out_of_range)``: value is an ``int`` or NULL; out_of_range is
    true for well-formed text beyond 32 bits. For wide rows prefer the two-pass form
    (``int32_parts`` in one projection, ``int32_from_parts`` in the next) so the text is
    scanned once.
    """
    return int32_from_parts(*int32_parts(cleaned))


def money_parts(cleaned: Column) -> tuple[Column, Column, Column]:
    """First pass of money parsing: (well_formed, infinite, exact decimal(38,20)).

    Twenty decimals keep the value from being rounded before it is rounded to cents.
    """
    return (cleaned.rlike(_MONEY_TEXT), cleaned.rlike(_INFINITY_TEXT),
            cleaned.try_cast("decimal(38,20)"))


def money_from_parts(well_formed: Column, infinite: Column, exact: Column,
                     max_integer_digits: int = 15) -> tuple[Column, Column]:
    """Second pass: ``(value decimal(18,2), out_of_range)`` from ``money_parts``."""
    rounded = F.round(exact, 2)
    limit = F.lit(10 ** max_integer_digits)
    too_big = well_formed & (exact.isNull() | (F.abs(rounded) >= limit))
    out_of_range = F.coalesce(infinite | too_big, F.lit(False))
    return F.when(well_formed & ~out_of_range, rounded.cast("decimal(18,2)")), out_of_range


def money_value(cleaned: Column, max_integer_digits: int = 15) -> tuple[Column, Column]:
    """Parse cleaned money text: decimal number, exponent allowed, half up to cents.

    Returns ``(value, out_of_range)``: value is ``decimal(18,2)`` or NULL. Infinity, or
    a value with more than ``max_integer_digits`` integer digits after rounding, is out
    of range. ``NaN`` and other text is NULL and in range.
    """
    return money_from_parts(*money_parts(cleaned), max_integer_digits=max_integer_digits)


def decimal_number_text(c: Column) -> Column:
    """True for stripped text of a plain decimal number with '.' as separator."""
    return c.rlike(_DECIMAL_TEXT)


def integer_code(stripped: Column) -> Column:
    """Integer text, optionally followed by '.0', as ``bigint``; other text -> NULL."""
    return F.when(stripped.rlike(_CODE_TEXT),
                  F.regexp_replace(stripped, r"\.0$", "").try_cast("bigint"))


def normalise_code(c: Column | str) -> Column:
    """Code text as a report compares it: edge white space and one trailing '.0' removed."""
    return F.regexp_replace(strip_edges(c), r"\.0$", "")


def parse_day_first(stripped: Column, formats: list[str] | None = None) -> Column:
    """Day-first date text -> ``timestamp_ntz`` by the first format that parses.

    Impossible dates (31/02) and month-first text beyond day 12 give NULL. The session
    time zone is used for the intermediate instant and cancels out in the cast.
    """
    fmts = formats or DAY_FIRST_FORMATS
    parsed = F.coalesce(*[F.try_to_timestamp(stripped, F.lit(f)) for f in fmts])
    return parsed.cast("timestamp_ntz")


def smart_date_key(d: Column) -> Column:
    """``yyyymmdd`` integer of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def file_date_from_path(path: Column | str) -> Column:
    """The ``yyyymmdd`` date in a daily file name, as a date."""
    digits = F.regexp_extract(_col(path), r"(\d{8})\.csv$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
