"""Column expressions for cleaning raw text cells; all run inside whole-stage codegen."""

from starloom.functions.clean import (
    DAY_FIRST_FORMATS,
    NA_TOKENS,
    clean_text,
    decimal_number_text,
    file_date_from_path,
    int32_from_parts,
    int32_parts,
    integer_code,
    is_blank,
    money_from_parts,
    money_parts,
    money_value,
    na_to_null,
    normalise_code,
    parse_day_first,
    parse_int32,
    smart_date_key,
    strip_edges,
)

__all__ = [
    "DAY_FIRST_FORMATS",
    "NA_TOKENS",
    "clean_text",
    "decimal_number_text",
    "file_date_from_path",
    "int32_from_parts",
    "int32_parts",
    "integer_code",
    "is_blank",
    "money_from_parts",
    "money_parts",
    "money_value",
    "na_to_null",
    "normalise_code",
    "parse_day_first",
    "parse_int32",
    "smart_date_key",
    "strip_edges",
]
