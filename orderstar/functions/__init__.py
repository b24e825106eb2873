"""Column expressions shared by the operators."""

from orderstar.functions.dates import CALENDAR_END, CALENDAR_START, date_key, dim_date
from orderstar.functions.hashing import NULL_TOKEN, SEPARATOR, row_hash, sha256_text
from orderstar.functions.money import cents, line_amounts, with_line_financials
from orderstar.functions.text import (
    WHITE_SPACE_CLASS,
    clean_key,
    nfc,
    normalize_text,
    strip_white_space,
    trim_spaces,
)

__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "NULL_TOKEN",
    "SEPARATOR",
    "WHITE_SPACE_CLASS",
    "cents",
    "clean_key",
    "date_key",
    "dim_date",
    "line_amounts",
    "nfc",
    "normalize_text",
    "row_hash",
    "sha256_text",
    "strip_white_space",
    "trim_spaces",
    "with_line_financials",
]
