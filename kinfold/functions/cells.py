"""Cell-level parsing of missing values, placeholders, dates, numbers and flags."""

from collections.abc import Iterable

from kinfold.functions.sql import is_in, literal
from kinfold.model import COLUMN_TYPES, NUMERIC_COLUMNS, UNKNOWN, UNKNOWN_NUMBER
from kinfold.rules import MISSING_TOKENS

# Spark's casts also accept padding, signs and partial dates, so validate the format first.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"

SHORT_DATE_FORMAT = "MM/dd/yy"


def null_if_missing(cell: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    """Replace missing-value tokens in a raw cell with null."""
    return f"IF({is_in(cell, tokens)}, NULL, {cell})"


def unknown_literal(column: str) -> str:
    """Return the column's unknown-value placeholder as a SQL literal."""
    return literal(UNKNOWN_NUMBER if column in NUMERIC_COLUMNS else UNKNOWN)


def known(column: str) -> str:
    """Replace the column's unknown-value placeholder with null."""
    return f"nullif({column}, {unknown_literal(column)})"


def is_known(column: str) -> str:
    """Check that the column is neither null nor the placeholder. Never evaluates to null."""
    return f"({column} IS NOT NULL AND {column} <> {unknown_literal(column)})"


def coalesce_unknown(column: str) -> str:
    """Fill nulls with the column's unknown-value placeholder."""
    return f"coalesce({column}, {unknown_literal(column)})"


def is_integer(cell: str) -> str:
    """Check that the cell contains only ASCII digits, with an optional leading minus sign."""
    return f"({cell} RLIKE {literal(INTEGER_PATTERN)})"


def parse_cell(column: str) -> str:
    """Cast a raw date or number to its staging type; null if malformed or out of range."""
    sql_type = COLUMN_TYPES[column]
    pattern = DATE_PATTERN if sql_type == "DATE" else INTEGER_PATTERN
    return (
        f"IF({column} RLIKE {literal(pattern)}, try_cast({column} AS {sql_type}), NULL)"
    )


def is_malformed(column: str) -> str:
    """Check whether a raw date or number is present but cannot be parsed."""
    return f"({null_if_missing(column)} IS NOT NULL AND {parse_cell(column)} IS NULL)"


def is_flag_set(cell: str, lenient: bool) -> str:
    """Check whether a raw flag is ``TRUE`` or, if lenient, case-insensitive ``true`` or ``1``."""
    if lenient:
        return rf"({cell} RLIKE r'\A(?i:true|1)\z')"
    return f"({cell} = 'TRUE')"


def format_date(date: str, pattern: str = SHORT_DATE_FORMAT) -> str:
    """Format a date as a string, using ``MM/dd/yy`` by default."""
    return f"date_format({date}, {literal(pattern)})"
