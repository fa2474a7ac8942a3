"""Row-wise cleaning and type casting. Every operator here is a projection and never shuffles."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from kinfold.functions import cells
from kinfold.functions.keys import STANDARD_KEYS
from kinfold.functions.sql import literal
from kinfold.model import CONTACT_COLUMNS, DATE_COLUMNS, FEED_COLUMNS, NUMERIC_COLUMNS
from kinfold.operators.frames import with_columns
from kinfold.rules import LITERAL, MISSING_TOKENS, Preset


def normalize_missing(
    df: DataFrame, columns: Iterable[str], tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in the given columns."""
    return with_columns(
        df, **{column: cells.null_if_missing(column, tokens) for column in columns}
    )


def parse_flag(
    df: DataFrame, column: str = "do_not_call", lenient: bool = False
) -> DataFrame:
    """Parse a string flag as a boolean. Non-affirmative values are false, and null stays null."""
    return with_columns(df, **{column: cells.is_flag_set(column, lenient)})


def scrub_phone(df: DataFrame, column: str = "phone_number") -> DataFrame:
    """Mark phone numbers as unknown if a spreadsheet converted them to negative numbers."""
    phone_expr = (
        f"IF(startswith({column}, '-'), {cells.unknown_literal(column)}, {column})"
    )
    return with_columns(df, **{column: phone_expr})


def fill_missing_name(df: DataFrame, column: str = "name") -> DataFrame:
    """Fill null names with ``N/A``, which a match rule can treat as a wildcard."""
    return with_columns(df, **{column: cells.coalesce_unknown(column)})


def conform_schema(df: DataFrame, feed: str, strict: bool = False) -> DataFrame:
    """Cast a feed's date and numeric columns to their staging types.

    A malformed value becomes null, or fails the job if ``strict``.
    """

    def build_cast_expr(column: str) -> str:
        if not strict:
            return cells.parse_cell(column)
        error_expr = f"raise_error(concat('malformed {feed}.{column}: ', {column}))"
        return f"IF({cells.is_malformed(column)}, {error_expr}, {cells.parse_cell(column)})"

    return with_columns(
        df,
        **{
            c: build_cast_expr(c)
            for c in FEED_COLUMNS[feed]
            if c in DATE_COLUMNS + NUMERIC_COLUMNS
        },
    )


def stage(
    raw_df: DataFrame, feed: str, preset: Preset = LITERAL, strict: bool = False
) -> DataFrame:
    """Clean and cast a raw batch or streaming feed. Columns outside its schema pass through."""
    df = normalize_missing(raw_df, FEED_COLUMNS[feed], preset.missing_tokens)
    df = conform_schema(fill_missing_name(scrub_phone(df)), feed, strict)
    if "do_not_call" in FEED_COLUMNS[feed]:
        df = parse_flag(df, lenient=preset.lenient_flags)
    return df


def coalesce_default(column: str, preset: Preset) -> str:
    """Return SQL that coalesces a non-date contact column with its published default."""
    default_overrides = {
        "do_not_call": "FALSE",
        "intent_signals": literal(preset.empty_signals),
    }
    return f"coalesce({column}, {default_overrides.get(column, cells.unknown_literal(column))})"


def fill_defaults(contacts: DataFrame, preset: Preset = LITERAL) -> DataFrame:
    """Fill nulls in the contact columns with their published defaults. Dates stay null."""
    fill_exprs = {
        c: coalesce_default(c, preset) for c in CONTACT_COLUMNS if c not in DATE_COLUMNS
    }
    return with_columns(contacts, **fill_exprs)


def format_dates(
    df: DataFrame,
    columns: Iterable[str] = DATE_COLUMNS,
    pattern: str = cells.SHORT_DATE_FORMAT,
) -> DataFrame:
    """Format date columns as strings, using ``MM/DD/YY`` by default."""
    return with_columns(
        df, **{column: cells.format_date(column, pattern) for column in columns}
    )


def add_comparison_keys(staged_df: DataFrame) -> DataFrame:
    """Add a comparison key for each name, email, phone, company or domain column present."""
    columns = staged_df.columns
    key_exprs = {
        key: key_fn(column)
        for key, (column, key_fn) in STANDARD_KEYS.items()
        if column in columns
    }
    return with_columns(staged_df, **key_exprs)
