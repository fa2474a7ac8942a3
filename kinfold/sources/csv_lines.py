"""Parse feeds delivered as a table of CSV records, without failing on malformed records."""

from pyspark.sql import DataFrame

from kinfold.functions.csv_text import split_record, unquote
from kinfold.functions.sql import literal
from kinfold.model import ALL_FEED_COLUMNS, FEED_COLUMNS
from kinfold.operators.frames import with_columns
from kinfold.operators.skew import lookup_join

BYTE_ORDER_MARK = "\ufeff"


def case_by_feed(values: dict[str, str | int]) -> str:
    """Build a CASE expression that maps a row's feed to its value, or null for unlisted feeds."""
    cases = (
        f"WHEN {literal(feed)} THEN {literal(value)}" for feed, value in values.items()
    )
    return f"CASE feed {' '.join(cases)} END"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each distinct, non-empty data line into ``cells`` and add a rejection ``reason``.

    ``reason`` is null for a valid line. Otherwise it is ``bad_header`` (the file does not start
    with exactly its feed's column names), ``bad_quoting`` or ``extra_cells``.
    """
    headers = (
        lines.filter("line_no = 1")
        .selectExpr("file_id", "line_text AS header")
        .distinct()
    )
    records = lines.filter("line_no > 1 AND line_text <> ''").distinct()
    expected_header = case_by_feed(
        {feed: ",".join(columns) for feed, columns in FEED_COLUMNS.items()}
    )
    column_count = case_by_feed(
        {feed: len(columns) for feed, columns in FEED_COLUMNS.items()}
    )
    has_valid_header = f"header IN ({expected_header}, concat({literal(BYTE_ORDER_MARK)}, {expected_header}))"
    parsed = with_columns(
        lookup_join(records, headers, ["file_id"]), cells=split_record("line_text")
    )
    reason_expr = f"""
        CASE WHEN ({has_valid_header}) IS NOT TRUE THEN 'bad_header'
             WHEN cells IS NULL THEN 'bad_quoting'
             WHEN size(cells) > {column_count} THEN 'extra_cells'
        END"""
    return with_columns(parsed, reason=reason_expr).drop("header")


def cells_to_columns(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Expand ``cells`` into columns. Empty or missing fields and other feeds' columns are null."""
    field_exprs = {}
    for column in ALL_FEED_COLUMNS:
        positions = {
            feed: columns.index(column)
            for feed, columns in FEED_COLUMNS.items()
            if column in columns
        }
        field_exprs[column] = f"get(cells, {case_by_feed(positions)})"
    unquoted_exprs = (f"{unquote(column)} AS {column}" for column in ALL_FEED_COLUMNS)
    return with_columns(records, **field_exprs).selectExpr(
        *passthrough_columns, *unquoted_exprs
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Return the valid lines as string columns."""
    return cells_to_columns(
        classified.filter("reason IS NULL"), "file_id", "line_no", "feed"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, each with its rejection reason."""
    rejected = classified.filter("reason IS NOT NULL")
    return rejected.selectExpr("file_id", "line_no", "feed", "reason", "line_text")
