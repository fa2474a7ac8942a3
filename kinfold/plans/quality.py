"""Data quality checks on the raw feeds before loading."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import is_integer, is_malformed, null_if_missing
from kinfold.functions.sql import weighted_mode, comma_join, literal
from kinfold.model import DATE_COLUMNS, FEED_COLUMNS, NUMERIC_COLUMNS
from kinfold.operators.frames import (
    with_columns,
    melt,
    create_local_df,
    union_feeds,
    aggregate_by,
    union_all,
)
from kinfold.sources.dataset import raw_feed
from kinfold.sources.scratch import output_folder
from kinfold.sources.tables import refresh_table

# Maximum string length in the source schemas. Numeric columns are declared as 32-bit integers.
MAX_TEXT_LENGTH = 255


def _validation_error_expr(column: str) -> str:
    """Build a SQL expression that returns a raw value's error code, or null if it is valid."""
    if column in DATE_COLUMNS:
        return f"IF({is_malformed(column)}, 'bad_date', NULL)"
    if column in NUMERIC_COLUMNS:
        return f"""
            CASE WHEN {null_if_missing(column)} IS NULL THEN NULL
                 WHEN NOT {is_integer(column)} THEN 'bad_integer'
                 WHEN try_cast({column} AS INT) IS NULL THEN 'out_of_range'
            END"""
    return f"IF(length({column}) > {MAX_TEXT_LENGTH}, 'too_long', NULL)"


def validate_feed_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every value that violates its feed's declared schema to ``cell_findings``."""
    findings = {}
    for feed, columns in FEED_COLUMNS.items():
        checks = [
            f"{literal(c)}, {_validation_error_expr(c)}, {c}"
            for c in columns
            if c != "do_not_call"
        ]
        findings[feed] = raw_feed(spark, data_dir, feed).selectExpr(
            "record_id",
            f"stack({len(checks)}, {comma_join(checks)}) AS (column_name, problem, cell_text)",
        )
    report = union_feeds(findings).filter("problem IS NOT NULL")
    return refresh_table(report, f"{output_folder(spark, out_dir)}/cell_findings")


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing count, distinct count, maximum length and mode."""
    group_keys = ["feed", "column_name"]
    unpivoted = union_feeds(
        {
            feed: melt(
                raw_feed(spark, data_dir, feed), [], columns, "column_name", "cell"
            )
            for feed, columns in FEED_COLUMNS.items()
        }
    )
    value_counts = aggregate_by(
        with_columns(unpivoted, cell=null_if_missing("cell")),
        [*group_keys, "cell"],
        n="count(*)",
    )
    # Add a zero-count row per column so that empty feeds still appear in the profile.
    zero_counts = create_local_df(
        spark,
        [
            (feed, column, 0)
            for feed, columns in FEED_COLUMNS.items()
            for column in columns
        ],
        "feed STRING, column_name STRING, n BIGINT",
    )
    return aggregate_by(
        union_all([value_counts, zero_counts]),
        group_keys,
        row_count="sum(n)",
        missing_count="sum(IF(cell IS NULL, n, 0))",
        distinct_count="count(cell)",
        max_length="max(length(cell))",
        top_value=weighted_mode("cell", "n"),
        top_count="max(IF(cell IS NULL, 0, n))",
    )
