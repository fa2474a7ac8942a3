"""Load the current exports into cleaned, typed staging tables.

Missing-value tokens become null, missing names and negative phone numbers become ``N/A``, and
malformed dates and numbers become null. All other text is left unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import is_malformed
from kinfold.functions.sql import literal
from kinfold.model import DATE_COLUMNS, FEED_COLUMNS, NUMERIC_COLUMNS, Feeds
from kinfold.operators.cleaning import stage
from kinfold.operators.frames import union_feeds
from kinfold.session import run_concurrently
from kinfold.sources.dataset import feed_path, read_export
from kinfold.sources.scratch import output_folder
from kinfold.sources.tables import refresh_table, register_table, replace_view


class MalformedCellsError(ValueError):
    """Raised when a strict load finds malformed values. Reports the row count and one example."""

    def __init__(self, bad_rows: int, feed: str, column: str, text: str) -> None:
        super().__init__(
            f"malformed {feed}.{column}: {text!r} ({bad_rows} bad rows in all)"
        )
        self.bad_rows = bad_rows


def staging_path(out_dir: str, feed: str) -> str:
    """Return the path of a feed's staging table under ``out_dir``."""
    return f"{out_dir}/staging/{feed}"


def load_staging(staged: DataFrame, feed: str, out_dir: str | None) -> DataFrame:
    """Overwrite the table ``staging/<feed>`` and register it as the view ``<feed>_contacts``."""
    path = staging_path(output_folder(staged.sparkSession, out_dir), feed)
    return replace_view(refresh_table(staged, path), f"{feed}_contacts")


def load_all_staging(spark: SparkSession, staged: Feeds, out_dir: str) -> Feeds:
    """Run ``load_staging`` concurrently for the given feeds."""
    return run_concurrently(
        spark, lambda feed: load_staging(staged[feed], feed, out_dir), staged
    )


def raise_on_malformed(raw: Feeds) -> None:
    """Raise ``MalformedCellsError`` if any date or number is neither valid nor missing."""
    violations = {}
    for feed, df in raw.items():
        cases = (
            f"WHEN {is_malformed(column)} THEN array({literal(feed)}, {literal(column)}, {column})"
            for column in FEED_COLUMNS[feed]
            if column in DATE_COLUMNS + NUMERIC_COLUMNS
        )
        violations[feed] = df.selectExpr(f"CASE {' '.join(cases)} END AS offence")
    bad_row_count, example = (
        union_feeds(violations).selectExpr("count(offence)", "min(offence)").first()
    )
    if bad_row_count:
        raise MalformedCellsError(bad_row_count, *example)


def stage_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    out_dir: str | None = None,
    strict: bool = False,
    line_breaks: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Load a feed's current export into its staging table. A failed load keeps the existing data.

    Args:
        strict: Fail the load if a date or number is malformed.
        line_breaks: Whether to allow multiline CSV fields.
        table: Catalog name to register the staging table under, for use by other sessions.
    """
    out_dir = output_folder(spark, out_dir)
    raw = read_export(spark, feed_path(spark, data_dir, feed), feed, line_breaks)
    if strict:
        raise_on_malformed({feed: raw})
    staged = load_staging(stage(raw, feed), feed, out_dir)
    if table:
        register_table(spark, table, staging_path(out_dir, feed), staged.schema)
    return staged


def stage_crm_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    line_breaks: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Load the in-house CRM export into its staging table."""
    return stage_feed(spark, data_dir, "crm", out_dir, strict, line_breaks, table)


def stage_acme_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    line_breaks: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Load the third-party acme contacts and company attributes into their staging table."""
    return stage_feed(spark, data_dir, "acme", out_dir, strict, line_breaks, table)


def stage_rapid_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    line_breaks: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Load the rapid tracker's visitor events into their staging table."""
    return stage_feed(spark, data_dir, "rapid", out_dir, strict, line_breaks, table)
