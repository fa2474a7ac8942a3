"""CSV ingestion jobs, mostly reading the raw records in ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.csv_text import join_record
from kinfold.functions.sql import literal
from kinfold.model import ALL_FEED_COLUMNS, FEED_COLUMNS, typed_schema
from kinfold.operators.cleaning import stage
from kinfold.operators.frames import with_columns, create_local_df, union_all
from kinfold.plans.resolve import publish_contacts
from kinfold.plans.staging import load_all_staging
from kinfold.rules import LITERAL, Preset
from kinfold.sources import csv_feeds, files
from kinfold.sources.csv_files import PUBLISHED_COLUMNS, read_contacts
from kinfold.sources.csv_lines import accepted_rows, classify_lines, rejected_lines
from kinfold.sources.dataset import csv_path, read_table, table_path
from kinfold.sources.scratch import materialize, output_folder
from kinfold.sources.tables import refresh_table


def _read_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_lines(read_table(spark, data_dir, "csv_lines"))


def _read_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_paths = {feed: csv_path(data_dir, feed) for feed in FEED_COLUMNS}
    existing_paths = [
        (path, feed) for feed, path in feed_paths.items() if files.exists(spark, path)
    ]
    if not existing_paths or files.exists(spark, table_path(data_dir, "csv_lines")):
        return csv_feeds.lines_of_table(read_table(spark, data_dir, "csv_lines"))
    return union_all(
        csv_feeds.lines_of_files(spark, path, feed) for path, feed in existing_paths
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line into its feed's columns, keeping values as raw strings."""
    return accepted_rows(_read_classified_lines(spark, data_dir))


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lines that cannot be loaded to ``quarantine``, with their rejection reasons."""
    rejected = rejected_lines(_read_classified_lines(spark, data_dir))
    return refresh_table(rejected, f"{output_folder(spark, out_dir)}/quarantine")


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Stage whole CSV files, rejecting any with an invalid header, bad quoting or extra fields.

    Reads the ``csv_lines`` table or, if it does not exist, the files in the ``<feed>_feed.csv``
    directories, using their paths as ``file_id``. A rejected file does not block the others,
    and a feed with no loaded files keeps its existing staging table.

    Returns the staged records and one metadata-only row per rejected file, with ``status``.
    """
    statuses, rows = csv_feeds.parse_files(
        _read_input_lines(spark, data_dir), multiline
    )
    loaded_feeds = (
        statuses.filter("status = 'loaded'").select("feed").distinct().collect()
    )
    staged = {
        feed: stage(
            rows.filter(f"feed = '{feed}'").select("file_id", *FEED_COLUMNS[feed]), feed
        )
        for (feed,) in loaded_feeds
    }
    staging_tables = load_all_staging(spark, staged, output_folder(spark, out_dir))
    report_parts = [
        statuses.filter("status <> 'loaded'"),
        create_local_df(spark, [], typed_schema(ALL_FEED_COLUMNS)),
        *(
            with_columns(table, feed=literal(feed), status="'loaded'")
            for feed, table in staging_tables.items()
        ),
    ]
    return union_all(report_parts)


def resolve_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: Preset = LITERAL,
) -> DataFrame:
    """Run the end-to-end pipeline from CSV input to CSV output, quarantining malformed lines.

    Reads back the files in ``<out_dir>/contacts`` and returns each record as ``line_text``.
    """
    out_dir = output_folder(spark, out_dir)
    classified = materialize(_read_classified_lines(spark, data_dir), "lines")
    refresh_table(rejected_lines(classified), f"{out_dir}/quarantine")
    rows = accepted_rows(classified)
    staged = {
        feed: stage(
            rows.filter(f"feed = {literal(feed)}").selectExpr(*columns), feed, preset
        )
        for feed, columns in FEED_COLUMNS.items()
    }
    staged = {feed: materialize(df, feed) for feed, df in staged.items()}
    publish_contacts(staged, f"{out_dir}/contacts", preset)
    return read_contacts(spark, f"{out_dir}/contacts").selectExpr(
        "CAST(contact_id AS BIGINT) AS contact_id",
        f"{join_record(PUBLISHED_COLUMNS)} AS line_text",
    )
