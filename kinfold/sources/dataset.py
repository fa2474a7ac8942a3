"""Readers for the input tables in a data directory, using explicit schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kinfold.model import FEEDS, Feeds, raw_schema
from kinfold.operators.cleaning import stage, add_comparison_keys
from kinfold.operators.frames import union_feeds
from kinfold.rules import LITERAL, Preset
from kinfold.sources import files
from kinfold.sources.csv_feeds import read_feed_files

# Maps each data steward review table to the two feeds whose records it compares.
REVIEWED_FEEDS = {
    "pair_reviews": ("rapid", "crm"),
    "acme_crm_reviews": ("acme", "crm"),
    "acme_rapid_reviews": ("acme", "rapid"),
}

SCHEMAS = {
    **{f"{feed}_feed": f"record_id BIGINT, {raw_schema(feed)}" for feed in FEEDS},
    **{f"{feed}_snapshots": f"version_id BIGINT, {raw_schema(feed)}" for feed in FEEDS},
    "feed_versions": (
        "version_id BIGINT, feed STRING, modified_at TIMESTAMP_NTZ, observed_at TIMESTAMP_NTZ"
    ),
    "csv_lines": "file_id BIGINT, feed STRING, line_no BIGINT, line_text STRING",
    **{
        table: f"review_id BIGINT, {left}_id BIGINT, {right}_id BIGINT, "
        "reviewed_at TIMESTAMP_NTZ, same_person BOOLEAN"
        for table, (left, right) in REVIEWED_FEEDS.items()
    },
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def csv_path(data_dir: str, feed: str) -> str:
    """Return the path of a feed's CSV export, which may be a single file or a directory."""
    return f"{data_dir}/{feed}_feed.csv"


def feed_path(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Return the path of a feed's current Parquet export, falling back to ``<feed>_feed.csv``."""
    parquet_path = table_path(data_dir, f"{feed}_feed")
    return (
        parquet_path if files.exists(spark, parquet_path) else csv_path(data_dir, feed)
    )


def read_export(
    spark: SparkSession, path: str, feed: str, multiline: bool = True
) -> DataFrame:
    """Read a feed export as ``record_id`` plus raw string columns.

    A path ending in ``.parquet`` is read as a table that already has record IDs. Any other path
    is read as CSV files with headers; see ``read_feed_files``.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS[f"{feed}_feed"]).parquet(path)
    return read_feed_files(spark, path, feed, multiline)


def raw_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's current export without cleaning it."""
    return read_export(spark, feed_path(spark, data_dir, feed), feed)


def staged_feed(
    spark: SparkSession, data_dir: str, feed: str, preset: Preset = LITERAL
) -> DataFrame:
    """Read a feed's current export, then clean and cast its columns."""
    return stage(raw_feed(spark, data_dir, feed), feed, preset)


def staged_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[str] = FEEDS,
    preset: Preset = LITERAL,
) -> Feeds:
    """Read and stage the current export of each given feed."""
    return {feed: staged_feed(spark, data_dir, feed, preset) for feed in feeds}


def keyed_records(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[str] = FEEDS,
    preset: Preset = LITERAL,
) -> DataFrame:
    """Union the staged feeds and add comparison keys."""
    return add_comparison_keys(
        union_feeds(staged_feeds(spark, data_dir, feeds, preset))
    )
