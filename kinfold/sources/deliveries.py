"""Readers for versioned feeds, where each version is a full snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.sql import is_in
from kinfold.model import FEEDS, Feeds
from kinfold.operators.cleaning import stage
from kinfold.operators.frames import aggregate_by
from kinfold.rules import LITERAL, Preset
from kinfold.sources.dataset import read_table

# Versions are ordered by file modification time, regardless of arrival order.
VERSION_ORDER = "modified_at, version_id"


def newest_versions(
    versions: DataFrame, observed_before: date | None = None
) -> dict[str, int]:
    """Return the latest version ID for each feed that has one, optionally as of a given date."""
    versions = versions.filter(is_in("feed", FEEDS))
    if observed_before:
        versions = versions.filter(f"observed_at < TIMESTAMP_NTZ '{observed_before}'")
    latest = aggregate_by(
        versions, ["feed"], version_id=f"max(struct({VERSION_ORDER})).version_id"
    )
    return dict(latest.collect())


def raw_versions(
    spark: SparkSession, data_dir: str, version_ids: dict[str, int]
) -> Feeds:
    """Read the given raw snapshot of each feed. Feeds missing from ``version_ids`` are empty."""
    raw_feeds = {}
    for feed in FEEDS:
        predicate = (
            f"version_id = {version_ids[feed]}" if feed in version_ids else "FALSE"
        )
        snapshots = read_table(spark, data_dir, f"{feed}_snapshots")
        raw_feeds[feed] = snapshots.filter(predicate).drop("version_id")
    return raw_feeds


def staged_versions(
    spark: SparkSession,
    data_dir: str,
    version_ids: dict[str, int],
    preset: Preset = LITERAL,
) -> Feeds:
    """Read snapshots with ``raw_versions``, then clean and cast their columns."""
    raw_feeds = raw_versions(spark, data_dir, version_ids)
    return {feed: stage(df, feed, preset) for feed, df in raw_feeds.items()}


def staged_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date | None = None,
    preset: Preset = LITERAL,
) -> Feeds:
    """Return the staged feeds at the start of ``as_of_date``, defaulting to the latest versions."""
    version_ids = newest_versions(
        read_table(spark, data_dir, "feed_versions"), as_of_date
    )
    return staged_versions(spark, data_dir, version_ids, preset)
