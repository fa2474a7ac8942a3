"""End-to-end entity resolution: from three raw feeds to one published contact table with IDs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kinfold.model import FEEDS, Feeds
from kinfold.operators import resolution
from kinfold.operators.cleaning import stage
from kinfold.plans.staging import load_all_staging, raise_on_malformed
from kinfold.rules import CORRECTED, LITERAL, Preset
from kinfold.sources.csv_files import write_contacts
from kinfold.sources.dataset import feed_path, read_export
from kinfold.sources.scratch import output_folder
from kinfold.sources.tables import replace_view


def publish_contacts(staged: Feeds, folder: str, preset: Preset = LITERAL) -> DataFrame:
    """Resolve staged feeds, overwrite the CSV files in ``folder`` and return the contacts."""
    contacts = resolution.resolve(
        resolution.combine_with_counts(staged, preset), preset
    )
    write_contacts(contacts, folder)
    return contacts


def run_resolution(
    spark: SparkSession,
    inputs: Mapping[str, str],
    out_dir: str,
    preset: Preset = CORRECTED,
    line_breaks: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Clean, deduplicate and link the feeds, propagate company attributes and publish contacts.

    Overwrites the tables under ``<out_dir>/staging`` and the CSV files in ``<out_dir>/contacts``,
    and registers the views ``rapid_latest`` and ``combined_contacts``. Every output is rebuilt
    from the inputs, so an interrupted run is safe to retry.

    Args:
        inputs: The path of each feed, either a ``.parquet`` table or CSV files with headers.
        line_breaks: Whether to allow multiline CSV fields. Disabling this speeds up reads.
        strict: Fail before overwriting any output if a date or number is malformed.
    """
    raw = {feed: read_export(spark, inputs[feed], feed, line_breaks) for feed in FEEDS}
    return resolve_feeds(spark, raw, out_dir, preset, strict)


def resolve_feeds(
    spark: SparkSession, raw: Feeds, out_dir: str, preset: Preset, strict: bool = False
) -> DataFrame:
    """Run the ``run_resolution`` pipeline on feeds already read as string columns."""
    if strict:
        raise_on_malformed(raw)
    cleaned = {feed: stage(df, feed, preset) for feed, df in raw.items()}
    staged = load_all_staging(spark, cleaned, out_dir)
    sources, skewed_blocks = resolution.prepare_link_sources(staged, preset)
    combined = resolution.combine_prepared_with_counts(sources, skewed_blocks, preset)
    all_rows = (
        combined
        if skewed_blocks is None
        else resolution.combine_feeds_lazily(sources, preset)
    )
    replace_view(sources["rapid"], "rapid_latest")
    replace_view(all_rows.drop("copies"), "combined_contacts")
    contacts = resolution.resolve(combined, preset)
    write_contacts(contacts, f"{out_dir}/contacts")
    return contacts


def resolve_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: Preset = LITERAL,
    strict: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Merge the three feeds into one row per name and phone, assign IDs and publish as CSV."""
    inputs = {feed: feed_path(spark, data_dir, feed) for feed in FEEDS}
    return run_resolution(
        spark, inputs, output_folder(spark, out_dir), preset, line_breaks, strict
    )


def resolve_contacts_corrected(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Merge the three feeds using the ``CORRECTED`` preset.

    Compares dates chronologically, never merges on unknown keys and preserves known attributes.
    """
    return resolve_contacts(spark, data_dir, out_dir, CORRECTED, strict, line_breaks)
