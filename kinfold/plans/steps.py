"""Individual pipeline steps, for inspecting the effect of each rule on the data.

Each function returns the full table after that step, using the ``LITERAL`` preset.
"""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import coalesce_unknown
from kinfold.model import (
    ALL_FEED_COLUMNS,
    CONTACT_SORT_ORDER,
    DATE_COLUMNS,
    FEEDS,
    IDENTITY_COLUMNS,
)
from kinfold.operators import (
    cleaning,
    enrichment,
    linking,
    matching,
    numbering,
    resolution,
)
from kinfold.operators.frames import union_feeds
from kinfold.plans.staging import load_all_staging, staging_path
from kinfold.rules import EMAIL_RULE, SOURCE_PRIORITY
from kinfold.sources import csv_files, tables
from kinfold.sources.dataset import raw_feed, staged_feed, staged_feeds
from kinfold.sources.scratch import materialize, output_folder


def _load_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution.combine_feeds(staged_feeds(spark, data_dir))


def _load_combined_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution.combine_with_counts(staged_feeds(spark, data_dir))


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with missing-value tokens replaced by null."""
    raw = union_feeds({feed: raw_feed(spark, data_dir, feed) for feed in FEEDS})
    return cleaning.normalize_missing(raw, ALL_FEED_COLUMNS)


def scrub_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's phone number, with negative numbers replaced by ``N/A``."""
    scrubbed = cleaning.scrub_phone(normalize_missing(spark, data_dir))
    return scrubbed.selectExpr("feed", "record_id", "phone_number")


def default_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's name, with missing names replaced by ``N/A``."""
    filled = cleaning.fill_missing_name(normalize_missing(spark, data_dir))
    return filled.selectExpr("feed", "record_id", "name")


def parse_flag(spark: SparkSession, data_dir: str, lenient: bool = False) -> DataFrame:
    """Return each visitor event's raw do-not-call string and its parsed boolean value."""
    flags = raw_feed(spark, data_dir, "rapid").selectExpr(
        "record_id", "do_not_call AS flag_text", "do_not_call"
    )
    return cleaning.parse_flag(
        cleaning.normalize_missing(flags, ["do_not_call"]), lenient=lenient
    )


def conform_schema(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the dates and numbers of all raw records; ``strict`` fails on malformed values."""
    return union_feeds(
        {
            f: cleaning.conform_schema(raw_feed(spark, data_dir, f), f, strict)
            for f in FEEDS
        }
    )


def refresh_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite all three staging tables and return their rows."""
    staged = staged_feeds(spark, data_dir)
    return union_feeds(load_all_staging(spark, staged, output_folder(spark, out_dir)))


def read_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the staging tables, rebuilding only those that are missing or partially written."""
    out_dir = output_folder(spark, out_dir)
    feeds_to_load = [
        f
        for f in FEEDS
        if not tables.is_table_complete(spark, staging_path(out_dir, f))
    ]
    load_all_staging(spark, staged_feeds(spark, data_dir, feeds_to_load), out_dir)
    return union_feeds(
        {feed: spark.read.parquet(staging_path(out_dir, feed)) for feed in FEEDS}
    )


def replace_view(
    spark: SparkSession, data_dir: str, name: str = "staged_records"
) -> DataFrame:
    """Register the staged records of all feeds as a single SQL view."""
    return tables.replace_view(union_feeds(staged_feeds(spark, data_dir)), name)


def coalesce_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coalesced identity columns for each matched pair of acme and CRM records."""
    acme, crm = (
        staged_feed(spark, data_dir, feed).selectExpr(
            "record_id", f"record_id AS {feed}_id", *IDENTITY_COLUMNS
        )
        for feed in ("acme", "crm")
    )
    skewed_blocks = matching.find_skewed_blocks([acme, crm], EMAIL_RULE)
    merged = linking.coalesce_by_priority(
        matching.match_pairs(acme, crm, EMAIL_RULE, skewed_blocks)
    )
    return merged.selectExpr("acme_id", "crm_id", *IDENTITY_COLUMNS)


def fold_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked row's source record IDs, earliest creation date and latest update date."""
    linked = resolution.dedupe_and_link_feeds(staged_feeds(spark, data_dir))[-1]
    merged = linking.merge_source_dates(linked, SOURCE_PRIORITY)
    return merged.selectExpr(*(f"{feed}_id" for feed in SOURCE_PRIORITY), *DATE_COLUMNS)


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked row's dates as the ``MM/DD/YY`` strings used to compare recency."""
    return cleaning.format_dates(fold_dates(spark, data_dir))


def project_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the linked rows to the contact columns, followed by their source record IDs."""
    linked = resolution.dedupe_and_link_feeds(staged_feeds(spark, data_dir))[-1]
    id_columns = (f"{feed}_id" for feed in SOURCE_PRIORITY)
    return linking.project_contacts(
        linking.merge_source_dates(linked, SOURCE_PRIORITY), *id_columns
    )


def sort_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combined row with its ``position`` in the contact sort order."""
    combined = resolution.combine_with_counts(
        staged_feeds(spark, data_dir), every_row=True
    )
    return numbering.assign_ids_to_copies(combined, CONTACT_SORT_ORDER, "position")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined rows with nulls replaced by placeholders."""
    return cleaning.fill_defaults(_load_combined(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct company names used as enrichment keys, including ``N/A``."""
    company_names = _load_combined_with_counts(spark, data_dir).selectExpr(
        f"{coalesce_unknown('company_name')} AS company_name"
    )
    return company_names.distinct()


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate donor rows: combined rows with all four company attributes populated."""
    return enrichment.filter_complete_rows(fill_defaults(spark, data_dir))


def propagate_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined rows enriched with attributes from each company's donor row."""
    return resolution.enrich_combined(
        materialize(_load_combined(spark, data_dir), "combined")
    )


def merge_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the combined rows to one surviving record per name and phone."""
    return resolution.merge(_load_combined_with_counts(spark, data_dir)).drop("copies")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts with IDs assigned, without publishing them."""
    return resolution.resolve(_load_combined_with_counts(spark, data_dir))


def write_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the resolved contacts to ``contacts`` and read them back as raw strings."""
    folder = f"{output_folder(spark, out_dir)}/contacts"
    csv_files.write_contacts(assign_ids(spark, data_dir), folder)
    return csv_files.read_contacts(spark, folder)
