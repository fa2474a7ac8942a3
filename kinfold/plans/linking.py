"""Jobs that deduplicate within a feed and link records across feeds using exact match rules."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import is_known
from kinfold.functions.sql import literal
from kinfold.model import (
    COMPANY_ATTRIBUTE_COLUMNS,
    CONTACT_KEY,
    DATE_COLUMNS,
    DETAIL_COLUMNS,
    IDENTITY_COLUMNS,
    VISIT_COLUMNS,
)
from kinfold.operators import dedup, matching, resolution
from kinfold.operators.assignment import greedy_assignment
from kinfold.operators.frames import aggregate_by, union_all
from kinfold.operators.linking import merge_source_dates, project_contacts
from kinfold.operators.skew import lookup_join
from kinfold.rules import CORRECTED, EMAIL_RULE, NAME_RULE, SOURCE_PRIORITY, MatchRule
from kinfold.sources.dataset import staged_feed, staged_feeds
from kinfold.sources.tables import replace_view


def record_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sighting count and date range for each visitor, keyed by name and IP address."""
    return dedup.record_lifespan(staged_feed(spark, data_dir, "rapid"))


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each visitor's latest sightings and publish them as the view ``rapid_latest``."""
    latest = resolution.dedupe_sightings(staged_feed(spark, data_dir, "rapid"))
    projected = latest.selectExpr(
        "record_id", *IDENTITY_COLUMNS, *VISIT_COLUMNS, *DATE_COLUMNS
    )
    return replace_view(projected, "rapid_latest")


def crm_merge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate crm records superseded by a newer record with the same name and phone.

    ``email_lost`` flags duplicates with an email address that the surviving record lacks.
    """
    crm = staged_feed(spark, data_dir, "crm").filter(dedup.has_known_key(CONTACT_KEY))
    groups = aggregate_by(
        crm,
        CONTACT_KEY,
        survivor="max(struct(updated_at, record_id, email_address))",
        group_size="count(*)",
    )
    duplicates = lookup_join(crm, groups.filter("group_size > 1"), CONTACT_KEY, "inner")
    return duplicates.filter("record_id <> survivor.record_id").selectExpr(
        "record_id",
        "survivor.record_id AS survivor_id",
        *CONTACT_KEY,
        "group_size",
        "email_address IS NOT NULL AND NOT email_address <=> survivor.email_address AS email_lost",
    )


def match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all cross-feed record pairs that satisfy the email rule, and how each pair matched."""
    staged = staged_feeds(spark, data_dir)
    skewed_blocks = matching.find_skewed_blocks(staged.values(), EMAIL_RULE)
    same_company_name = "left_company_name = right_company_name"
    same_domain = "left_company_domain = right_company_domain"
    both_names_known = f"{is_known('left_name')} AND {is_known('right_name')}"
    return union_all(
        matching.match_pairs(
            staged[left], staged[right], EMAIL_RULE, skewed_blocks
        ).selectExpr(
            f"{literal(left)} AS left_feed",
            "left_record_id AS left_id",
            f"{literal(right)} AS right_feed",
            "right_record_id AS right_id",
            "left_email_address AS email_address",
            f"IF({both_names_known}, 'equal', 'unknown') AS name_match",
            f"IF({same_company_name}, IF({same_domain}, 'both', 'name'), 'domain') AS company_match",
        )
        for left, right in combinations(sorted(staged), 2)
    )


def assign_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily pair each acme record with at most one matching crm record, best score first."""
    staged = staged_feeds(spark, data_dir, ("acme", "crm"))
    assignments = greedy_assignment(
        staged["acme"], staged["crm"], EMAIL_RULE, DETAIL_COLUMNS
    )
    return assignments.toDF("acme_id", "crm_id", "score")


def _with_provenance(linked: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Select the source ids, merged columns, feed-specific columns and source dates."""
    columns_by_feed = {
        "acme": COMPANY_ATTRIBUTE_COLUMNS,
        "rapid": VISIT_COLUMNS,
        "crm": ("favorite_color",),
    }
    return linked.selectExpr(
        *(f"{feed}_id" for feed in feeds),
        *IDENTITY_COLUMNS,
        *(column for feed in feeds for column in columns_by_feed[feed]),
        *(f"{feed}_{event}" for feed in feeds for event in ("created", "updated")),
    )


def link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the latest rapid records to crm, keeping unmatched rows, ids and both feeds' dates."""
    feeds = ("rapid", "crm")
    (linked,) = resolution.dedupe_and_link_feeds(
        staged_feeds(spark, data_dir, feeds), priority=feeds
    )
    return _with_provenance(linked, feeds)


def link_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link acme to the merged rapid and crm rows, keeping the source record ids of each row."""
    linked = resolution.dedupe_and_link_feeds(staged_feeds(spark, data_dir))[-1]
    return _with_provenance(linked, SOURCE_PRIORITY)


def combine_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the three feeds by email, name and company into one table, keeping unmatched rows.

    Publishes the views ``rapid_crm_links``, ``three_feed_links`` and ``combined_contacts``.
    """
    rapid_crm_links, three_feed_links = resolution.dedupe_and_link_feeds(
        staged_feeds(spark, data_dir)
    )
    replace_view(_with_provenance(rapid_crm_links, ("rapid", "crm")), "rapid_crm_links")
    linked = replace_view(
        _with_provenance(three_feed_links, SOURCE_PRIORITY), "three_feed_links"
    )
    return replace_view(
        project_contacts(merge_source_dates(linked, SOURCE_PRIORITY)),
        "combined_contacts",
    )


def combine_contacts_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the feeds without losing sightings, opt-outs, or real values masked by ``N/A``."""
    staged = staged_feeds(spark, data_dir, preset=CORRECTED)
    return replace_view(
        resolution.combine_feeds(staged, CORRECTED), "combined_contacts_corrected"
    )


def combine_contacts_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the feeds ignoring case and trailing spaces, as many SQL databases do."""
    rule = replace(EMAIL_RULE, ignore_case=True)
    return resolution.combine_feeds(staged_feeds(spark, data_dir), rule=rule)


def combine_contacts_custom_rule(
    spark: SparkSession,
    data_dir: str,
    rule: MatchRule = NAME_RULE,
    priority: Sequence[str] = ("crm", "acme", "rapid"),
) -> DataFrame:
    """Combine the feeds using a custom match rule and source priority.

    The default rule matches on name plus either email or phone.
    """
    if sorted(priority) != sorted(SOURCE_PRIORITY):
        raise ValueError(
            f"priority must list each of {SOURCE_PRIORITY} once, got {priority}"
        )
    if not set(rule.columns) <= set(IDENTITY_COLUMNS):
        raise ValueError(
            f"a rule can only use columns that all feeds have: {IDENTITY_COLUMNS}"
        )
    return resolution.combine_feeds(
        staged_feeds(spark, data_dir), rule=rule, priority=priority
    )
