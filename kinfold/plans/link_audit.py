"""Audit reports for the deduplication and record linkage steps.

The count-based reports never materialize the linked rows of a skewed block, so they stay cheap
even for the high-frequency emails that they are meant to identify.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import known, coalesce_unknown
from kinfold.functions.sql import array_literal, comma_join, literal
from kinfold.model import (
    CONTACT_KEY,
    DETAIL_COLUMNS,
    FEEDS,
    IDENTITY_COLUMNS,
    VISITOR_KEY,
    Feeds,
)
from kinfold.operators import linking, matching, resolution
from kinfold.operators.folding import cast_count, link_with_counts, link_members
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.operators.match_counts import count_pairs
from kinfold.operators.numbering import assign_ids
from kinfold.operators.skew import lookup_join, skew_join
from kinfold.rules import EMAIL_RULE, SOURCE_PRIORITY
from kinfold.sources.dataset import staged_feed, staged_feeds
from kinfold.sources.scratch import materialize, output_folder
from kinfold.sources.tables import refresh_table

# Each flag is true if the linked row includes a record from that feed, and null otherwise.
FEED_FLAGS = tuple(f"in_{feed}" for feed in SOURCE_PRIORITY)

# Diagnostic codes for how closely a crm record matches the rapid feed, strongest match first.
MATCH_DIAGNOSTICS = (
    "matched",
    "company_differs",
    "name_differs",
    "dropped_as_duplicate",
    "email_spelling",
)


def _prepare_flagged_sources(staged: Feeds) -> tuple[Feeds, DataFrame | None]:
    """Return the linking inputs, each with its feed flag added, and their skewed blocks."""
    sources, skewed_blocks = resolution.prepare_link_sources(staged)
    return {
        feed: with_columns(df, **{f"in_{feed}": "TRUE"}) for feed, df in sources.items()
    }, skewed_blocks


def _members(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    sources, skewed_blocks = _prepare_flagged_sources(staged_feeds(spark, data_dir))
    return link_members(sources, EMAIL_RULE, skewed_blocks, columns)


def _members_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``link_members`` by email and feed flags.

    ``leads`` counts each linked row once, attributing it to its highest-priority record.
    """
    priority_cases = " ".join(
        f"WHEN in_{feed} THEN {literal(feed)}" for feed in SOURCE_PRIORITY
    )
    members = _members(spark, data_dir, "email_address", *FEED_FLAGS)
    return with_columns(
        members, leads=f"IF(feed = CASE {priority_cases} END, copies, 0)"
    )


def _count_aggregates() -> dict[str, str]:
    """Build aggregates that count linked rows and records per feed, given one row per record."""
    record_counts = {
        f"{feed}_records": f"count_if(feed = {literal(feed)})"
        for feed in SOURCE_PRIORITY
    }
    return {"linked_rows": cast_count("sum(leads)"), **record_counts}


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked rows, records and distinct emails for each combination of feeds."""
    members = with_columns(
        _members_by_email(spark, data_dir),
        **{flag: f"{flag} IS TRUE" for flag in FEED_FLAGS},
    )
    return aggregate_by(
        members,
        FEED_FLAGS,
        **_count_aggregates(),
        emails="count(DISTINCT email_address)",
    )


def match_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses where many-to-many matching fans a record out to multiple rows."""
    record_counts = aggregate_by(
        _members_by_email(spark, data_dir).filter("email_address IS NOT NULL"),
        ["email_address", "feed", "record_id"],
        leads="sum(leads)",
        copies="sum(copies)",
    )
    emails = aggregate_by(
        record_counts,
        ["email_address"],
        **_count_aggregates(),
        max_copies=cast_count("max(copies)"),
    )
    return emails.filter("max_copies > 1")


def forecast_match_pairs(
    spark: SparkSession, data_dir: str, min_pairs: int = 10
) -> DataFrame:
    """Count the cross-feed matching pairs for each email without materializing them.

    Output size is a lower bound on the cost of linking. Run this on a new feed first to find the
    shared mailboxes and placeholder values that should be cleared. Returns emails with at least
    ``min_pairs`` pairs.
    """
    staged = staged_feeds(spark, data_dir)
    pair_counts = union_all(
        count_pairs(staged[left], staged[right], EMAIL_RULE).selectExpr(
            f"{literal(left)} AS left_feed", f"{literal(right)} AS right_feed", "*"
        )
        for left, right in combinations(sorted(FEEDS), 2)
    )
    return pair_counts.filter(f"pairs >= {min_pairs}")


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the input, matched and output row counts of each stage."""
    staged = staged_feeds(spark, data_dir)
    sources, skewed_blocks = _prepare_flagged_sources(staged)
    rapid_crm_sources = {feed: sources[feed] for feed in ("rapid", "crm")}
    rapid_crm_links = link_with_counts(
        rapid_crm_sources, EMAIL_RULE, skewed_blocks, ["in_rapid", "in_crm"]
    )
    three_feed_links = link_with_counts(
        sources, EMAIL_RULE, skewed_blocks, [*CONTACT_KEY, *FEED_FLAGS]
    )
    contacts = aggregate_by(
        with_columns(three_feed_links, phone_number=coalesce_unknown("phone_number")),
        CONTACT_KEY,
        combined_rows="sum(copies)",
        combined_pairs="sum(IF(in_acme AND (in_rapid OR in_crm), copies, 0))",
    )
    stage_counts = union_all(
        [
            *(staged[feed].selectExpr(f"1L AS {feed}_rows") for feed in FEEDS),
            sources["rapid"].selectExpr("1L AS rapid_kept"),
            rapid_crm_links.selectExpr(
                "copies AS linked_rows",
                "IF(in_rapid AND in_crm, copies, 0) AS linked_pairs",
            ),
            contacts.selectExpr("combined_rows", "combined_pairs", "1L AS contacts"),
        ]
    )
    total_exprs = {
        column: cast_count(f"coalesce(sum({column}), 0)")
        for column in stage_counts.columns
    }
    return aggregate_by(stage_counts, [], **total_exprs)


def contact_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a crosswalk from source records to their merged contacts to the ``lineage`` table.

    Contacts are unique by name and phone and are numbered in that order, so their ids can be
    derived from the linked keys alone.
    """
    contributions = aggregate_by(
        with_columns(
            _members(spark, data_dir, *CONTACT_KEY),
            phone_number=coalesce_unknown("phone_number"),
        ),
        ["feed", "record_id", *CONTACT_KEY],
        linked_rows=cast_count("sum(copies)"),
    )
    contributions = materialize(contributions, "shares")
    contacts = assign_ids(
        contributions.selectExpr(*CONTACT_KEY).distinct(), CONTACT_KEY
    )
    crosswalk = lookup_join(contributions, contacts, CONTACT_KEY, "inner").selectExpr(
        "feed", "record_id", "contact_id", "linked_rows"
    )
    return refresh_table(crosswalk, f"{output_folder(spark, out_dir)}/lineage")


def _find_conflicts(sources: Feeds, skewed_blocks: DataFrame | None) -> DataFrame:
    prefixed_sources = {
        feed: with_columns(
            linking.prefix_source_columns(df, feed),
            **{f"{feed}_{c}": c for c in DETAIL_COLUMNS},
        )
        for feed, df in sources.items()
    }
    value_columns = [f"{feed}_value" for feed in SOURCE_PRIORITY]
    stack_args = comma_join(
        comma_join(
            [literal(field), *(f"{feed}_{field}" for feed in SOURCE_PRIORITY), field]
        )
        for field in DETAIL_COLUMNS
    )
    unpivoted = linking.link_steps(prefixed_sources, EMAIL_RULE, skewed_blocks)[
        -1
    ].selectExpr(
        *(f"{feed}_id" for feed in SOURCE_PRIORITY),
        f"stack({len(DETAIL_COLUMNS)}, {stack_args}) AS (field, {comma_join(value_columns)}, chosen_value)",
    )
    known_values = comma_join(map(known, value_columns))
    return unpivoted.filter(f"least({known_values}) <> greatest({known_values})")


def _find_skewed_conflicts(sources: Feeds, skewed_blocks: DataFrame) -> DataFrame:
    """Run ``_find_conflicts`` on one record per identity, then expand to all of its duplicates."""
    representatives = {
        feed: materialize(
            aggregate_by(df, IDENTITY_COLUMNS, record_id="min(record_id)"), "identities"
        )
        for feed, df in sources.items()
    }
    conflicts = _find_conflicts(representatives, skewed_blocks)
    for feed, df in sources.items():
        id_column = f"{feed}_id"
        representative_ids = representatives[feed].withColumnRenamed(
            "record_id", id_column
        )
        id_map = lookup_join(
            df, representative_ids, IDENTITY_COLUMNS, null_safe=True
        ).select(id_column, "record_id")
        conflicts = materialize(conflicts, "conflicts")
        with_id, without_id = (
            conflicts.filter(f"{id_column} IS {null_check}")
            for null_check in ("NOT NULL", "NULL")
        )
        expanded = skew_join(
            with_id, id_map, id_column, comma_join(with_id.columns), "record_id"
        )
        conflicts = union_all(
            [
                without_id,
                with_columns(expanded, **{id_column: "record_id"}).drop("record_id"),
            ]
        )
    return conflicts


def field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting fields in linked records, with the value selected by source priority."""
    sources, skewed_blocks = resolution.prepare_link_sources(
        staged_feeds(spark, data_dir)
    )
    regular_sources, skewed_sources = linking.split_sources_by_skew(
        sources, EMAIL_RULE, skewed_blocks
    )
    conflicts = _find_conflicts(regular_sources, None)
    return (
        conflicts.unionByName(_find_skewed_conflicts(skewed_sources, skewed_blocks))
        if skewed_sources
        else conflicts
    )


def dropped_rapid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rapid records dropped by deduplication, with a reason and a lost-email flag."""
    rapid = staged_feed(spark, data_dir, "rapid")
    # Bitwise NOT reverses the sort order of an id and, unlike negation, cannot overflow.
    latest_per_visitor = aggregate_by(
        rapid.filter("ip_address IS NOT NULL AND updated_at IS NOT NULL"),
        VISITOR_KEY,
        last_updated="max(updated_at)",
        kept_id="max_by(record_id, struct(updated_at, ~record_id))",
    )
    dedup_outcomes = lookup_join(rapid, latest_per_visitor, VISITOR_KEY).selectExpr(
        "record_id",
        "email_address",
        "kept_id",
        """CASE WHEN ip_address IS NULL THEN 'no_ip'
                WHEN last_updated IS NULL THEN 'undated_group'
                WHEN NOT updated_at <=> last_updated THEN 'superseded'
           END AS reason""",
    )
    dedup_outcomes = materialize(dedup_outcomes, "fates")
    retained_emails = aggregate_by(
        dedup_outcomes.filter("reason IS NULL"), ["email_address"], kept="count(*)"
    )
    return lookup_join(
        dedup_outcomes.filter("reason IS NOT NULL"), retained_emails, ["email_address"]
    ).selectExpr(
        "record_id",
        "reason",
        "kept_id",
        "email_address IS NOT NULL AND kept IS NULL AS email_lost",
    )


def _build_diagnostic_keys(
    linkable_records: DataFrame, all_records: DataFrame, side: matching.Side
) -> DataFrame:
    """Return one row per record and diagnostic key.

    Each row has its ``rank`` in ``MATCH_DIAGNOSTICS`` and either a ``match_key`` or an ``email``.
    """
    company_key_options = [(), *((column,) for column in EMAIL_RULE.any_equal)]
    match_keys = matching.with_match_keys(
        linkable_records, EMAIL_RULE, side, company_key_options
    )
    has_company = (
        "coalesce(match_key.company_name, match_key.company_domain) IS NOT NULL"
    )
    email_variants_expr = """stack(2, 'dropped_as_duplicate', email_address,
                            'email_spelling', lower(trim(email_address))) AS (clue, email)"""
    diagnostic_keys = union_all(
        [
            with_columns(
                match_keys, clue=f"IF({has_company}, 'matched', 'company_differs')"
            ),
            with_columns(
                linkable_records, clue="'name_differs'", email="email_address"
            ),
            all_records.selectExpr("record_id", email_variants_expr),
        ]
    )
    return diagnostic_keys.filter(
        "match_key IS NOT NULL OR email IS NOT NULL"
    ).selectExpr(
        "record_id",
        f"array_position({array_literal(MATCH_DIAGNOSTICS)}, clue) - 1 AS rank",
        "match_key",
        "email",
    )


def unmatched_crm_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clause of the match rule failed for each crm record without a rapid match.

    Both feeds get progressively looser join keys, from the full rule down to a normalized email.
    The strictest key on which a crm record matches rapid determines its reason.
    """
    crm, rapid = (staged_feed(spark, data_dir, feed) for feed in ("crm", "rapid"))
    latest = resolution.dedupe_sightings(rapid).selectExpr(
        "record_id", *EMAIL_RULE.columns
    )
    rapid_keys = (
        _build_diagnostic_keys(materialize(latest, "latest"), rapid, "left")
        .drop("record_id")
        .distinct()
    )
    matches = lookup_join(
        _build_diagnostic_keys(crm, crm, "right"),
        rapid_keys,
        rapid_keys.columns,
        "inner",
        null_safe=True,
    )
    best_matches = aggregate_by(
        matches, ["record_id"], clue=f"{array_literal(MATCH_DIAGNOSTICS)}[min(rank)]"
    )
    reasons = crm.join(best_matches, "record_id", "left").selectExpr(
        "record_id",
        "email_address",
        "coalesce(clue, IF(email_address IS NULL, 'no_email', 'not_in_rapid')) AS reason",
    )
    return reasons.filter("reason <> 'matched'")
