"""Audit reports on the results, risks and data loss of merging contacts by name and phone."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import format_date, coalesce_unknown
from kinfold.functions.sql import comma_join, present
from kinfold.model import CONTACT_COLUMNS, CONTACT_KEY
from kinfold.operators import resolution
from kinfold.operators.cleaning import add_comparison_keys
from kinfold.operators.dedup import has_known_key
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.operators.skew import lookup_join
from kinfold.rules import LITERAL_WITH_LENIENT_FLAGS, LITERAL, PRESETS, Preset
from kinfold.session import run_concurrently
from kinfold.sources.dataset import staged_feed, staged_feeds


def _load_combined_with_counts(
    spark: SparkSession, data_dir: str, preset: Preset = LITERAL
) -> DataFrame:
    return resolution.combine_with_counts(
        staged_feeds(spark, data_dir, preset=preset), preset
    )


def _aggregate_per_contact(combined: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate the combined rows that merge into each contact."""
    keyed = with_columns(combined, phone_number=coalesce_unknown("phone_number"))
    return aggregate_by(keyed, CONTACT_KEY, row_count="sum(copies)", **aggregates)


def group_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's earliest created date and latest updated date.

    ``stale_survivor`` flags contacts where sorting month-first date strings picks the wrong date.
    """
    bounds = _aggregate_per_contact(
        _load_combined_with_counts(spark, data_dir),
        first_created="min(created_at)",
        last_updated="max(updated_at)",
        greatest_text=f"max({format_date('updated_at')})",
    )
    return with_columns(
        bounds,
        first_created_text=format_date("first_created"),
        last_updated_text=format_date("last_updated"),
        stale_survivor=f"NOT greatest_text <=> {format_date('last_updated')}",
    ).drop("greatest_text")


def risky_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contacts merged from rows with different emails, which may be different people."""
    combined = _load_combined_with_counts(spark, data_dir)
    contact_stats = _aggregate_per_contact(
        combined,
        email_count="count(DISTINCT email_address)",
        domain_count="count(DISTINCT company_domain)",
    )
    multi_email_contacts = resolution.resolve(combined).join(
        contact_stats.filter("email_count > 1"), list(CONTACT_KEY)
    )
    return multi_email_contacts.selectExpr(
        "contact_id",
        *contact_stats.columns,
        f"NOT {has_known_key(CONTACT_KEY)} AS unknown_key",
        "email_address AS kept_email",
    )


def leftover_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate contacts that remain after merging because of name or phone variations."""
    group_keys = ("name_key", "email_key")
    contacts = add_comparison_keys(
        resolution.resolve(_load_combined_with_counts(spark, data_dir))
    )
    groups = aggregate_by(
        contacts.filter(present(*group_keys)),
        group_keys,
        contacts="count(*)",
        first_contact_id="min(contact_id)",
        name_count="count(DISTINCT name)",
        phone_count="count(DISTINCT phone_number)",
    )
    return groups.filter("contacts > 1")


def lost_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts published as callable despite a do-not-call request for their email."""
    rapid = staged_feed(spark, data_dir, "rapid", LITERAL_WITH_LENIENT_FLAGS)
    opt_outs = aggregate_by(
        rapid.filter("do_not_call"),
        ["email_address"],
        requests="count(*)",
        last_requested="max(updated_at)",
    )
    callable_contacts = resolution.resolve(
        _load_combined_with_counts(spark, data_dir)
    ).filter("NOT do_not_call")
    return lookup_join(
        callable_contacts, opt_outs, ["email_address"], "inner"
    ).selectExpr(
        "contact_id",
        "name",
        "email_address",
        "phone_number",
        "requests",
        "last_requested",
    )


def compare_rule_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the emails whose published contacts change under the corrected preset.

    Ids and intent signals are excluded from the comparison because they always differ. Each
    email's contacts are compared by a 128-bit hash, which is far cheaper to shuffle than full rows.
    """
    report_columns = ["email_address", "do_not_call"]
    hash_columns = [
        column
        for column in CONTACT_COLUMNS
        if column not in (*report_columns, "intent_signals")
    ]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = [f"{column} IS NULL, {column}" for column in hash_columns]
    hash_exprs = {
        "high": f"xxhash64(1, {comma_join(hash_args)})",
        "low": f"xxhash64(2, {comma_join(hash_args[::-1])})",
    }
    comparison_columns = [*report_columns, *hash_exprs]

    def merge_and_hash(name: str) -> DataFrame:
        contacts = resolution.merge(
            _load_combined_with_counts(spark, data_dir, PRESETS[name]), PRESETS[name]
        )
        return with_columns(contacts, **hash_exprs).selectExpr(
            *comparison_columns, f"copies AS {name}_rows"
        )

    preset_results = union_all(
        run_concurrently(spark, merge_and_hash, PRESETS).values()
    )
    total_exprs = {f"{name}_rows": f"coalesce(sum({name}_rows), 0)" for name in PRESETS}
    email_stats = aggregate_by(
        aggregate_by(preset_results, comparison_columns, **total_exprs),
        ["email_address"],
        **total_exprs,
        differs="bool_or(literal_rows <> corrected_rows)",
        opted_out_before="bool_or(do_not_call AND literal_rows > 0)",
        opted_out_after="bool_or(do_not_call AND corrected_rows > 0)",
    )
    return email_stats.filter("differs").selectExpr(
        "email_address",
        *total_exprs,
        """CASE WHEN corrected_rows = 0 THEN 'only_literal'
                WHEN literal_rows = 0 THEN 'only_corrected'
                ELSE 'differs'
           END AS change""",
        "opted_out_after AND NOT opted_out_before AS opt_out_gained",
    )
