"""Jobs over feed version history: quality gates, change logs, backfills and incremental updates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import is_malformed
from kinfold.functions.sql import any_of, comma_join, literal
from kinfold.model import (
    ALL_FEED_COLUMNS,
    CONTACT_COLUMNS,
    DATE_COLUMNS,
    FEED_COLUMNS,
    NUMERIC_COLUMNS,
)
from kinfold.operators import resolution
from kinfold.operators.cleaning import stage
from kinfold.operators.frames import with_columns, union_feeds, aggregate_by, union_all
from kinfold.operators.maintenance import CombinedTable, ContactMaster
from kinfold.operators.skew import lookup_join
from kinfold.plans.resolve import publish_contacts
from kinfold.plans.staging import load_all_staging
from kinfold.session import run_concurrently
from kinfold.sources.dataset import read_table
from kinfold.sources.deliveries import (
    VERSION_ORDER,
    newest_versions,
    staged_as_of,
    staged_versions,
)
from kinfold.sources.scratch import output_folder
from kinfold.sources.tables import refresh_table

BACKFILL_DAYS = (date(2025, 1, 10), date(2025, 1, 16), date(2025, 1, 26))
FIRST_LOAD_DAY = date(2025, 1, 20)

TRACKED_COLUMNS = ("name", "phone_number", "title", "company_name")

_VERSION_KEY = ["feed", "version_id"]
# This window runs over version metadata, so its partitions hold only one row per delivered file.
_VERSION_WINDOW = f"(PARTITION BY feed ORDER BY {VERSION_ORDER})"


def gate_feed_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reject versions with malformed values and stage each feed's latest valid version.

    A valid version is ``stale`` if a newer valid one arrived before it, otherwise ``loaded``. The
    statuses are written to ``version_gate`` before any staging table is modified.
    """
    out_dir = output_folder(spark, out_dir)
    counts = {}
    for feed, columns in FEED_COLUMNS.items():
        malformed = any_of(
            is_malformed(column)
            for column in columns
            if column in DATE_COLUMNS + NUMERIC_COLUMNS
        )
        snapshots = read_table(spark, data_dir, f"{feed}_snapshots")
        counts[feed] = aggregate_by(
            snapshots, ["version_id"], n="count(*)", bad=f"count_if({malformed})"
        )
    versions = read_table(spark, data_dir, "feed_versions")
    version_stats = with_columns(
        versions.join(union_feeds(counts), _VERSION_KEY, "left"),
        age_if_good=f"IF(bad > 0, NULL, struct({VERSION_ORDER}))",
    )
    running_max = (
        "max(age_if_good) OVER (PARTITION BY feed ORDER BY observed_at, version_id)"
    )
    statuses = version_stats.selectExpr(
        "version_id",
        "feed",
        "coalesce(n, 0) AS row_count",
        "coalesce(bad, 0) AS bad_rows",
        f"IF(bad > 0, 'refused', IF(age_if_good < {running_max}, 'stale', 'loaded')) AS status",
        "(age_if_good = max(age_if_good) OVER (PARTITION BY feed)) IS TRUE AS is_current",
    )
    statuses = refresh_table(statuses, f"{out_dir}/version_gate")
    current_versions = newest_versions(
        versions.join(statuses.filter("is_current"), _VERSION_KEY, "left_semi")
    )
    load_all_staging(spark, staged_versions(spark, data_dir, current_versions), out_dir)
    return statuses


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff full snapshots into a change log of the raw rows each version added and removed.

    Each row is counted once for its own version and once for the next, so one aggregation
    compares all pairs of consecutive versions.
    """
    successors = read_table(spark, data_dir, "feed_versions").selectExpr(
        *_VERSION_KEY, f"lead(version_id) OVER {_VERSION_WINDOW} AS next_id"
    )
    counts_by_feed = {}
    for feed, columns in FEED_COLUMNS.items():
        feed_versions = successors.filter(f"feed = {literal(feed)}")
        snapshots = read_table(spark, data_dir, f"{feed}_snapshots")
        before_after_rows = lookup_join(
            snapshots, feed_versions, ["version_id"], "inner"
        ).selectExpr(
            *columns,
            "stack(2, version_id, TRUE, next_id, FALSE) AS (version_id, is_after)",
        )
        counts_by_feed[feed] = aggregate_by(
            before_after_rows.filter("version_id IS NOT NULL"),
            ["version_id", *columns],
            copies_before="count_if(NOT is_after)",
            copies_after="count_if(is_after)",
        )
    changes = union_feeds(counts_by_feed).filter("copies_before <> copies_after")
    return changes.selectExpr(
        *_VERSION_KEY, *ALL_FEED_COLUMNS, "copies_before", "copies_after"
    )


def flag_suspect_versions(
    spark: SparkSession, data_dir: str, min_share: float = 0.8
) -> DataFrame:
    """Measure each version's churn and flag deliveries that would silently shrink a feed.

    These versions are well formed, so they pass the quality gate. ``finding`` is ``empty``,
    ``cut_short`` (row count below ``min_share`` of the previous non-empty version's),
    ``unchanged`` or ``ok``.
    """
    churn = aggregate_by(
        snapshot_changes(spark, data_dir),
        _VERSION_KEY,
        added_rows="sum(greatest(copies_after - copies_before, 0))",
        removed_rows="sum(greatest(copies_before - copies_after, 0))",
    )
    versions = read_table(spark, data_dir, "feed_versions").join(
        churn, _VERSION_KEY, "left"
    )
    version_stats = with_columns(
        versions.fillna(0),
        row_count=f"sum(added_rows - removed_rows) OVER {_VERSION_WINDOW}",
    )
    previous_row_count = (
        f"lag(nullif(row_count, 0)) IGNORE NULLS OVER {_VERSION_WINDOW}"
    )
    return version_stats.selectExpr(
        *_VERSION_KEY,
        "row_count",
        "added_rows",
        "removed_rows",
        f"""CASE WHEN row_count = 0 THEN 'empty'
                 WHEN row_count < {min_share} * {previous_row_count} THEN 'cut_short'
                 WHEN added_rows + removed_rows = 0 THEN 'unchanged'
                 ELSE 'ok'
            END AS finding""",
    )


def crm_contact_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each crm email's SCD Type 2 history of name, phone, title and company to ``crm_history``.

    A validity period spans consecutive versions with the same values. Rows are first deduplicated
    by email and version, so a window partition has at most one row per version.
    """
    versions = read_table(spark, data_dir, "feed_versions").filter("feed = 'crm'")
    timeline = versions.selectExpr(
        "version_id",
        f"row_number() OVER {_VERSION_WINDOW} AS step",
        "modified_at AS valid_from",
        f"lead(modified_at) OVER {_VERSION_WINDOW} AS valid_to",
    )
    snapshots = stage(read_table(spark, data_dir, "crm_snapshots"), "crm")
    states = aggregate_by(
        snapshots.filter("email_address IS NOT NULL"),
        ["email_address", "version_id"],
        state=f"max(struct(updated_at, {comma_join(TRACKED_COLUMNS)}))",
    ).selectExpr("email_address", "version_id", "state.*")
    state_window = (
        f"PARTITION BY email_address, {comma_join(TRACKED_COLUMNS)} ORDER BY step"
    )
    runs = with_columns(
        lookup_join(states, timeline, ["version_id"], "inner"),
        run=f"step - row_number() OVER ({state_window})",
    )
    periods = aggregate_by(
        runs,
        ["email_address", *TRACKED_COLUMNS, "run"],
        version_id="min_by(version_id, step)",
        valid_from="min(valid_from)",
        valid_to="max_by(valid_to, step)",
    ).selectExpr(
        "email_address", "version_id", *TRACKED_COLUMNS, "valid_from", "valid_to"
    )
    return refresh_table(periods, f"{output_folder(spark, out_dir)}/crm_history")


def backfill_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date] = BACKFILL_DAYS,
) -> DataFrame:
    """Publish the contacts as of the start of each given day to ``backfill/as_of=<day>``."""
    out_dir = output_folder(spark, out_dir)

    def backfill_partition(day: date) -> DataFrame:
        staged = staged_as_of(spark, data_dir, day)
        contacts = publish_contacts(staged, f"{out_dir}/backfill/as_of={day}")
        return contacts.selectExpr(f"DATE '{day}' AS as_of", "*")

    return union_all(
        run_concurrently(spark, backfill_partition, sorted(set(days))).values()
    )


def upsert_contact_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_load_date: date = FIRST_LOAD_DAY,
) -> DataFrame:
    """Upsert the latest contacts into ``contact_master`` with stable IDs; return the merge actions.

    If the table does not exist, it is first built from the feeds as of ``initial_load_date``.
    """

    def combine_as_of(day: date | None) -> DataFrame:
        return resolution.combine_with_counts(staged_as_of(spark, data_dir, day))

    master = ContactMaster(spark, f"{output_folder(spark, out_dir)}/contact_master")
    if not master.exists():
        master.create(resolution.resolve(combine_as_of(initial_load_date)))
    return master.refresh(
        resolution.merge(combine_as_of(None)).selectExpr(*CONTACT_COLUMNS)
    )


def relink_changed_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    initial_load_date: date = FIRST_LOAD_DAY,
) -> DataFrame:
    """Incrementally update the ``combined`` table, relinking only records affected by new versions.

    If the table does not exist, it is first built from the feeds as of ``initial_load_date``.
    Returns the rows whose copy count changed.
    """
    versions = read_table(spark, data_dir, "feed_versions")
    table = CombinedTable(spark, f"{output_folder(spark, out_dir)}/combined")
    if not table.exists():
        initial_versions = newest_versions(versions, initial_load_date)
        table.create(
            staged_versions(spark, data_dir, initial_versions), initial_versions
        )
    latest_versions = newest_versions(versions)
    old_feeds, new_feeds = (
        staged_versions(spark, data_dir, ids)
        for ids in (table.version_ids(), latest_versions)
    )
    return table.relink(old_feeds, new_feeds, latest_versions)
