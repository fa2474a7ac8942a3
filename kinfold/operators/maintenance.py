"""Result tables that are updated incrementally instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.sql import comma_join
from kinfold.model import (
    CONTACT_COLUMNS,
    CONTACT_KEY,
    IDENTITY_COLUMNS,
    VISITOR_KEY,
    Feeds,
)
from kinfold.operators import clustering, resolution
from kinfold.operators.clustering import LINK_COLUMNS, RECORD, ROOT
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.operators.numbering import assign_ids
from kinfold.operators.skew import lookup_join, repeat_rows
from kinfold.sources.scratch import materialize
from kinfold.sources.versioned import VersionedTable

# Rows only link within a scope: their email address or, for rows that have none and so never
# match, their identity columns. Hash collisions are harmless: those scopes are relinked together.
_SCOPE_HASH_EXPR = f"IF(email_address IS NULL, xxhash64({comma_join(IDENTITY_COLUMNS)}), xxhash64(email_address))"


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose total ``copies`` changed, with the totals before and after."""
    value_columns = [column for column in before.columns if column != "copies"]
    combined = union_all(
        [
            before.withColumnRenamed("copies", "was"),
            after.withColumnRenamed("copies", "now"),
        ]
    )
    counts = aggregate_by(
        combined,
        value_columns,
        copies_before="coalesce(sum(was), 0)",
        copies_after="coalesce(sum(now), 0)",
    )
    return counts.filter("copies_before <> copies_after")


class ContactMaster(VersionedTable):
    """The master contact table, with an id per name and phone that is stable across runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["contact_id"])

    def create(self, contacts: DataFrame) -> None:
        """Initialize the table from contacts with sequential ids starting at 0."""
        self.replace(contacts, next_id=contacts.count())

    def refresh(self, contacts: DataFrame) -> DataFrame:
        """Sync the table to ``contacts``, one row per name and phone, in a single commit.

        Returns every old or new contact with its ``action``. The next available id is committed
        with the rows, so the id of a deleted contact is never reused.
        """
        next_id = self.notes()["next_id"]
        contact_struct = f"struct({comma_join(CONTACT_COLUMNS)})"
        existing = self.read().selectExpr(
            *CONTACT_KEY, "contact_id", f"{contact_struct} AS old"
        )
        incoming = contacts.selectExpr(*CONTACT_KEY, f"{contact_struct} AS new")
        diff = existing.join(incoming, list(CONTACT_KEY), "full").selectExpr(
            "contact_id",
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'delete'
                    WHEN old = new THEN 'unchanged'
                    ELSE 'update'
               END AS action""",
            "coalesce(new, old) AS contact",
        )
        diff = materialize(
            diff.selectExpr("contact_id", "action", "contact.*"), "actions"
        )
        inserts = diff.filter("action = 'insert'").drop("contact_id")
        actions = diff.filter("action <> 'insert'").union(
            assign_ids(inserts, CONTACT_KEY, start=next_id)
        )
        self.upsert(
            actions.filter("action IN ('insert', 'update')").drop("action"),
            deleted=actions.filter("action = 'delete'"),
            next_id=next_id + inserts.count(),
        )
        return actions


class CombinedTable(VersionedTable):
    """The combined contact table, stored as distinct rows with a ``copies`` count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, CONTACT_COLUMNS)

    def version_ids(self) -> dict[str, int]:
        """Return the feed versions that the table reflects."""
        return self.notes()["version_ids"]

    def contacts(self) -> DataFrame:
        """Return the combined rows, each repeated ``copies`` times."""
        return repeat_rows(self.read())

    def create(self, staged: Feeds, version_ids: dict[str, int]) -> None:
        """Initialize the table by linking the feeds in full."""
        combined = resolution.combine_with_counts(staged, every_row=True)
        contact_counts = aggregate_by(combined, CONTACT_COLUMNS, copies="sum(copies)")
        self.replace(contact_counts, version_ids=version_ids)

    def relink(
        self, old_feeds: Feeds, new_feeds: Feeds, version_ids: dict[str, int]
    ) -> DataFrame:
        """Incrementally update the table from ``old_feeds`` to ``new_feeds`` and return the diff."""
        stored_versions = self.version_ids()
        changes_by_feed = {}
        for feed, df in new_feeds.items():
            diff = diff_row_counts(
                with_columns(old_feeds[feed], copies="1"), with_columns(df, copies="1")
            )
            version_changed = stored_versions.get(feed) != version_ids.get(feed)
            changes_by_feed[feed] = diff if version_changed else diff.filter("FALSE")
        scopes = materialize(
            _affected_scopes(changes_by_feed, new_feeds["rapid"]), "scopes"
        )

        def filter_to_scopes(df: DataFrame) -> DataFrame:
            return lookup_join(
                with_columns(df, scope=_SCOPE_HASH_EXPR), scopes, ["scope"], "left_semi"
            ).drop("scope")

        # Finding a visitor's latest sighting requires all of that visitor's sightings, including
        # any that are out of scope. Deduplicate them together, then filter by scope.
        affected = {feed: filter_to_scopes(df) for feed, df in new_feeds.items()}
        sightings = _filter_by_visitors(new_feeds["rapid"], affected["rapid"])
        affected["rapid"] = materialize(
            filter_to_scopes(resolution.dedupe_sightings(sightings)), "sightings"
        )
        relinked = resolution.combine_with_counts(affected, every_row=True)
        changes = diff_row_counts(filter_to_scopes(self.read()), relinked)
        changes = materialize(changes, "changes")
        df = changes.selectExpr(*CONTACT_COLUMNS, "copies_after AS copies")
        self.upsert(
            df.filter("copies > 0"), df.filter("copies = 0"), version_ids=version_ids
        )
        return changes


def _filter_by_visitors(sightings: DataFrame, visitors: DataFrame) -> DataFrame:
    return lookup_join(
        sightings,
        visitors.selectExpr(*VISITOR_KEY).distinct(),
        VISITOR_KEY,
        "left_semi",
    )


def _affected_scopes(changes_by_feed: Feeds, sightings: DataFrame) -> DataFrame:
    """Return the scopes of changed rows and of sightings whose deduplication they may affect."""
    changes_by_feed = {
        **changes_by_feed,
        "rapid": materialize(changes_by_feed["rapid"], "changed-sightings"),
    }
    affected = [
        *changes_by_feed.values(),
        _filter_by_visitors(sightings, changes_by_feed["rapid"]),
    ]
    return union_all(
        df.selectExpr(f"{_SCOPE_HASH_EXPR} AS scope") for df in affected
    ).distinct()


class ClusterTable(VersionedTable):
    """The cluster membership table, storing each record's link columns and person cluster root."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, RECORD)

    def create(self, records: DataFrame) -> None:
        """Initialize the table by clustering all records."""
        clustered = clustering.cluster_records(
            records.selectExpr(*RECORD, *LINK_COLUMNS)
        )
        self.replace(
            clustering.with_roots(clustered).selectExpr(*RECORD, *LINK_COLUMNS, *ROOT)
        )

    def add(self, records: DataFrame) -> DataFrame:
        """Insert records not yet in the table and return a summary of each affected cluster."""
        existing = self.read()
        new_records = records.selectExpr(*RECORD, *LINK_COLUMNS).join(
            existing, list(RECORD), "left_anti"
        )
        assigned, merges = clustering.extend_clusters(
            existing, materialize(new_records, "added")
        )
        remapped = lookup_join(existing, merges, ROOT, "inner").selectExpr(
            *RECORD,
            *LINK_COLUMNS,
            "new_root.*",
            f"struct({comma_join(ROOT)}) AS old_root",
        )
        members = materialize(union_all([assigned, remapped]), "members")
        self.upsert(
            members.filter(f"NOT old_root <=> struct({comma_join(ROOT)})").drop(
                "old_root"
            )
        )
        was_root = "feed = old_root.root_feed AND record_id = old_root.root_id"
        clusters = aggregate_by(
            members,
            ROOT,
            old_clusters=f"count_if({was_root})",
            old_records="count(old_root)",
            new_records="count_if(old_root IS NULL)",
        )
        event_expr = "CASE old_clusters WHEN 0 THEN 'created' WHEN 1 THEN 'grown' ELSE 'merged' END"
        return clusters.selectExpr(
            *ROOT,
            f"{event_expr} AS event",
            "old_clusters",
            "old_records",
            "new_records",
        )
