"""Build review queues for CRM data stewards and apply their match verdicts."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.keys import PLACEHOLDER_PHONE_KEY
from kinfold.functions.sql import comma_join, literal
from kinfold.operators import blocking, clustering
from kinfold.operators.blocking import PAIR, RAPID_AND_CRM
from kinfold.operators.clustering import LINK_COLUMNS, RECORD
from kinfold.operators.constraints import apply_verdicts
from kinfold.operators.frames import union_feeds, aggregate_by, union_all
from kinfold.operators.numbering import assign_ids
from kinfold.operators.skew import lookup_join
from kinfold.plans.people import cluster_contacts
from kinfold.sources.dataset import (
    REVIEWED_FEEDS,
    keyed_records,
    read_table,
    staged_feeds,
)
from kinfold.sources.scratch import materialize

# CRM fields that can go stale, each mapped to a normalized key that ignores formatting changes.
REFRESHED_FIELDS = {
    "email_address": "email_key",
    "phone_number": f"nullif(phone_key, {literal(PLACEHOLDER_PHONE_KEY)})",
    "title": "nullif(lower(trim(title)), '')",
    "company_name": "company_key",
}


def suggest_crm_updates(
    spark: SparkSession, data_dir: str, min_support: int = 2
) -> DataFrame:
    """Suggest values for missing or stale CRM fields from the same person's other records.

    Each suggestion is the most recent value found in at least ``min_support`` records of the
    person's cluster, which filters out one-off typos. The action is ``fill`` if the field has no
    usable value, or ``refresh`` if its value differs and the record predates the suggestion.
    """
    stack_args = comma_join(
        f"{literal(field)}, {field}, {field}_key" for field in REFRESHED_FIELDS
    )
    records = keyed_records(spark, data_dir).selectExpr(
        *RECORD,
        *LINK_COLUMNS,
        "title",
        "updated_at",
        *(f"{key_expr} AS {field}_key" for field, key_expr in REFRESHED_FIELDS.items()),
    )
    unpivoted = materialize(
        clustering.cluster_records(records), "clustered"
    ).selectExpr(
        *RECORD,
        "cluster",
        "updated_at",
        f"stack({len(REFRESHED_FIELDS)}, {stack_args}) AS (field, value, key)",
    )
    candidates = aggregate_by(
        unpivoted.filter("key IS NOT NULL"),
        ["cluster", "field", "key"],
        support="count(*)",
        latest="max(struct(updated_at, value))",
    )
    suggestions = aggregate_by(
        candidates.filter(f"support >= {min_support}"),
        ["cluster", "field"],
        best="max(struct(latest.updated_at, support, key, latest.value))",
    )
    joined = lookup_join(
        unpivoted.filter("feed = 'crm'"), suggestions, ["cluster", "field"], "inner"
    )
    updates = joined.filter(
        "key IS NULL OR key <> best.key AND updated_at < best.updated_at"
    )
    return updates.selectExpr(
        "record_id",
        "field",
        "IF(key IS NULL, 'fill', 'refresh') AS action",
        "value AS current_value",
        "best.value AS proposed_value",
        "best.support",
        "best.updated_at AS last_seen",
    )


def contradicted_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steward verdicts that conflict with the person clusters.

    A ``false_merge`` is a labeled non-match within one cluster; a ``missed_link`` is a labeled
    match split across two. ``records_at_stake`` is the total size of the affected clusters.
    """
    clustered = cluster_contacts(spark, data_dir)
    rapid, crm = (clustered.filter(f"feed = {literal(feed)}") for feed in RAPID_AND_CRM)
    pairs = blocking.labelled_pairs(
        read_table(spark, data_dir, "pair_reviews"), rapid, crm
    )
    same_cluster = "left_root_feed = right_root_feed AND left_root_id = right_root_id"
    return pairs.filter(f"label <> ({same_cluster})").selectExpr(
        *PAIR,
        "IF(label, 'missed_link', 'false_merge') AS finding",
        "left_cluster_size + IF(label, right_cluster_size, 0) AS records_at_stake",
        "reviewed_at",
    )


def _labeled_node_pairs(
    spark: SparkSession, data_dir: str, nodes: DataFrame
) -> DataFrame:
    """Return the latest ``label`` per reviewed ``(node, anchor)`` pair of existing records."""
    pairs = union_all(
        blocking.latest_verdicts(
            read_table(spark, data_dir, table), [f"{left}_id", f"{right}_id"]
        )
        .selectExpr("label", f"'{left}'", f"{left}_id", f"'{right}'", f"{right}_id")
        .toDF("label", "node_feed", "node_id", "anchor_feed", "anchor_id")
        for table, (left, right) in REVIEWED_FEEDS.items()
    )
    for endpoint in ("node", "anchor"):
        join_keys = [f"{endpoint}_feed", f"{endpoint}_id"]
        pairs = lookup_join(
            pairs,
            nodes.select(*RECORD, "node").toDF(*join_keys, endpoint),
            join_keys,
            "inner",
        )
    return materialize(pairs.select("node", "anchor", "label"), "verdicts")


def apply_steward_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply steward verdicts to the clusters as must-link and cannot-link constraints.

    Returns one row per record. A group is a connected component of links and must-link pairs.
    A group containing a cannot-link pair is ``contested`` and is split into person clusters that
    no link could merge without violating a cannot-link constraint. Groups and person clusters are
    identified by their first record.
    """
    records = union_feeds(staged_feeds(spark, data_dir)).select(*RECORD, *LINK_COLUMNS)
    nodes = assign_ids(records, RECORD, "node")
    assignments = apply_verdicts(nodes, _labeled_node_pairs(spark, data_dir, nodes))
    assignments = materialize(
        nodes.select(*RECORD, "node").join(assignments, "node"), "divided"
    )
    root_expr = f"min(struct({comma_join(RECORD)}))"
    groups = aggregate_by(assignments, ["group"], group_root=root_expr)
    people = aggregate_by(
        assignments, ["person"], person_root=root_expr, person_size="count(*)"
    )
    return lookup_join(
        lookup_join(assignments, groups, ["group"]), people, ["person"]
    ).selectExpr(
        *RECORD,
        "group_root.feed AS group_feed",
        "group_root.record_id AS group_id",
        "contested",
        "person_root.feed AS person_feed",
        "person_root.record_id AS person_id",
        "person_size",
    )
