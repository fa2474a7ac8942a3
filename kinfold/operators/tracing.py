"""Trace the shortest path from each record to the root of its cluster.

Links are routed through *hub* vertices, so a link group has roughly as many arcs as members. Each
link consists of two arcs: from a record to a hub, and from the hub to another record.
"""

from pyspark.sql import DataFrame

from kinfold.functions.sql import array_literal, comma_join
from kinfold.operators import clustering
from kinfold.operators.clustering import LINK_GROUPS, RECORD
from kinfold.operators.frames import aggregate_by
from kinfold.operators.numbering import assign_ids
from kinfold.operators.paths import shortest_distances
from kinfold.operators.skew import lookup_join
from kinfold.sources.scratch import materialize

# Larger clusters are split into graph partitions of this many records.
PIECE_RECORDS = 200_000


def _node_hub_edges(members: DataFrame) -> DataFrame:
    """Build edges between each ``node`` and its hubs, with ``enters``/``leaves`` direction flags.

    A group's main hub connects its core members to all members. If it also has non-core members,
    a second hub connects those to the core. Hub IDs are negative to avoid colliding with node IDs.
    """
    main_hub = f"-1 - 2 * (anchor * {len(LINK_GROUPS)} + kind)"
    edges = members.selectExpr(
        "node",
        f"{array_literal(group.rule for group in LINK_GROUPS)}[kind] AS rule",
        f"""stack(2, {main_hub}, is_core, TRUE,
                     IF(is_mixed, {main_hub} - 1, NULL), NOT is_core, is_core
            ) AS (hub, enters, leaves)""",
    )
    return edges.filter("hub IS NOT NULL")


def _pieces(nodes_with_roots: DataFrame) -> DataFrame:
    """Assign each node a graph partition (``piece``): its cluster, or a range of an oversized one.

    Nearly all links connect records with the same name, and chains of links form over time, so
    sorting by name and date before splitting leaves few cross-partition links.
    """
    is_oversized = f"cluster_size > {PIECE_RECORDS}"
    small_clusters = nodes_with_roots.filter(f"NOT {is_oversized}").selectExpr(
        "node", "cluster AS piece", "FALSE AS is_cut"
    )
    sort_cols = ["cluster", "name", "updated_at", "node"]
    large_clusters = nodes_with_roots.filter(is_oversized).selectExpr(*sort_cols)
    if large_clusters.isEmpty():
        return small_clusters
    numbered = assign_ids(large_clusters, sort_cols, "position")
    return small_clusters.union(
        numbered.selectExpr("node", f"position DIV {PIECE_RECORDS}", "TRUE")
    )


def _hops_to_root(nodes_with_roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the hop count from each linked ``node`` to its root."""
    arcs = lookup_join(edges, _pieces(nodes_with_roots), ["node"]).selectExpr(
        "piece",
        "is_cut",
        "stack(2, enters, node, hub, leaves, hub, node) AS (is_arc, src, dst)",
    )
    roots = nodes_with_roots.filter(
        "feed = root_feed AND record_id = root_id"
    ).selectExpr("node AS vertex")
    distances = shortest_distances(arcs.filter("is_arc"), roots).filter("vertex >= 0")
    return distances.selectExpr("vertex AS node", "CAST(distance DIV 2 AS INT) AS hops")


def trace_links(records: DataFrame) -> DataFrame:
    """Return each non-root record's ``hops`` to the root and the next record on that path."""
    nodes = clustering.as_nodes(records)
    members = materialize(clustering.memberships(nodes), "memberships")
    projected = nodes.selectExpr("node", *RECORD, "name", "updated_at")
    nodes_with_roots = materialize(
        clustering.with_roots(clustering.with_clusters(projected, members)), "rooted"
    )
    edges = _node_hub_edges(members)
    hops = _hops_to_root(nodes_with_roots, edges).join(
        nodes.selectExpr("node", *RECORD), "node"
    )
    edges_with_hops = lookup_join(edges, materialize(hops, "hops"), ["node"])

    nearest_per_hub = aggregate_by(
        edges_with_hops.filter("enters"),
        ["hub"],
        nearest=f"min(struct(hops, {comma_join(RECORD)}))",
    )
    candidates = lookup_join(
        edges_with_hops.filter("leaves AND hops > 0"), nearest_per_hub, ["hub"], "inner"
    )
    return aggregate_by(
        candidates, [*RECORD, "hops"], via="min(struct(nearest, rule))"
    ).selectExpr(
        *RECORD,
        "hops",
        "via.nearest.feed AS via_feed",
        "via.nearest.record_id AS via_id",
        "via.rule AS rule",
    )
