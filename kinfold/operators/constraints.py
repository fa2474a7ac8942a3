"""Cluster linked records into people under must-link and cannot-link constraints.

Records start as *units*: components connected by must-link pairs, unless that violates a
cannot-link pair. In a group containing a cannot-link pair, units are then merged along links in
priority order, skipping any merge that would violate one. Each task handles a bounded partition
of a group. Groups with several partitions are finished by iterative joins, until no mergeable
link remains.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby

import pandas as pd
from pyspark.sql import DataFrame

from kinfold.functions.sql import array_literal, comma_join
from kinfold.operators import clustering
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.operators.skew import lookup_join
from kinfold.sources.scratch import materialize

# Target average number of units per partition of a group.
PIECE_UNITS = 100_000
# A group gets at least one partition per this many cannot-link pairs between its units.
PIECE_DENIALS = 500_000

# Processing order: cannot-link pairs first, then must-link pairs, with wildcard-name links last.
_DENIED, _CONFIRMED, _NAMED, _WILDCARD = range(4)
_LINK_PRIORITIES = array_literal(
    _NAMED if group.core == "TRUE" else _WILDCARD for group in clustering.LINK_GROUPS
)
_LINK_KEY = ("turn", "anchor", "kind")
_SYMMETRIC_PAIRS_EXPR = "stack(2, unit, other, other, unit) AS (unit, other)"


def _merge_piece(rows: Iterable[tuple]) -> Iterator[tuple[int, int]]:
    """Run constrained union-find on one partition and return its ``(unit, person)`` pairs.

    ``rows`` must be sorted ``(priority, link, is_core, unit)`` tuples.
    """
    parent, cannot_links = {}, defaultdict(set)

    def find_root(unit: int) -> int:
        while unit != parent.setdefault(unit, unit):
            parent[unit] = unit = parent[parent[unit]]
        return unit

    for (priority, link), members in groupby(rows, lambda row: row[:2]):
        cores = []
        for _, _, is_core, unit in members:
            root = find_root(unit)
            if priority == _DENIED:
                cannot_links[root].add(link)
                continue
            core_roots = [find_root(core) for core in cores]
            if root in core_roots:
                continue
            target = next(
                (
                    r
                    for r in core_roots
                    if cannot_links[r].isdisjoint(cannot_links[root])
                ),
                None,
            )
            if target is not None:
                smaller, larger = sorted(
                    (root, target), key=lambda r: len(cannot_links[r])
                )
                parent[smaller] = larger
                cannot_links[larger] |= cannot_links.pop(smaller)
            elif is_core:
                cores.append(root)
    return ((unit, find_root(unit)) for unit in list(parent))


def _merge_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (
        row for batch in batches for row in batch.itertuples(index=False, name=None)
    )
    for _, partition in groupby(rows, lambda row: row[:2]):
        merged = _merge_piece((row[2], row[3:5], *row[5:]) for row in partition)
        yield pd.DataFrame(merged, columns=["unit", "person"])


def _find_shared_labels(pairs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Return the distinct labels shared by both endpoints of a ``(node, anchor)`` pair."""
    for endpoint in ("node", "anchor"):
        pairs = lookup_join(
            pairs,
            labels.selectExpr(f"node AS {endpoint}", f"{label} AS at_{endpoint}"),
            [endpoint],
        )
    return (
        pairs.where("at_node = at_anchor").selectExpr(f"at_node AS {label}").distinct()
    )


def _label_components(
    nodes: DataFrame, links: DataFrame, cannot_links: DataFrame, label: str
) -> DataFrame:
    """Label nodes with their component's minimum node, flagging cannot-link violations."""
    clustered = materialize(clustering.with_clusters(nodes, links), "connected")
    labelled = lookup_join(
        clustered,
        aggregate_by(clustered, ["cluster"], **{label: "min(node)"}),
        ["cluster"],
    )
    conflicts = with_columns(
        _find_shared_labels(cannot_links, clustered, "cluster"), contested="TRUE"
    )
    flagged = with_columns(
        lookup_join(labelled, conflicts, ["cluster"]), contested="contested IS TRUE"
    )
    return materialize(flagged.drop("cluster"), label)


def _merged(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Replace each ``unit`` with its ``person``, if it has one."""
    return with_columns(
        lookup_join(rows, people, ["unit"]), unit="coalesce(person, unit)"
    ).drop("person")


def _find_cannot_link_pairs(entries: DataFrame) -> DataFrame:
    """Return the distinct cannot-link pairs in each ``group``, with ``unit < other``."""
    endpoints = entries.where(f"turn = {_DENIED}").withColumnRenamed("unit", "member")
    pairs = aggregate_by(
        endpoints, ["group", *_LINK_KEY], unit="min(member)", other="max(member)"
    )
    return pairs.where("unit <> other").select("group", "unit", "other").distinct()


def _find_mergeable_pairs(entries: DataFrame, cannot_links: DataFrame) -> DataFrame:
    """Return mergeable ``(unit, other)`` pairs, at least one per unit and link where any exist.

    A unit with ``n`` cannot-link constraints has a valid candidate among any ``n + 2`` core members
    of a link, which avoids enumerating all pairs of a large link.
    """
    position_expr = f"BIGINT(row_number() OVER (PARTITION BY {comma_join(_LINK_KEY)} ORDER BY unit)) AS place"
    cores = entries.where("is_core").selectExpr(
        *_LINK_KEY, position_expr, "unit AS other"
    )
    with_counts = lookup_join(
        entries, aggregate_by(entries, _LINK_KEY, cores="count_if(is_core)"), _LINK_KEY
    )
    with_counts = lookup_join(
        with_counts, aggregate_by(cannot_links, ["unit"], denials="count(*)"), ["unit"]
    )
    probe_expr = (
        "explode(sequence(1L, least(cores, coalesce(denials, 0) + 2))) AS place"
    )
    probes = with_counts.selectExpr("group", *_LINK_KEY, "unit", probe_expr)
    pairs = lookup_join(probes, cores, [*_LINK_KEY, "place"], "inner").where(
        "unit <> other"
    )
    return lookup_join(pairs, cannot_links, ["unit", "other"], "anti").select(
        "group", "turn", "unit", "other"
    )


def _select_disjoint_merges(
    mergeable_pairs: DataFrame, cannot_links: DataFrame, seed: int
) -> DataFrame:
    """Select one pass of ``(unit, person)`` merges along each group's highest-priority links.

    Units whose degree is a local maximum are the merge targets for their neighbors. If both units
    of a cannot-link pair select the same target, the one with the greater id is deferred.
    """
    top_priorities = aggregate_by(mergeable_pairs, ["group"], turn="min(turn)")
    edges = (
        lookup_join(mergeable_pairs, top_priorities, ["group", "turn"], "semi")
        .selectExpr(_SYMMETRIC_PAIRS_EXPR)
        .distinct()
    )
    rank_expr = f"struct(count(*) AS partners, xxhash64({seed}, unit) AS lot, unit)"
    ranks = aggregate_by(edges, ["unit"], rank=rank_expr)
    ranked = lookup_join(
        lookup_join(edges, ranks, ["unit"]),
        ranks.toDF("other", "other_rank"),
        ["other"],
    )
    ascending_edges = materialize(ranked.where("rank < other_rank"), "upward-pairs")
    candidates = lookup_join(
        ascending_edges,
        ascending_edges.selectExpr("unit AS other").distinct(),
        ["other"],
        "anti",
    )
    merges = aggregate_by(candidates, ["unit"], person="max_by(other, other_rank)")
    constrained_merges = lookup_join(
        cannot_links.where("unit > other"), merges, ["unit"], "inner"
    )
    deferred = lookup_join(
        constrained_merges, merges.toDF("other", "person"), ["other", "person"], "semi"
    )
    return lookup_join(merges, deferred.select("unit").distinct(), ["unit"], "anti")


def _merge_across_partitions(units: DataFrame, links: DataFrame) -> DataFrame:
    """Merge units by iterative joins until any further merge would violate a cannot-link pair."""
    entries = links.join(units, "node")
    for seed in count():
        entries = aggregate_by(
            entries, ["group", *_LINK_KEY, "unit"], is_core="bool_or(is_core)"
        )
        entries = materialize(entries, "unit-links")
        endpoints = entries.where(f"turn = {_DENIED}").withColumnRenamed(
            "unit", "member"
        )
        cannot_links = aggregate_by(
            endpoints, _LINK_KEY, unit="min(member)", other="max(member)"
        )
        cannot_links = (
            cannot_links.where("unit <> other")
            .selectExpr(_SYMMETRIC_PAIRS_EXPR)
            .distinct()
        )
        mergeable_pairs = _find_mergeable_pairs(
            entries.where(f"turn <> {_DENIED}"), cannot_links
        )
        mergeable_pairs = materialize(mergeable_pairs, "allowed-pairs")
        if mergeable_pairs.isEmpty():
            return units
        people = materialize(
            _select_disjoint_merges(mergeable_pairs, cannot_links, seed), "merges"
        )
        units = materialize(_merged(units, people), "merged-units")
        entries = _merged(entries, people)


def _partition_id(unit: str) -> str:
    """Return SQL that hashes a unit to one of its group's ``pieces`` partitions."""
    return f"abs(xxhash64({unit}, {PIECE_UNITS}) % pieces)"


def _compute_partition_counts(units: DataFrame, cannot_links: DataFrame) -> DataFrame:
    """Return each group's partition count (``pieces``), so units and constraints fit in a task."""
    by_units = aggregate_by(
        units, ["group"], needed=f"count(DISTINCT unit) / {PIECE_UNITS}"
    )
    by_cannot_links = aggregate_by(
        cannot_links, ["group"], needed=f"count(*) / {PIECE_DENIALS}"
    )
    return aggregate_by(
        union_all([by_units, by_cannot_links]), ["group"], pieces="ceil(max(needed))"
    )


def _find_local_cannot_links(
    cannot_links: DataFrame, partition_counts: DataFrame
) -> DataFrame:
    """Return both endpoints of each cannot-link pair that falls within a single partition.

    Pairs that span partitions cannot block a local merge.
    """
    local_pairs = lookup_join(cannot_links, partition_counts, ["group"]).where(
        f"{_partition_id('unit')} = {_partition_id('other')}"
    )
    return local_pairs.selectExpr(
        "group",
        f"{_partition_id('unit')} AS piece",
        f"{_DENIED} AS turn",
        "unit AS anchor",
        "other AS kind",
        "TRUE AS is_core",
        "explode(array(unit, other)) AS unit",
    )


def _resolve_contested_groups(units: DataFrame, links: DataFrame) -> DataFrame:
    """Merge units into final person clusters in groups that contain a cannot-link pair."""
    cannot_links = materialize(
        _find_cannot_link_pairs(links.join(units, "node")), "denied-units"
    )
    partition_counts = materialize(
        _compute_partition_counts(units, cannot_links), "piece-counts"
    )
    units = materialize(
        with_columns(
            lookup_join(units, partition_counts, ["group"]), piece=_partition_id("unit")
        ),
        "units",
    )
    sort_columns = ["group", "piece", *_LINK_KEY]
    unit_links = links.where(f"turn <> {_DENIED}").join(units, "node")
    entries = aggregate_by(
        unit_links, [*sort_columns, "unit"], is_core="bool_or(is_core)"
    )
    entries = union_all(
        [entries, _find_local_cannot_links(cannot_links, partition_counts)]
    )
    entries = entries.select(*sort_columns, "is_core", "unit").repartition(
        "group", "piece"
    )
    entries = entries.sortWithinPartitions(
        *sort_columns, entries["is_core"].desc(), "unit"
    )
    people = entries.mapInPandas(_merge_partitions, "unit BIGINT, person BIGINT")
    units = materialize(_merged(units, people).drop("piece"), "merged-units")
    if not (multi_partition_units := units.where("pieces > 1")).isEmpty():
        units = union_all(
            [
                units.where("pieces = 1"),
                _merge_across_partitions(multi_partition_units, links),
            ]
        )
    return units.select("node", "unit")


def apply_verdicts(nodes: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``group``, the group's ``contested`` flag, and its ``person``.

    Args:
        nodes: Materialized records with the link columns and a ``node`` id in record order.
        verdicts: One ``label`` per ``(node, anchor)`` pair: true for must-link, false for
            cannot-link.
    """
    memberships = materialize(clustering.memberships(nodes), "memberships")
    must_links = verdicts.where("label")
    cannot_links = verdicts.where("NOT label")
    grouped = _label_components(
        nodes.select("node"),
        union_all([memberships, must_links]),
        cannot_links,
        "group",
    )

    contested_nodes = grouped.where("contested").select("node", "group")
    units = _label_components(
        contested_nodes,
        must_links.join(contested_nodes, "node", "left_semi"),
        cannot_links,
        "unit",
    )
    units = units.selectExpr("node", "group", "IF(contested, node, unit) AS unit")
    constraint_links = verdicts.selectExpr(
        f"IF(label, {_CONFIRMED}, {_DENIED}) AS turn",
        "anchor",
        "node AS kind",
        "TRUE AS is_core",
        "explode(array(node, anchor)) AS node",
    )
    people = _resolve_contested_groups(
        units,
        union_all(
            [
                constraint_links,
                with_columns(memberships, turn=f"{_LINK_PRIORITIES}[kind]"),
            ]
        ),
    )
    return with_columns(
        grouped.join(people, "node", "left"), person="coalesce(unit, group)"
    ).drop("unit")
