"""Connected components by local contraction.

Each pass partitions the edges by node, merges the nodes that are connected within each task,
and rewrites the edges between the merged nodes. With random node priorities a pass removes a
constant fraction of the nodes, so even long chains converge in a logarithmic number of passes
(Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.skew import lookup_join
from kinfold.sources.scratch import materialize

# Maximum number of edges a task holds at once, regardless of partition or batch size.
MAX_EDGES_IN_MEMORY = 2**17


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return parent


def _rebatch_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of up to ``MAX_EDGES_IN_MEMORY`` rows."""
    buffer, remaining = [], MAX_EDGES_IN_MEMORY
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = MAX_EDGES_IN_MEMORY
        if len(batch):
            buffer.append(batch)
            remaining -= len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-rank node of its component within each batch of edges."""
    for edges in _rebatch_edges(batches):
        encoded = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        nodes = encoded.dictionary
        ranks = np.empty(len(nodes), dtype=np.int64)
        ranks[endpoints] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
        rank_order = np.argsort(ranks)
        src, dst = np.split(np.argsort(rank_order)[endpoints], 2)
        roots = rank_order[find_component_roots(len(nodes), src, dst)]
        yield pa.record_batch(
            {"node": nodes.take(rank_order), "leader": nodes.take(roots)}
        )


def _assign_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its local root (``leader``), once per edge batch containing it."""
    node_type = edges.schema["src"].dataType.simpleString()
    ranked = with_columns(
        edges, src_rank=f"xxhash64({seed}, src)", dst_rank=f"xxhash64({seed}, dst)"
    )
    return ranked.mapInArrow(_find_local_roots, f"node {node_type}, leader {node_type}")


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Contract once, returning each node's new ``component`` and whether its roots ``disagree``."""
    # Rebalancing co-locates a node's edges unless there are too many for one task.
    directed_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    ).hint("rebalance", "src")
    # Sort so that task retries are deterministic.
    local_roots = _assign_roots(directed_edges.sortWithinPartitions("src", "dst"), seed)
    # A batch emits each node once, so aggregating before the shuffle would only widen the rows.
    return aggregate_by(
        local_roots.repartition("node"),
        ["node"],
        component=f"min_by(leader, xxhash64({seed}, leader))",
        disagree="min(leader) <> max(leader)",
    )


def _relabel(df: DataFrame, column: str, component_map: DataFrame) -> DataFrame:
    """Replace each node in a column with its component, leaving unmapped nodes unchanged."""
    lookup = component_map.selectExpr(f"node AS {column}", "component AS _merged")
    relabelled = with_columns(
        lookup_join(df, lookup, [column]), **{column: f"coalesce(_merged, {column})"}
    )
    return relabelled.drop("_merged")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected ``(src, dst)`` edge list.

    Nodes are non-null integers or strings. A component's id is that of an arbitrary member.
    """
    endpoint_exprs = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    # Related edges tend to be co-located, so the first contraction uses the input partitioning.
    # It then only remains to connect the roots assigned to the same node in different batches.
    local_roots = materialize(
        _assign_roots(edges.selectExpr(*endpoint_exprs), seed=0), "leaders"
    )
    roots_by_node = materialize(
        aggregate_by(local_roots, ["node"], leaders="collect_set(leader)"),
        "contraction",
    )
    contractions = [roots_by_node.selectExpr("node", "array_min(leaders) AS component")]
    edges = roots_by_node.selectExpr(
        "array_min(leaders) AS src", "explode(leaders) AS dst"
    )
    unresolved = roots_by_node.filter("size(leaders) > 1")
    while not unresolved.isEmpty():
        edges = materialize(
            edges.filter("src <> dst").selectExpr(*endpoint_exprs).distinct(), "edges"
        )
        component_map = materialize(
            _contract_edges(edges, seed=len(contractions)), "contraction"
        )
        contractions.append(component_map.drop("disagree"))
        edges = _relabel(_relabel(edges, "src", component_map), "dst", component_map)
        unresolved = component_map.filter("disagree")
    labels = contractions.pop()
    while contractions:
        labels = _relabel(contractions.pop(), "component", labels)
    return labels
