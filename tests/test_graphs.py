"""Tests for distributed connected components and shortest paths against brute force."""

import random
from collections import defaultdict, deque
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from kinfold.operators import components, paths
from kinfold.operators.frames import create_local_df
from kinfold.operators.paths import shortest_distances
from kinfold.plans import people
from tests.support import record, values, write_tables


def distances_from(edges, source):
    """Return the BFS distance from the source to every vertex reachable by directed edges."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {source: 0}, deque([source])
    while queue:
        vertex = queue.popleft()
        for neighbour in adjacency[vertex]:
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


@pytest.mark.parametrize(("node_type", "name"), [("BIGINT", int), ("STRING", str)])
def test_connected_components_of_chain_star_and_random_edges(
    spark, settings, node_type, name
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    chain = list(pairwise(range(3_000)))
    star = [(2**62, n) for n in range(5_000, 7_000)]
    random_edges = [
        (-rng.randrange(1, 300), -rng.randrange(1, 300)) for _ in range(150)
    ]
    edges = [
        (name(a), name(b)) for a, b in chain + star + random_edges + [(9_999, 9_999)]
    ]

    nodes_by_component = defaultdict(set)
    edges_df = create_local_df(spark, edges, f"src {node_type}, dst {node_type}")
    for node, component in components.connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    symmetric_edges = edges + [(b, a) for a, b in edges]
    assert all(
        members == set(distances_from(symmetric_edges, label))
        for label, members in nodes_by_component.items()
    )
    assert set().union(*nodes_by_component.values()) == {
        node for edge in edges for node in edge
    }


@pytest.mark.parametrize("batch_rows", [10_000, 1_000_000])
def test_contracts_large_partition_in_bounded_batches(batch_rows):
    src = np.arange(0, 2_000_000, 2)
    edges = pa.table({"src": src, "dst": src + 1, "src_rank": src, "dst_rank": src + 1})
    batches = list(components._find_local_roots(iter(edges.to_batches(batch_rows))))
    assert max(map(len, batches)) < 300_000
    result = pa.Table.from_batches(batches).sort_by("node")
    assert np.array_equal(result["node"], np.arange(2_000_000))
    assert np.array_equal(result["leader"], np.repeat(src, 2))


def test_finds_shortest_path_across_graph_partitions(spark):
    long_path = [(0, True, a, b) for a, b in pairwise(range(200))]
    short_path = [(1, True, 0, 500), (2, True, 500, 501), (1, True, 501, 150)]
    other_component = [(3, False, 1_000, 1_001), (3, False, 1_002, 1_001)]
    edges = long_path + short_path + other_component
    distances_df = shortest_distances(
        create_local_df(
            spark, edges, "piece BIGINT, is_cut BOOLEAN, src BIGINT, dst BIGINT"
        ),
        create_local_df(spark, [(0,), (1_000,)], "vertex BIGINT"),
    )
    endpoints = [edge[2:] for edge in edges]
    assert dict(distances_df.collect()) == distances_from(
        endpoints, 0
    ) | distances_from(endpoints, 1_000)


def test_searches_small_graph_partitions_in_bounded_batches(
    spark, settings, monkeypatch
):
    def count_edges(edges):
        return pa.table({"vertex": edges["src"][:1], "distance": [len(edges)]})

    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(paths, "_search", count_edges)
    edges_df = spark.range(1, 800_001).selectExpr(
        "id AS piece", "FALSE AS is_cut", "id AS src", "-id AS dst"
    )
    batch_sizes = values(
        shortest_distances(edges_df, spark.range(1).toDF("vertex")), "distance"
    )
    assert sum(batch_sizes) == 800_000
    assert max(batch_sizes) < 120_000


def test_traces_chain_of_alternating_phone_and_ip_matches(spark, tmp_path):
    visits = [
        record(
            email_address=None, phone_number=f"p{n // 2}", ip_address=f"i{(n + 1) // 2}"
        )
        for n in range(2_000)
    ]
    traced_df = people.trace_cluster_links(
        spark, write_tables(tmp_path, rapid_feed=visits)
    )
    expected = [(n + 1, n, n, 2 if n % 2 else 3) for n in range(1, 2_000)]
    assert sorted(values(traced_df, "record_id", "hops", "via_id", "rule")) == expected
