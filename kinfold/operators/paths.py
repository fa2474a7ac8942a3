"""Shortest distances in a graph split into bounded-size partitions (the ``piece`` column).

Each task traverses its partitions completely, so the number of Spark iterations depends on how
often a shortest path crosses a partition boundary, not on the path length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.skew import lookup_join, shuffle_partitions
from kinfold.sources.scratch import materialize

# Small graph partitions are batched into searches of roughly this many arcs.
ARCS_PER_SEARCH = 100_000

_UNREACHED = 2**62


def _search(arcs: pa.Table) -> pa.Table:
    """Run a breadth-first search from all source vertices with a known ``distance``."""
    endpoints = pa.concat_arrays(
        [*arcs["src"].chunks, *arcs["dst"].chunks]
    ).dictionary_encode()
    vertices = endpoints.dictionary.to_numpy()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    distance = np.full(len(vertices), _UNREACHED)
    distance[src] = arcs["distance"].to_numpy()
    degree = np.bincount(src, minlength=len(vertices))
    end_offsets = np.cumsum(degree)
    neighbours = dst[np.argsort(src)]

    frontier = np.flatnonzero(distance < _UNREACHED)
    while len(frontier):
        counts = degree[frontier]
        positions = np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
        targets = neighbours[positions + np.arange(len(positions))]
        new_distances = np.repeat(distance[frontier] + 1, counts)
        is_shorter = new_distances < distance[targets]
        np.minimum.at(distance, targets[is_shorter], new_distances[is_shorter])
        frontier = np.unique(targets[is_shorter])
    reached = distance < _UNREACHED
    return pa.table({"vertex": vertices[reached], "distance": distance[reached]})


def _expand_frontier(
    arcs: DataFrame, frontier: DataFrame, num_batches: int
) -> DataFrame:
    """Compute the shortest distances reachable from the frontier within each graph partition."""
    seeded = with_columns(
        lookup_join(arcs, frontier.selectExpr("vertex AS src", "distance"), ["src"]),
        distance=f"coalesce(distance, {_UNREACHED})",
        piece=f"pmod(xxhash64(piece), {num_batches})",
    )
    reached = seeded.groupBy("piece").applyInArrow(
        _search, "vertex BIGINT, distance BIGINT"
    )
    return aggregate_by(reached, ["vertex"], distance="min(distance)")


def shortest_distances(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``vertex`` with its ``distance`` in arcs from the nearest source.

    Args:
        arcs: Directed arcs from ``src`` to ``dst`` (integer vertices), partitioned by ``piece``.
            ``is_cut`` is true if the arc's component spans multiple partitions.
        sources: The vertices at distance 0, in the column ``vertex``.
    """
    arcs = materialize(arcs.selectExpr("piece", "is_cut", "src", "dst"), "arcs")
    num_batches = max(shuffle_partitions(arcs) * 4, arcs.count() // ARCS_PER_SEARCH)
    sources = sources.selectExpr("vertex", "0L AS distance")
    unsplit_arcs, split_arcs = (
        arcs.filter(predicate).drop("is_cut") for predicate in ("NOT is_cut", "is_cut")
    )
    unsplit_distances = _expand_frontier(unsplit_arcs, sources, num_batches)
    if split_arcs.isEmpty():
        return unsplit_distances

    distances, frontier = sources.limit(0), sources
    while not frontier.isEmpty():
        frontier_arcs = lookup_join(
            split_arcs, frontier.selectExpr("vertex AS src"), ["src"], "left_semi"
        )
        active_arcs = lookup_join(
            split_arcs, frontier_arcs.select("piece").distinct(), ["piece"], "left_semi"
        )
        new_distances = _expand_frontier(active_arcs, frontier, num_batches)
        compared = new_distances.join(
            distances.withColumnRenamed("distance", "so_far"), "vertex", "left"
        )
        improved = compared.filter("so_far IS NULL OR distance < so_far").drop("so_far")
        frontier = materialize(improved, "frontier")
        distances = materialize(
            distances.join(frontier, "vertex", "left_anti").union(frontier), "distances"
        )
    return unsplit_distances.union(distances)
