"""Test the permutation index against brute-force inner product search."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinfold.llm import queries, scaling
from kinfold.llm.neighbours import PermutationIndex, IndexSegment, find_nearest_pivots
from kinfold.operators.frames import with_columns, union_all
from tests.llm.support import make_df, collect_sorted_rows


def embeddings(spark, rows):
    return make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def search(embeddings_df, k=20):
    return PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), k
    )


def recall(result_df, matrix):
    inner_products = matrix[::20] @ matrix.T
    rows = result_df.collect()
    assert [row.score for row in rows] == pytest.approx(
        [inner_products[row.query_id // 20, row.vec_id] for row in rows], rel=1e-12
    )
    np.fill_diagonal(inner_products[:, ::20], -np.inf)
    exact_top_k = np.argsort(-inner_products.round(12), axis=1, kind="stable")[:, :20]
    assert len(rows) == exact_top_k.size
    return np.mean([row.vec_id in exact_top_k[row.query_id // 20] for row in rows])


def test_recall_on_sample_embeddings(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    assert recall(queries.nearest_neighbours(spark, medium_dir), matrix) >= 0.9


@pytest.mark.parametrize("kind", ["uniform", "uneven lengths", "a third alike"])
def test_recall_across_segments_and_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(scaling, "BLOCK_BYTES", 100_000)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4_996, 48))
    if kind == "uneven lengths":
        matrix *= rng.lognormal(size=(len(matrix), 1))
    if kind == "a third alike":
        matrix[::3] = matrix[0] + 1e-4 * matrix[::3]
        matrix[::6] = matrix[0]
    assert recall(search(embeddings(spark, enumerate(matrix.tolist()))), matrix) >= 0.9


def test_recall_across_seven_segments_with_high_dimensional_duplicates(
    spark, record_property
):
    matrix = np.random.default_rng(3).normal(size=(25_000, 384))
    matrix[::3] = matrix[0]
    columns = {"vec_id": np.arange(len(matrix)), "embedding": list(matrix)}
    recall_at_k = recall(search(spark.createDataFrame(pa.table(columns))), matrix)
    record_property("recall", recall_at_k)
    assert recall_at_k >= 0.9


def test_search_depth_is_independent_of_segment_count(spark):
    matrix = np.random.default_rng(4).normal(size=(1_500, 48))
    embeddings_df = embeddings(spark, enumerate(matrix.tolist()))
    index = PermutationIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 5 = 0")
    # The vectors in these segments have norms too small to rank in the top k.
    low_norm_df = with_columns(
        index.segments, vectors="transform(vectors, v -> transform(v, x -> x / 1e6))"
    )
    larger_index = replace(
        index, segments=union_all([index.segments, *[low_norm_df] * 6])
    )
    assert sorted(larger_index.search(queries_df).collect()) == sorted(
        index.search(queries_df).collect()
    )


def test_inverted_index_computes_footrule_distance(spark):
    matrix = np.random.default_rng(2).normal(size=(60, 8))
    embeddings_df = embeddings(spark, enumerate(matrix.tolist()))
    index = PermutationIndex.build(embeddings_df, pivots=16, prefix=5)
    nearest_pivots = find_nearest_pivots(matrix, index.pivots, 5)
    ranks = np.full((60, 16), 5)
    np.put_along_axis(ranks, nearest_pivots, np.arange(5), axis=1)
    segment = IndexSegment(index.segments.toArrow().combine_chunks().to_batches()[0])
    assert np.array_equal(
        segment.footrule(nearest_pivots[7].tolist()), abs(ranks - ranks[7]).sum(axis=1)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [(0, [1, 1]), (3, [2, 0]), (2, [0, 2]), (2, [0, 2]), (2, [0, 1])]
    rows += [(4, [-1]), (5, [3, 0, 9])]
    rows += [
        (None, [5, 5]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    actual = collect_sorted_rows(
        search(embeddings(spark, rows)), "query_id", "rank", "vec_id", "score"
    )
    assert actual == [(0, 1, 5, 3.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_empty_without_candidates_or_queries(spark, rows):
    assert search(embeddings(spark, rows)).isEmpty()
