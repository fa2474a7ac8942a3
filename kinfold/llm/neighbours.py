"""Approximate maximum inner product search using a permutation index.

Each vector is represented by its nearest pivots in rank order, and added with that rank to each
pivot's posting list (Amato and Savino, "Approximate Similarity Search in Metric Spaces using
Inverted Files", 2008). A query scans the posting lists of its own nearest pivots to compute the
Spearman footrule distance between the two rankings, and the closest vectors are reranked by exact
inner product.

The index is a table of bounded-size segments, each with its own posting lists. Queries are
broadcast to it in blocks, so neither side is shuffled and no pivot can become a hot key.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from kinfold.llm.arrays import lengths_to_offsets
from kinfold.llm.batches import Batches, rebatch_by_group
from kinfold.llm.scaling import search_in_blocks, repartition_and_sort
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.sources.scratch import materialize

# Approximate rows per pivot in a segment, which determines the length of its posting lists.
ROWS_PER_PIVOT = 4

# Candidates are ranked by 16-bit keys, which sort in linear time.
_KEY_RANGE = 2**15 - 1
# With fewer tracked candidates, a search over similar vectors could stop early by chance.
_MIN_TRACKED_CANDIDATES = 8
_SEGMENT_SCHEMA = (
    "ids ARRAY<BIGINT>, vectors ARRAY<ARRAY<DOUBLE>>, "
    "files ARRAY<BIGINT>, members ARRAY<INT>, ranks ARRAY<SMALLINT>"
)
_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``vector`` for each searchable row.

    Rows are dropped if their id is null, or their ``embedding`` is null, empty, all zeros or has a
    null or non-finite component. Rows are deduplicated by id, keeping the maximum vector.
    """
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    ).filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> abs(x) < double('Infinity'))"
    )
    return aggregate_by(vectors, ["vec_id"], vector="max(vector)")


def _to_padded_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Stack vectors into a zero-padded matrix with at least ``width`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=1))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(np.abs(matrix), axis=1)


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select unit-length pivots from the sample by farthest-first traversal.

    Random sampling would waste a third of the pivots on a vector repeated in a third of the rows.
    """
    unit_vectors = sample / _row_norms(sample)[:, None]
    max_similarity = np.full(len(unit_vectors), -np.inf)
    selected = []
    for _ in range(min(num_pivots, len(unit_vectors))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def find_nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots by angle, nearest first."""
    distances = -matrix[:, : pivots.shape[1]] @ pivots.T
    nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
    order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
    return np.take_along_axis(nearest, order, axis=1)


def _build_index_segments(batches: Batches, pivots: np.ndarray, prefix: int) -> Batches:
    for segment in rebatch_by_group(batches, "segment", 1):
        segment = segment.sort_by("vec_id")
        matrix = _to_padded_matrix(segment["vector"], pivots.shape[1])
        pivot_ids = find_nearest_pivots(matrix, pivots, prefix).ravel()
        members, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), prefix)
        columns = {
            "ids": segment["vec_id"],
            "vectors": segment["vector"],
            "files": lengths_to_offsets(np.bincount(pivot_ids, minlength=len(pivots))),
            "members": members.astype(np.int32),
            "ranks": ranks.astype(np.int16),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(v)], v)
                for name, v in columns.items()
            }
        )


def _assign_query_pivots(batches: Batches, pivots: np.ndarray, prefix: int) -> Batches:
    for batch in batches:
        nearest = find_nearest_pivots(
            _to_padded_matrix(batch["vector"], pivots.shape[1]), pivots, prefix
        )
        yield batch.append_column(
            "pivots", pa.array(list(nearest), pa.list_(pa.int32()))
        )


def _kth_largest_score(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


class IndexSegment:
    """One row of the index: a subset of the vectors and a posting list for each pivot."""

    def __init__(self, row: pa.RecordBatch):
        self.ids, offsets, members, ranks = (
            row[name].flatten().to_numpy()
            for name in ("ids", "files", "members", "ranks")
        )
        self._members = np.split(members, offsets[1:-1])
        self._ranks = np.split(ranks, offsets[1:-1])
        self._file_sizes = np.diff(offsets)
        self._vectors = _to_padded_matrix(row["vectors"].flatten())
        norms = _row_norms(self._vectors)
        self._lengths = norms / norms.max()

    def footrule(self, pivots: list[int]) -> np.ndarray:
        """Compute each vector's footrule distance to a query with the given nearest pivots.

        Pivots outside a prefix are ranked just after it, so only shared pivots lower the distance.
        """
        prefix = len(pivots)
        members = np.concatenate(
            [self._members[pivot] for pivot in pivots], dtype=np.int64
        )
        vector_ranks = np.concatenate([self._ranks[pivot] for pivot in pivots])
        query_ranks = np.repeat(
            np.arange(prefix, dtype=vector_ranks.dtype), self._file_sizes[pivots]
        )
        overlap = np.bincount(
            members, prefix - np.maximum(query_ranks, vector_ranks), len(self.ids)
        )
        return prefix * (prefix + 1) - 2 * overlap

    def search(
        self, query_id: int, vector: np.ndarray, pivots: list[int], k: int, watched: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` candidates, including ties.

        The number of candidates is adaptive. They are reranked in footrule order, doubling the
        total each round, until the latest round contributes at most 5% of the top ``watched``.
        """
        distances = self.footrule(pivots)
        # The footrule only approximates the angle, and a large norm can outweigh a wide angle.
        keys = (distances - distances.mean() - 3 * distances.std()) * self._lengths
        keys *= _KEY_RANGE / (abs(keys).max() or 1)
        ranking = np.argsort(keys.astype(np.int16), kind="stable")
        ranking = ranking[self.ids[ranking] != query_id]
        width = min(len(vector), self._vectors.shape[1])
        scores = np.empty(0)
        while len(indices := ranking[len(scores) : max(2 * len(scores), 4 * k, 64)]):
            candidates = self._vectors.take(indices, axis=0)
            new_scores = np.einsum("ij,j", candidates[:, :width], vector[:width])
            scores = np.concatenate([scores, new_scores])
            if (
                np.count_nonzero(new_scores >= _kth_largest_score(scores, watched))
                <= watched // 20
            ):
                break
        top_indices = np.flatnonzero(scores >= _kth_largest_score(scores, k))
        return self.ids[ranking[top_indices]], scores[top_indices]


def _search_segments(
    batches: Batches, queries: Broadcast, k: int, watched: int
) -> Batches:
    table = queries.value
    query_ids = table["vec_id"].to_pylist()
    pivots = table["pivots"].to_pylist()
    vectors = _to_padded_matrix(table["vector"].combine_chunks())
    top_k_by_query = {}
    for batch in batches:
        for row in range(len(batch)):
            segment = IndexSegment(batch[row : row + 1])
            for query in zip(query_ids, vectors, pivots, strict=True):
                ids, scores = segment.search(*query, k, watched)
                if previous := top_k_by_query.get(query[0]):
                    ids, scores = np.append(previous[0], ids), np.append(
                        previous[1], scores
                    )
                top_indices = np.lexsort([ids, -scores])[:k]
                top_k_by_query[query[0]] = ids[top_indices], scores[top_indices]
    if top_k_by_query:
        ids, scores = zip(*top_k_by_query.values(), strict=True)
        yield pa.record_batch(
            {
                "query_id": np.repeat(
                    list(top_k_by_query), [len(vec_ids) for vec_ids in ids]
                ),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )


@dataclass(frozen=True)
class PermutationIndex:
    """An index made up of the pivots, the permutation prefix length and the segment table."""

    pivots: np.ndarray
    prefix: int
    segments: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: int = 1_024,
        prefix: int = 64,
        sample_rows: int = 4_096,
        seed: int = 0,
    ) -> "PermutationIndex":
        """Index all valid vectors, selecting pivots from a sample of at most ``sample_rows``.

        See ``select_valid_vectors`` for which rows are valid. A query reads
        ``prefix ** 2 / pivots`` postings per indexed row, so use more pivots for a large table:
        a few times the square root of its row count.
        """
        vectors = materialize(select_valid_vectors(embeddings), "vectors")
        sample = (
            vectors.orderBy(xxhash64(lit(seed), "vec_id")).limit(sample_rows).toArrow()
        )
        pivot_vectors = _select_farthest_pivots(
            _to_padded_matrix(sample["vector"].combine_chunks()), pivots
        )
        prefix = min(prefix, len(pivot_vectors))
        num_segments = max(math.ceil(vectors.count() / (ROWS_PER_PIVOT * pivots)), 1)
        segmented = with_columns(
            vectors, segment=f"pmod(xxhash64(vec_id), {num_segments})"
        )
        build_segments = partial(
            _build_index_segments, pivots=pivot_vectors, prefix=prefix
        )
        segments = repartition_and_sort(segmented, "segment").mapInArrow(
            build_segments, _SEGMENT_SCHEMA
        )
        return cls(pivot_vectors, prefix, materialize(segments, "permutation-index"))

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Find the approximate top ``k`` neighbours by inner product for each valid query vector.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``, with ties
        broken by ascending id. A query never matches its own id, and returns all candidates if
        there are fewer than ``k``. Queries are filtered by ``select_valid_vectors``, and vectors
        of different dimensions are treated as zero-padded.
        """
        if k < 1:
            raise ValueError("k must be positive")
        assign_pivots = partial(
            _assign_query_pivots, pivots=self.pivots, prefix=self.prefix
        )
        valid_queries = select_valid_vectors(queries).filter(lit(len(self.pivots) > 0))
        num_tracked = max(k, _MIN_TRACKED_CANDIDATES)
        candidates = search_in_blocks(
            valid_queries.mapInArrow(
                assign_pivots, "vec_id BIGINT, vector ARRAY<DOUBLE>, pivots ARRAY<INT>"
            ),
            "8L * size(vector) + 4 * size(pivots) + 16",
            lambda block: self.segments.mapInArrow(
                partial(_search_segments, queries=block, k=k, watched=num_tracked),
                _RESULT_SCHEMA,
            ),
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
            f"rank <= {k}"
        )
