"""Detect benchmark contamination in a training corpus using suffix arrays.

The corpus is never shuffled. Each task builds word-level suffix arrays over shards of its
partition and binary-searches them for every benchmark suffix. The benchmark is broadcast in
blocks of bounded size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinfold.llm.arrays import (
    lengths_to_offsets,
    find_sequence_indices,
    concat_ranges,
    run_start_mask,
)
from kinfold.llm.batches import Batches, rebatch_by_size, to_list_array
from kinfold.llm.corpus import (
    CHECKSUM_EXPR,
    KEY_COLUMNS,
    KEY_SCHEMA,
    TEXT_BYTES_EXPR,
    join_on_document_key,
    select_keyed_texts,
)
from kinfold.llm.scaling import search_in_blocks
from kinfold.llm.spans import SPANS_TYPE, Spans
from kinfold.llm.suffix_arrays import SuffixMatcher, sort_suffixes
from kinfold.llm.words import ALPHANUMERIC_TABLE, Words
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.sources.scratch import materialize

SHARD_BYTES = 4 * 2**20

# The end-of-document and out-of-vocabulary sentinels differ, so no match extends past either.
_DOCUMENT_END, _FOREIGN, _FIRST_WORD = range(3)

_MERGE_SPANS_EXPR = f"""
    aggregate(
        array_sort(spans),
        CAST(array() AS {SPANS_TYPE}),
        (done, span) -> IF(
            span.start <= try_element_at(done, -1).stop,
            array_append(slice(done, 1, size(done) - 1), named_struct(
                'start', element_at(done, -1).start,
                'stop', greatest(element_at(done, -1).stop, span.stop))),
            array_append(done, span)))
"""


class _BenchmarkBlock:
    """A block of benchmark items, tokenized into words."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].combine_chunks()
        words = Words.split(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        self.codes, self.vocabulary = words.encode()
        self.offsets = words.texts
        self.item = np.repeat(np.arange(len(self.ids)), words.counts)
        self.position = concat_ranges(0, words.counts)
        self.item_words = words.counts[self.item]


class _ShardIndex:
    """A word-level suffix array over a shard of documents, used to look up benchmark suffixes.

    A benchmark suffix is identified by the index of its first word.
    """

    def __init__(self, texts: pa.Array, benchmark: _BenchmarkBlock):
        words = Words.split(texts, ALPHANUMERIC_TABLE)
        codes, vocabulary = words.encode()
        shard_symbols = np.insert(codes + _FIRST_WORD, words.texts[1:], _DOCUMENT_END)
        benchmark_codes = (
            pc.index_in(vocabulary, benchmark.vocabulary).fill_null(-1).to_numpy()
        )
        code_to_symbol = np.full(
            len(benchmark.vocabulary), _FOREIGN, dtype=shard_symbols.dtype
        )
        code_to_symbol[benchmark_codes[benchmark_codes >= 0]] = (
            np.flatnonzero(benchmark_codes >= 0) + _FIRST_WORD
        )
        query_symbols = np.insert(
            code_to_symbol[benchmark.codes], benchmark.offsets[1:], _FOREIGN
        )

        self.word_counts = words.counts
        self._offsets = words.texts + np.arange(len(words.texts))
        self._order = sort_suffixes(shard_symbols)
        self._buckets = lengths_to_offsets(
            np.bincount(shard_symbols, minlength=_FIRST_WORD)
        )
        self._symbols = np.concatenate([shard_symbols, query_symbols])
        self._suffixes = (
            len(shard_symbols) + np.arange(len(benchmark.item)) + benchmark.item
        )
        self._matcher = SuffixMatcher(self._symbols)

    def _bisect(
        self, starts: np.ndarray, lengths: np.ndarray, past_equal: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's insertion point and longest common prefix length with a neighbour.

        The binary search starts from the bucket of the benchmark passage's first word. The prefix
        shared with both bounds is not compared again.
        """
        bounds = self._buckets[self._symbols[starts] + np.array([[0], [1]])]
        bound_lcps = np.tile(np.sign(bounds[1] - bounds[0]), (2, 1))
        while len(pending := np.flatnonzero(bounds[0] < bounds[1])):
            mid = bounds[:, pending].sum(axis=0) // 2
            shard_starts = self._order[mid]
            query_starts = starts[pending]
            limit = lengths[pending]
            lcp = bound_lcps[:, pending].min(axis=0)
            lcp += self._matcher.lengths(
                shard_starts + lcp, query_starts + lcp, limit - lcp
            )
            is_smaller = (
                self._symbols[shard_starts + lcp] < self._symbols[query_starts + lcp]
            )
            search_right = np.where(lcp == limit, past_equal, is_smaller)
            bounds[1 - search_right, pending] = mid + search_right
            bound_lcps[1 - search_right, pending] = lcp
        return bounds[0], bound_lcps.max(axis=0)

    def longest_matches(self) -> np.ndarray:
        """Return the word count of each benchmark suffix's longest prefix found in any document."""
        max_lengths = np.full(len(self._suffixes), len(self._symbols))
        return self._bisect(self._suffixes, max_lengths, past_equal=False)[1]

    def slots(
        self, suffixes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array index and occurrence count for each suffix's prefix."""
        lower, _ = self._bisect(self._suffixes[suffixes], lengths, past_equal=False)
        upper, _ = self._bisect(self._suffixes[suffixes], lengths, past_equal=True)
        return lower, upper - lower

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map suffix array indices to document rows and word offsets within those documents."""
        rows = find_sequence_indices(self._offsets, self._order[indices])
        return rows, self._order[indices] - self._offsets[rows]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs of non-negative integers."""
    base = int(right.max(initial=0)) + 1
    return np.divmod(np.unique(left * base + right), base)


def _find_matching_windows(batches: Batches, items: Broadcast, window: int) -> Batches:
    benchmark = _BenchmarkBlock(items.value)
    required_lengths = np.minimum(benchmark.item_words, window)
    for batch in rebatch_by_size(batches, SHARD_BYTES):
        shard = _ShardIndex(batch["text"], benchmark)
        suffixes = np.flatnonzero(shard.longest_matches() >= required_lengths)
        lengths = required_lengths[suffixes]
        lower_bounds, counts = shard.slots(suffixes, lengths)

        # Deduplicate passages shared by multiple items so that each is located only once.
        _, unique_indices, suffix_to_passage = np.unique(
            lower_bounds * (window + 1) + lengths, True, True
        )
        passages = np.repeat(np.arange(len(unique_indices)), counts[unique_indices])
        rows, starts = shard.locate(
            concat_ranges(lower_bounds[unique_indices], counts[unique_indices])
        )
        spans = Spans.merged(rows, starts, starts + lengths[unique_indices][passages])

        rows, passages = _distinct_pairs(rows, passages)
        passage_keys, item_indices = _distinct_pairs(
            suffix_to_passage, benchmark.item[suffixes]
        )
        item_counts = np.bincount(passage_keys)[passages]
        matched_items = item_indices[
            concat_ranges(np.searchsorted(passage_keys, passages), item_counts)
        ]
        rows, matched_items = _distinct_pairs(
            np.repeat(rows, item_counts), matched_items
        )
        yield pa.record_batch(
            {
                **{column: batch[column] for column in KEY_COLUMNS},
                "n_words": shard.word_counts,
                "spans": spans.lists(len(batch)),
                "item_ids": to_list_array(
                    len(batch), rows, benchmark.ids.take(matched_items)
                ),
            }
        )


def _find_longest_matches(batches: Batches, items: Broadcast) -> Batches:
    benchmark = _BenchmarkBlock(items.value)
    for batch in rebatch_by_size(batches, SHARD_BYTES):
        batch = batch.sort_by("doc_id", null_placement="at_start")
        shard = _ShardIndex(batch["text"], benchmark)
        lengths = shard.longest_matches()
        sort_order = np.lexsort([-lengths, benchmark.item])
        best_suffixes = sort_order[
            run_start_mask(benchmark.item) & (lengths[sort_order] > 0)
        ]
        lower_bounds, counts = shard.slots(best_suffixes, lengths[best_suffixes])
        rows, starts = shard.locate(concat_ranges(lower_bounds, counts))
        suffixes = np.repeat(best_suffixes, counts)
        first_matches = np.lexsort([starts, rows, suffixes])[run_start_mask(suffixes)]
        yield pa.record_batch(
            {
                "item_id": benchmark.ids.take(benchmark.item[best_suffixes]),
                "n_words": lengths[best_suffixes],
                "item_start": benchmark.position[best_suffixes],
                "doc_id": batch["doc_id"].take(rows[first_matches]),
                "doc_start": starts[first_matches],
            }
        )


def _search(
    documents_df: DataFrame, benchmark_df: DataFrame, search_fn, schema: str
) -> DataFrame:
    texts_df = select_keyed_texts(documents_df)
    items_df = benchmark_df.selectExpr(
        "CAST(item_id AS STRING) AS item_id", f"{TEXT_BYTES_EXPR} AS text"
    )
    return search_in_blocks(
        items_df,
        "length(text) + coalesce(octet_length(item_id), 0) + 8",
        lambda block: texts_df.mapInArrow(partial(search_fn, items=block), schema),
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    max_percent: float = 5,
) -> DataFrame:
    """Report each document's word n-gram overlap with the benchmark items.

    ``benchmark_df`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. An n-gram is ``window`` consecutive words of an
    item, or the whole item if it is shorter. A document is ``contaminated`` if it has at least one
    match and matched words make up at least ``max_percent`` percent of its words.

    Returns ``doc_id``, the text's ``checksum``, ``n_words``, ``n_hit``, the merged ``spans`` of
    matched words, the sorted ``item_ids`` as strings and ``contaminated``. In both tables, null
    and empty texts have no words and duplicate rows count once. Items with a null id still match
    but are omitted from ``item_ids``. If the benchmark is empty, no document is contaminated.
    """
    if window < 1:
        raise ValueError("window must be positive")
    schema = f"{KEY_SCHEMA}, n_words BIGINT, spans {SPANS_TYPE}, item_ids ARRAY<STRING>"
    matches_df = _search(
        documents_df,
        benchmark_df,
        partial(_find_matching_windows, window=window),
        schema,
    )
    aggregated_df = aggregate_by(
        matches_df,
        [*KEY_COLUMNS, "n_words"],
        blocks_hit="count_if(size(spans) > 0)",
        spans="flatten(collect_set(spans))",
        item_ids="array_sort(array_distinct(array_compact(flatten(collect_set(item_ids)))))",
    )
    merged_df = with_columns(
        aggregated_df, spans=f"IF(blocks_hit > 1, {_MERGE_SPANS_EXPR}, spans)"
    )
    hit_counts_df = with_columns(
        merged_df, n_hit="aggregate(spans, 0L, (n, span) -> n + span.stop - span.start)"
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= max_percent * col("n_words")
    )
    return hit_counts_df.select(
        *KEY_COLUMNS,
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        is_contaminated.alias("contaminated"),
    )


def remove_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    max_percent: float = 5,
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``; keep the rest as is, including duplicates."""
    report_df = find_contamination(documents_df, benchmark_df, window, max_percent)
    contaminated_keys_df = materialize(
        report_df.filter("contaminated").select(*KEY_COLUMNS), "contaminated"
    )
    keyed_df = documents_df.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{CHECKSUM_EXPR} AS checksum",
        "struct(*) AS row",
    )
    return join_on_document_key(keyed_df, contaminated_keys_df, "anti").select("row.*")


def longest_matches(documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Find each benchmark item's longest word sequence that appears verbatim in any document.

    Returns ``item_id`` as a string, ``n_words``, and the match location as ``item_start``,
    ``doc_id`` and ``doc_start``. Ties are broken by those three columns, ascending. Items that
    share no word with the corpus are omitted. Tokenization matches ``find_contamination``.
    """
    schema = "item_id STRING, n_words BIGINT, item_start BIGINT, doc_id BIGINT, doc_start BIGINT"
    matches_df = _search(documents_df, benchmark_df, _find_longest_matches, schema)
    best_match_expr = (
        "min(struct(-n_words AS rank, n_words, item_start, doc_id, doc_start))"
    )
    return (
        aggregate_by(matches_df, ["item_id"], best=best_match_expr)
        .select("item_id", "best.*")
        .drop("rank")
    )
