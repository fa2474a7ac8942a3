"""Substring deduplication of long word sequences using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be moved
into the set by a common shift smaller than the period. Short *anchor* windows are hashed only at
the covered positions, about a third of the total. Two identical windows then contain an anchor at
the same offset, so only duplicate anchors are extended, in every alignment, to full windows.
Exact duplicates of an earlier document skip the extension step.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from kinfold.llm.arrays import find_sequence_indices, concat_ranges
from kinfold.llm.batches import Batches, rebatch_by_size
from kinfold.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_on_document_key,
    select_keyed_texts,
)
from kinfold.llm.scaling import materialize_large
from kinfold.llm.spans import SPANS_TYPE, Spans, remove_byte_ranges
from kinfold.llm.words import Words
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.operators.skew import lookup_join

_BATCH_BYTES = 4 * 2**20
_MAX_PERIOD = 31
_POSITION_SCHEMA = f"lane INT, {KEY_SCHEMA}, position INT"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest residue set whose differences cover every residue modulo ``period``."""
    candidates = (
        (0, *residues)
        for size in range(period)
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _build_position_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, settled: np.ndarray
) -> dict:
    """Build the document key, position and ``lane`` (shuffle salt) columns for each window.

    Windows in lane 0 are compared across batches. ``settled`` flags windows already identified as
    duplicates within their batch. These are salted by row to avoid skew, so even a very common
    passage contributes only one row per batch to lane 0.
    """
    rows = find_sequence_indices(words.texts, starts)
    return {
        "lane": (settled * (rows + 1)).astype(np.int32),
        **{column: batch[column].take(rows) for column in KEY_COLUMNS},
        "position": (starts - words.texts[rows]).astype(np.int32),
    }


def _first_occurrence_indices(values: pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _hash_anchors(batches: Batches, anchor_words: int, period: int) -> Batches:
    in_cover = np.isin(np.arange(period), difference_cover(period))
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        words = Words.split(batch["text"])
        counts = np.maximum(words.counts - anchor_words + 1, 0)
        starts = concat_ranges(words.texts[:-1], counts)[
            in_cover[concat_ranges(0, counts) % period]
        ]
        digests = words.digests(starts, starts + anchor_words, xxhash.xxh3_64_digest)
        hashes = pa.array(np.frombuffer(digests, np.int64))
        first_idx = _first_occurrence_indices(hashes)
        position_cols = _build_position_columns(
            batch, words, starts, settled=starts[first_idx] < starts
        )
        yield pa.record_batch(
            {
                "anchor": hashes,
                **position_cols,
                "shared": np.bincount(first_idx)[first_idx] > 1,
            }
        )


def _decode_marked_positions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word position of every bit set by ``_mark``."""
    blocks, bits = (field.to_numpy() for field in batch["marks"].flatten().flatten())
    entry_idx, bit_idx = np.divmod(
        np.unpackbits(bits.view(np.uint8), bitorder="little").nonzero()[0], 64
    )
    return (
        batch["marks"].value_parent_indices().to_numpy()[entry_idx],
        blocks[entry_idx] * 64 + bit_idx,
    )


def _deduplicate_sorted_rows(batches: Batches) -> Batches:
    """Rebatch key-sorted rows and drop consecutive duplicate keys within each batch."""
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        id_diffs, checksum_diffs = (
            np.diff(_first_occurrence_indices(batch[column]), prepend=-1)
            for column in KEY_COLUMNS
        )
        yield batch.filter((id_diffs != 0) | (checksum_diffs != 0))


def _extend_anchors(batches: Batches, window: int, period: int) -> Batches:
    for batch in _deduplicate_sorted_rows(batches):
        words = Words.split(batch["text"])
        rows, anchor_positions = _decode_marked_positions(batch)
        min_starts = np.maximum(anchor_positions - period + 1, 0)
        max_starts = np.minimum(anchor_positions, words.counts[rows] - window)
        is_valid = min_starts <= max_starts
        span_starts, span_stops = Spans.merged(
            rows[is_valid], min_starts[is_valid], max_starts[is_valid] + 1
        ).absolute(words.texts)
        starts = concat_ranges(span_starts, span_stops - span_starts)
        digests = pa.py_buffer(
            words.digests(starts, starts + window, xxhash.xxh3_128_digest)
        )
        first_idx = _first_occurrence_indices(
            pa.Array.from_buffers(pa.binary(16), len(starts), [None, digests])
        )
        hash_high, hash_low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        position_cols = _build_position_columns(
            batch, words, starts, settled=starts[first_idx] < starts
        )
        yield pa.record_batch({"high": hash_high, "low": hash_low, **position_cols})


def _remove_windows(batches: Batches, window: int) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        words = Words.split(batch["text"])
        rows, starts = _decode_marked_positions(batch)
        duplicate_rows = np.flatnonzero(
            np.asarray(batch["is_copy"].is_valid()) & (words.counts >= window)
        )
        spans = Spans.merged(
            np.append(rows, duplicate_rows),
            np.append(starts, np.zeros_like(duplicate_rows)),
            np.append(starts + window, words.counts[duplicate_rows]),
        )
        byte_starts, byte_stops = (
            words.offsets[bounds] for bounds in spans.absolute(words.texts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "spans": spans.lists(len(batch)),
                "kept": remove_byte_ranges(
                    words.data, words.offsets[words.texts], byte_starts, byte_stops
                ),
            }
        )


def _mark(positions: DataFrame, condition: str) -> DataFrame:
    """Aggregate the positions matching ``condition`` into a sparse ``marks`` bitmap per document."""
    matched = with_columns(positions, chosen=condition, block="position DIV 64").filter(
        "chosen"
    )
    blocks = aggregate_by(
        matched, [*KEY_COLUMNS, "block"], bits="bit_or(shiftleft(1L, position % 64))"
    )
    return materialize_large(
        aggregate_by(blocks, KEY_COLUMNS, marks="collect_list(struct(block, bits))"),
        "marks",
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier documents. All their windows are duplicates too."""
    digests = texts.selectExpr(*KEY_COLUMNS, "unhex(sha2(text, 256)) AS digest")
    digests = materialize_large(digests.distinct(), "digests")
    first_docs = aggregate_by(digests, ["digest"], first="min(struct(doc_id))")
    duplicates = lookup_join(digests, first_docs, ["digest"]).filter(
        "struct(doc_id) <> first"
    )
    return materialize_large(
        duplicates.selectExpr(*KEY_COLUMNS, "TRUE AS is_copy"), "copies"
    )


def remove_repeated_words(
    documents: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are
    ordered by ``doc_id``, then by start position, so the first occurrence of each passage is kept.
    Duplicates are detected on the original input by comparing 128-bit window hashes. Anchors span
    ``window - period + 1`` words: a longer period hashes fewer anchors but gives more false
    positive candidates.

    Returns one row per input row with ``doc_id``, ``n_words``, the maximal removed word ``spans``,
    and ``text``, the remaining words joined by spaces. No words are removed from null, empty or
    short texts. Different texts with the same id are ordered by hash. Duplicate input rows are not
    deduplicated against each other and produce the same result.
    """
    if not 1 <= period <= min(window, _MAX_PERIOD):
        raise ValueError(
            f"period must be between 1 and the window, and at most {_MAX_PERIOD}"
        )
    texts = select_keyed_texts(documents)

    # Sort so that a retried task produces the same batches, and therefore the same lanes.
    anchors = texts.sortWithinPartitions(*KEY_COLUMNS).mapInArrow(
        partial(_hash_anchors, anchor_words=window - period + 1, period=period),
        f"anchor BIGINT, {_POSITION_SCHEMA}, shared BOOLEAN",
    )
    shared_anchors = _mark(
        anchors, "shared OR count(*) OVER (PARTITION BY anchor, lane) > 1"
    )

    exact_duplicates = _find_exact_duplicates(texts)
    candidates = join_on_document_key(
        texts, join_on_document_key(shared_anchors, exact_duplicates, "anti"), "inner"
    ).sortWithinPartitions(*KEY_COLUMNS)
    windows = candidates.mapInArrow(
        partial(_extend_anchors, window=window, period=period),
        f"high BIGINT, low BIGINT, {_POSITION_SCHEMA}",
    )
    rank_expr = (
        "rank() OVER (PARTITION BY high, low, lane ORDER BY doc_id, checksum, position)"
    )
    duplicate_windows = _mark(windows, f"lane > 0 OR {rank_expr} > 1")

    schema = f"doc_id BIGINT, n_words BIGINT, spans {SPANS_TYPE}, kept BINARY"
    marked_texts = join_on_document_key(
        texts, union_all([duplicate_windows, exact_duplicates])
    )
    deduplicated = marked_texts.mapInArrow(
        partial(_remove_windows, window=window), schema
    )
    return with_columns(deduplicated, text="rtrim(CAST(kept AS STRING))").drop("kept")
