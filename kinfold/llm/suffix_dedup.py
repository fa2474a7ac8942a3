"""Removal of all occurrences of long duplicate byte strings using suffix arrays.

A suffix array of the full corpus does not fit in one task, so the corpus is partitioned such that
identical windows land in the same shard. Each window is keyed by its *anchor* (minimizer), the
fixed-length substring with the lowest hash. Adjacent windows usually share an anchor and are
shuffled together as one *segment*. Only segments with duplicate anchors are fetched and sorted.
Hashes are used only for routing; duplicates are confirmed by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.llm.arrays import (
    lengths_to_offsets,
    find_sequence_indices,
    concat_ranges,
    run_start_mask,
)
from kinfold.llm.batches import (
    Batches,
    to_binary_array,
    rebatch_by_group,
    rebatch_by_size,
    byte_view,
)
from kinfold.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_on_document_key,
    select_keyed_texts,
)
from kinfold.llm.scaling import repartition_and_sort, split_crowds, materialize_large
from kinfold.llm.spans import SPANS_TYPE, Spans, remove_byte_ranges
from kinfold.llm.suffix_arrays import build_lcp_array, two_stage_sort
from kinfold.operators.frames import aggregate_by, union_all
from kinfold.operators.skew import lookup_join

# Target number of segments per shard. Skewed anchors with more segments than this are split.
SHARD_SEGMENTS = 1_000

_BATCH_BYTES = 2**18
_RUN_SCHEMA = f"{KEY_SCHEMA}, anchor BIGINT, start BIGINT, stop BIGINT, recurs BOOLEAN"
_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, anchor BIGINT, start BIGINT, text BINARY"
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start BIGINT, stop BIGINT"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of the given length by combining the hashes of its two halves."""
    hashes, width = data * _HASH_MULTIPLIER, 1
    while width < length:
        step = min(width, length - width)
        left_hashes = hashes[:-step]
        hashes = (left_hashes >> 29 ^ left_hashes) * _HASH_MULTIPLIER + hashes[step:]
        width += step
    return hashes


def _select_window_anchors(
    data: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's anchor of ``length - slack`` bytes."""
    hashes = _hash_substrings(data, length - slack)
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width <= slack:
        step = min(width, slack + 1 - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    positions = (min_keys & 0xFFFFFFFF).view(np.int64)
    return hashes[positions].view(np.int64), positions


def _split_runs_by_anchor(texts: pa.Array, length: int, slack: int) -> Batches:
    """Group the windows of each text into consecutive runs that share an anchor.

    Yields each run's ``row``, ``anchor``, ``start`` and ``stop`` byte offsets within the text, and
    a ``recurs`` flag that is set when the anchor repeats within the run, as in periodic text.
    """
    data, offsets = byte_view(texts)
    last_window_starts = offsets[1:] - length
    boundaries = np.concatenate([offsets, last_window_starts + 1])
    for base in range(0, len(data) - length + 1, _BATCH_BYTES):
        block = data[base : base + _BATCH_BYTES + length - 1]
        anchors, positions = _select_window_anchors(block, length, slack)
        is_run_start = run_start_mask(anchors)
        is_run_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(is_run_start))]
            - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        # Cap the run length: in periodic text, a run can extend beyond one anchor occurrence.
        chunk_counts = (np.diff(starts, append=len(is_run_start)) + slack) // (
            slack + 1
        )
        starts = np.repeat(starts, chunk_counts) + concat_ranges(0, chunk_counts) * (
            slack + 1
        )
        run_ends = np.append(starts[1:], len(is_run_start)) - 1
        rows = find_sequence_indices(offsets, base + starts)
        runs = {
            "row": rows,
            "anchor": anchors[starts],
            "start": base + starts - offsets[rows],
            "stop": base + run_ends + length - offsets[rows],
            "recurs": positions[starts] != positions[run_ends],
        }
        yield pa.record_batch(runs).filter(base + starts <= last_window_starts[rows])


def _keys(batch: pa.RecordBatch, rows: np.ndarray | pa.Array) -> dict[str, pa.Array]:
    return {column: batch[column].take(rows) for column in KEY_COLUMNS}


def _find_runs(batches: Batches, length: int, slack: int) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES // 2):
        for runs in _split_runs_by_anchor(batch["text"], length, slack):
            run_cols = {
                column: runs[column] for column in ("anchor", "start", "stop", "recurs")
            }
            yield pa.record_batch(_keys(batch, runs["row"]) | run_cols)


def _extract_segments(
    batch: pa.RecordBatch, runs: pa.RecordBatch, base_offsets: np.ndarray
) -> Batches:
    """Extract each run's bytes. ``base_offsets`` holds each text's offset within its document."""
    data, offsets = byte_view(batch["text"])
    for chunk_start in range(0, len(runs), SHARD_SEGMENTS):
        chunk = runs[chunk_start : chunk_start + SHARD_SEGMENTS]
        rows, starts, stops = (
            chunk[column].to_numpy() for column in ("row", "start", "stop")
        )
        text = data[concat_ranges(offsets[rows] + starts, stops - starts)]
        segments = {
            "anchor": chunk["anchor"],
            "start": base_offsets[rows] + starts,
            "text": to_binary_array(text, lengths_to_offsets(stops - starts)),
        }
        yield pa.record_batch(_keys(batch, rows) | segments)


def _fetch_segments(batches: Batches) -> Batches:
    for batch in batches:
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        runs = runs.append_column("row", batch["runs"].value_parent_indices())
        yield from _extract_segments(batch, runs, np.zeros(len(batch), dtype=np.int64))


def _resplit_segments(batches: Batches, length: int, slack: int) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES // 2):
        for runs in _split_runs_by_anchor(batch["text"], length, slack):
            yield from _extract_segments(batch, runs, batch["start"].to_numpy())


def _find_repeats_in_shard(segments: pa.Array, length: int) -> Spans:
    """Return each segment's byte spans covered by windows that are duplicated in the shard."""
    encoded = segments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = byte_view(encoded.dictionary)
    window_counts = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    segment_ids = np.repeat(np.arange(len(window_counts)), window_counts)

    suffix_array = two_stage_sort(data)
    group_by_position = np.empty(len(data), dtype=np.int64)
    group_by_position[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array) < length
    )
    group_ids = group_by_position[starts]
    is_duplicate = (
        np.bincount(group_ids, weights=np.bincount(codes)[segment_ids])[group_ids] > 1
    )

    segment_ids = segment_ids[is_duplicate]
    starts = starts[is_duplicate] - offsets[segment_ids]
    spans = Spans.merged(segment_ids, starts, starts + length)
    span_offsets = np.searchsorted(spans.rows, np.arange(len(offsets)))
    span_counts = np.diff(span_offsets)[codes]
    span_idx = concat_ranges(span_offsets[codes], span_counts)
    rows = np.repeat(np.arange(len(codes)), span_counts)
    return Spans(rows, spans.starts[span_idx], spans.stops[span_idx])


def _find_repeats(batches: Batches, length: int) -> Batches:
    for shard in rebatch_by_group(batches, "anchor", SHARD_SEGMENTS):
        spans = _find_repeats_in_shard(shard["text"], length)
        starts, stops = spans.absolute(shard["start"].to_numpy())
        yield pa.record_batch(
            _keys(shard, spans.rows) | {"start": starts, "stop": stops}
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, 16 * _BATCH_BYTES):
        starts, stops = (
            field.to_numpy() for field in batch["found"].flatten().flatten()
        )
        spans = Spans.merged(
            batch["found"].value_parent_indices().to_numpy(), starts, stops
        )
        data, offsets = byte_view(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans.lists(len(batch)),
                "kept": remove_byte_ranges(data, offsets, *spans.absolute(offsets)),
            }
        )


def _find_candidate_segments(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    runs = texts.mapInArrow(
        partial(_find_runs, length=length, slack=slack), _RUN_SCHEMA
    )
    runs = materialize_large(runs, "anchored-runs")
    anchors = aggregate_by(runs, ["anchor"], shared="count(*) > 1 OR bool_or(recurs)")
    candidate_runs = lookup_join(runs, anchors.filter("shared"), ["anchor"], "semi")
    runs_by_doc = aggregate_by(
        candidate_runs, KEY_COLUMNS, runs="collect_set(struct(anchor, start, stop))"
    )
    segments = join_on_document_key(texts, runs_by_doc, "inner").mapInArrow(
        _fetch_segments, _SEGMENT_SCHEMA
    )
    return materialize_large(segments, "segments")


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover all duplicate windows."""
    slack = length * 3 // 4
    spans = []

    def split_skewed_anchors(segments: DataFrame, depth: int) -> DataFrame:
        """Record duplicate segments as spans, then re-split distinct ones using longer anchors.

        Once an anchor is as long as a window, all its segments are identical.
        """
        distinct_segments = aggregate_by(
            segments,
            ["text"],
            copies="count(*)",
            first="min(struct(doc_id, checksum, start))",
        )
        distinct_segments = materialize_large(distinct_segments, "distinct-segments")
        duplicates = lookup_join(
            segments,
            distinct_segments.filter("copies > 1").select("text"),
            ["text"],
            "semi",
        )
        duplicate_spans = duplicates.selectExpr(
            *KEY_COLUMNS, "start", "start + length(text) AS stop"
        )
        spans.append(materialize_large(duplicate_spans, "copied-segments"))
        resplit = partial(_resplit_segments, length=length, slack=slack // 4**depth)
        return distinct_segments.select("first.*", "text").mapInArrow(
            resplit, _SEGMENT_SCHEMA
        )

    segments = _find_candidate_segments(texts, length, slack)
    segments = split_crowds(segments, ["anchor"], SHARD_SEGMENTS, split_skewed_anchors)
    find_repeats = partial(_find_repeats, length=length)
    return union_all(
        [
            *spans,
            repartition_and_sort(segments, "anchor").mapInArrow(
                find_repeats, _SPAN_SCHEMA
            ),
        ]
    )


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including the first. They are
    detected on the original input and may overlap or fall within the same document, but never
    cross document boundaries.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans``, the
    ``kept`` bytes, and their decoded ``text``, where partial characters become U+FFFD. Nothing is
    removed from null, empty or short texts. Duplicate input rows count as separate occurrences.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_keyed_texts(documents)
    spans = _find_repeated_spans(texts, min_bytes)
    spans_by_doc = materialize_large(
        aggregate_by(spans, KEY_COLUMNS, found="collect_set(struct(start, stop))"),
        "repeats",
    )
    schema = f"doc_id BIGINT, n_bytes BIGINT, spans {SPANS_TYPE}, kept BINARY"
    deduplicated = join_on_document_key(texts, spans_by_doc).mapInArrow(
        _remove_spans, schema
    )
    return deduplicated.selectExpr("*", "make_valid_utf8(CAST(kept AS STRING)) AS text")
