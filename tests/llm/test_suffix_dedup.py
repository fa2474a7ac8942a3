"""Tests for byte-level substring deduplication against a brute-force count of all windows."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from kinfold.llm import queries, suffix_dedup
from kinfold.llm.corpus import select_keyed_texts
from kinfold.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    overlapping_texts,
    random_prose,
    collect_sorted_rows,
    runs,
)


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        starts = {
            i
            for i in range(len(text) - length + 1)
            if window_counts[text[i : i + length]] > 1
        }
        removed = {
            p for start, end in runs(starts) for p in range(start, end + length - 1)
        }
        deduplicated = bytes(
            byte for position, byte in enumerate(text) if position not in removed
        )
        yield doc_id, len(text), runs(removed), deduplicated


def assert_matches_brute_force(spark, rows, length):
    result_df = remove_repeated_bytes(documents(spark, rows), length)
    expected = sort_null_safe(brute_force(rows, length))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_bytes", "spans", "kept") == expected
    )


@pytest.mark.parametrize("length", [1, 12])
def test_handles_edge_case_rows_and_overlapping_duplicates(spark, length):
    rows = list(enumerate([*overlapping_texts(1, 60), *EDGE_CASE_TEXTS]))
    rows += [
        (None, random_prose(1, 9)),
        (None, random_prose(2, 9)),
        (3, random_prose(2, 5)),
        *[(99, random_prose(3, 9))] * 2,
    ]
    assert_matches_brute_force(spark, rows, length)


def test_handles_skewed_anchors_and_texts_exceeding_batch_size(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_SEGMENTS", 3)
    monkeypatch.setattr(suffix_dedup, "_BATCH_BYTES", 150)
    boilerplate = [
        f"{random_prose(n, 4)} a line that all of them share {random_prose(-n, 3)}"
        for n in range(1, 30)
    ]
    periodic = ["z" * n for n in range(20, 40)] + ["xy" * 400]
    assert_matches_brute_force(
        spark, list(enumerate([*overlapping_texts(2, 60), *boilerplate, *periodic])), 24
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    exact, short, split = (
        random_prose(seed, 200).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"1{exact[:400]}2",
        f"{random_prose(7, 40_000)}3{exact[:400]}4",
        f"5{short[:399]}6",
    ]
    texts += [
        f"7{short[:399]}8",
        split[:500],
        split[:250],
        split[250:500],
        "q" * 400,
        "r" * 401,
    ]
    result = remove_repeated_bytes(
        documents(spark, enumerate(texts), partitions=1)
    ).collect()
    removed_bytes = {
        row.doc_id: row.n_bytes - len(row.kept) for row in result if row.spans
    }
    assert removed_bytes == {0: 400, 1: 400, 8: 401}


def test_segment_count_scales_linearly_with_duplicate_rows(spark):
    def count_segments(num_copies):
        texts_df = select_keyed_texts(
            documents(spark, [(1, random_prose(1, 200))] * num_copies)
        )
        return suffix_dedup._find_candidate_segments(
            texts_df, length=400, slack=300
        ).count()

    assert count_segments(40) == 20 * count_segments(2) > 0


def test_partial_utf8_sequence_decodes_to_replacement_character(spark):
    result_df = remove_repeated_bytes(documents(spark, [(1, "abcé"), (2, "abcè")]), 4)
    assert collect_sorted_rows(result_df, "kept", "text") == [
        (b"\xa8", "\ufffd"),
        (b"\xa9", "\ufffd"),
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = brute_force([(row["doc_id"], row["text"]) for row in rows], 400)
    report_df = queries.repeated_bytes(spark, small_dir)
    assert collect_sorted_rows(
        report_df, "doc_id", "n_removed", "n_spans"
    ) == sort_null_safe(
        (doc_id, size - len(deduplicated), len(spans))
        for doc_id, size, spans, deduplicated in expected
    )
