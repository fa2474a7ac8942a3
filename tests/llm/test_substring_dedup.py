"""Tests for keep-first deduplication of word windows against a brute-force reference."""

import pytest

from kinfold.llm import substring_dedup
from kinfold.llm.substring_dedup import difference_cover, remove_repeated_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    overlapping_texts,
    random_prose,
    collect_sorted_rows,
    runs,
)


def brute_force(rows, window):
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            location = doc_id, start
            if (
                first_seen.setdefault(tuple(words[start : start + window]), location)
                != location
            ):
                removed.update(range(start, start + window))
        deduplicated = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), runs(removed), deduplicated.decode()


def assert_matches_brute_force(spark, rows, window=20, period=13):
    result_df = remove_repeated_words(documents(spark, rows), window, period)
    expected = sort_null_safe(brute_force(rows, window))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "spans", "text") == expected
    )


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_contains_every_difference(period, size):
    cover = set(difference_cover(period))
    assert len(cover) == size
    assert all(
        cover & {(residue + gap) % period for residue in cover} for gap in range(period)
    )


def test_detects_only_full_window_duplicates_at_every_alignment(spark):
    texts = [random_prose(0, 50_000)]
    for seed in range(1, 2 * 13 * 13 + 1):
        passage = random_prose(seed, 20 if seed <= 13 * 13 else 19)
        texts += ["x " * (seed % 13) + passage, "y " * (seed // 13 % 13) + passage]
    assert_matches_brute_force(spark, list(enumerate([*texts, texts[0][-300:]])))


@pytest.mark.parametrize(("window", "period"), [(1, 1), (5, 3), (7, 7)])
def test_handles_edge_case_rows_and_overlapping_duplicates(
    spark, monkeypatch, window, period
):
    monkeypatch.setattr(substring_dedup, "_BATCH_BYTES", 600)
    texts = ["\n ".join(text) for text in overlapping_texts(3, 60, "abcA", 20)]
    rows = [(30 - index, text) for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    assert_matches_brute_force(
        spark,
        [*rows, (None, texts[9]), *[(-99, random_prose(1, 30))] * 7],
        window,
        period,
    )


def test_keeps_shared_passage_once_for_duplicate_doc_ids(spark):
    rows = [(1, f"a {random_prose(1, 20)}"), (1, f"b c {random_prose(1, 20)}")]
    result = remove_repeated_words(documents(spark, rows)).collect()
    assert {row.text for row in result} in ({"a", rows[1][1]}, {rows[0][1], "b c"})


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_rejects_period_longer_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_words(documents(spark, []), window=5)
