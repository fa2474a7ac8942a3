"""Test benchmark contamination detection against brute-force n-gram matching."""

import re
from os.path import commonprefix

import pytest

from kinfold.llm import decontamination, scaling
from kinfold.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    sort_null_safe,
    overlapping_texts,
    random_prose,
    collect_sorted_rows,
    runs,
)

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated")


def benchmark(spark, items):
    return make_df(spark, items, "item_id BIGINT, text STRING")


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items, window):
    for doc_id, text in set(rows):
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for item_id, item_words in (
            (item_id, split_words(item_text)) for item_id, item_text in items
        ):
            width = min(len(item_words), window)
            ngrams = {
                (*item_words[i : i + width],)
                for i in range(len(item_words) - width + 1)
            } - {()}
            for start in (
                i for i in range(len(words)) if (*words[i : i + width],) in ngrams
            ):
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), runs(
            hit_positions
        ), item_ids, 20 * len(hit_positions) >= len(words) > 0


@pytest.mark.parametrize("block_bytes", [400, 2**20])
def test_edge_cases_match_brute_force_across_shards_and_blocks(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 900)
    monkeypatch.setattr(scaling, "BLOCK_BYTES", block_bytes)
    texts = [", ".join(text) for text in overlapping_texts(4, 70, "abcABÉé1", 16)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (None, texts[8]),
        (5, texts[8]),
        (8, texts[8]),
    ]
    items = [
        *enumerate([*texts[::8], *EDGE_CASE_TEXTS]),
        (None, "1 1"),
        (2, "é_é"),
        (30, texts[8]),
    ] * 2
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window=4
    )
    assert collect_sorted_rows(result_df, *REPORT_COLUMNS) == sort_null_safe(
        brute_force(rows, items, 4)
    )


def test_removes_only_rows_with_at_least_five_percent_overlap(spark):
    item_text = random_prose(1, 13)
    rows = [
        (1, f"{random_prose(2, 247)} {item_text}"),
        (2, f"{random_prose(2, 248)} {item_text}"),
        (3, random_prose(1, 12)),
    ]
    rows += [
        (4, f"{random_prose(3, 60_000)} {item_text}"),
        (1, "clean"),
        (None, item_text),
        (5, None),
        (5, None),
    ]
    corpus_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(1, item_text)])
    assert (4, 13) in collect_sorted_rows(
        find_contamination(corpus_df, benchmark_df), "doc_id", "n_hit"
    )
    decontaminated_df = remove_contaminated(corpus_df, benchmark_df)
    assert decontaminated_df.columns == corpus_df.columns
    assert collect_sorted_rows(decontaminated_df, "doc_id", "text") == sort_null_safe(
        [*rows[1:5], *rows[6:]]
    )


def test_longest_matches_returns_lengths_and_positions(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    rows = [
        (n, " ".join(text))
        for n, text in enumerate(overlapping_texts(5, 30, "abc", 12))
    ]
    items = [
        (n, " ".join(text))
        for n, text in enumerate(overlapping_texts(6, 9, "abcd", 12))
    ]
    expected = []
    for item_id, item_words in (
        (item_id, item_text.split()) for item_id, item_text in items if item_text
    ):
        negated_length, *location = min(
            (-len(commonprefix([item_words[i:], text.split()[j:]])), i, doc_id, j)
            for i in range(len(item_words))
            for doc_id, text in rows
            for j in range(len(text.split()))
        )
        expected += (
            [(str(item_id), -negated_length, *location)] if negated_length else []
        )
    result_df = longest_matches(
        documents(spark, rows), benchmark(spark, [*items, (77, "unseen")])
    )
    assert collect_sorted_rows(result_df, *result_df.columns) == sort_null_safe(
        expected
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_rows(result_df, *REPORT_COLUMNS) == [(1, 2, 0, [], [], False)]
