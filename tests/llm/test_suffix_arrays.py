"""Tests for suffix arrays, LCP arrays and batching against naive reference implementations."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm.batches import rebatch_by_group, rebatch_by_size
from kinfold.llm.suffix_arrays import build_lcp_array, sort_suffixes, two_stage_sort
from kinfold.llm.words import Words

RUNS = st.lists(
    st.tuples(st.sampled_from(b"\x00ab\xff"), st.integers(1, 11)), max_size=10
)
TEXTS = st.builds(
    lambda runs, n: b"".join(bytes([b]) * k for b, k in runs) * n,
    RUNS,
    st.integers(1, 3),
)


@settings(deadline=None, max_examples=300)
@given(TEXTS | st.binary())
def test_suffix_and_lcp_arrays_match_brute_force(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [text[start:] for start in expected]
    expected_lcp = [
        len(commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    data = np.frombuffer(text, np.uint8)
    for symbols, sort_fn in (
        (data, two_stage_sort),
        (data.astype(np.int32), sort_suffixes),
    ):
        suffix_array = sort_fn(symbols)
        assert suffix_array.tolist() == expected
        assert build_lcp_array(symbols, suffix_array).tolist() == expected_lcp


def test_sorts_symbols_too_wide_to_pack():
    assert sort_suffixes(np.array([2**62, 1, 2**62, 0])).tolist() == [3, 1, 2, 0]


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x1cabé").map(str.encode)))
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.split(pa.array(texts, pa.binary()))
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.data.tobytes() == b"".join(
        w + b" " for text in texts for w in text.split()
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5), st.integers(1, 6))
def test_rebatching_preserves_rows_and_keeps_groups_intact(
    keys, input_batch_rows, target_rows
):
    texts = pa.array([b"x" * 30 * key for key in keys], pa.binary())
    batches = pa.table({"key": pa.array(keys, pa.int64()), "text": texts}).to_batches(
        input_batch_rows
    )
    by_size = [
        batch["key"].to_pylist()
        for batch in rebatch_by_size(iter(batches), 100 * target_rows)
    ]
    by_group = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(iter(batches), "key", target_rows)
    ]
    assert sum(by_size, []) == sum(by_group, []) == keys
    assert sum(len(set(batch)) for batch in by_group) == len(set(keys))
