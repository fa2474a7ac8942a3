"""Tests for token shards: lossless round trips, and searches checked against a linear scan."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from kinfold.llm import queries, tokenizing
from kinfold.llm.token_store import Shard, TokenStore, write_tokens
from kinfold.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    collect_sorted_rows,
)

TEXT_FRAGMENTS = [
    *" \n\x0b\x01\x85\u00a0\u0301'sAΣİ1.,😀",
    "<|endoftext|>",
    "'ll",
    "word",
]


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert tokenizing.supports_word_encoding(tokenizer)
    return tokenizer, tokenizing.WordEncoder(tokenizer)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, word_encoder = encoders
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2_000)
        ids, offsets = word_encoder.encode(pa.array(texts, pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_alphabetic_words_bypass_normalizer(encoders, monkeypatch):
    tokenizer, _ = encoders
    word_encoder = tokenizing.WordEncoder(tokenizer)
    monkeypatch.setattr(
        word_encoder, "_ids", lambda text: pytest.fail(f"normalized {text!r}")
    )
    text = "Plain words SHOUTED Grüße and ŁÓDŹ"
    ids, _ = word_encoder.encode(pa.array([text], pa.binary()))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "variant", ["as it is", "decomposed", "prefixed", "added word"]
)
def test_word_encoder_matches_tokenizer_across_code_points(variant):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    if variant == "decomposed":
        tokenizer.normalizer = normalizers.NFD()
    elif variant == "prefixed":
        steps = [
            pre_tokenizers.Whitespace(),
            pre_tokenizers.ByteLevel(add_prefix_space=True),
        ]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    elif variant == "added word":
        tokenizer.add_tokens(["aqq"])
    assert tokenizing.supports_word_encoding(tokenizer)
    text = " ".join(f"{c} a{c}{c}z {c}E" for c in map(chr, range(0x400)))
    ids, _ = tokenizing.WordEncoder(tokenizer).encode(pa.array([text], pa.binary()))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("size", "kinds"),
    [(0, 1), (1, 1), (511, 2), (512, 3), (3_000, 256), (3_000, 257), (99_000, 10**6)],
)
def test_wavelet_matrix_queries_match_linear_scan(size, kinds):
    symbols = np.random.default_rng(size).integers(5, 5 + kinds, size)
    matrix = WaveletMatrix.build(symbols)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == symbols.tolist()
    )
    for symbol in (0, *symbols[:9], symbols.max(initial=0), 2**31):
        assert (
            matrix.occurrences(symbol).tolist()
            == np.flatnonzero(symbols == symbol).tolist()
        )
        assert (
            matrix.count(symbol, size // 3, size)
            == (symbols[size // 3 :] == symbol).sum()
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_round_trip_and_searches_over_many_shards(spark, out_dir, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(seed, 60) for seed in range(40)),
        random_prose(0, 30_000),
    ]
    rows = [(None, "the first"), *enumerate(texts, -3), *[(900, "the end")] * 30]
    write_tokens(
        documents(spark, rows[::-1]),
        out_dir,
        tokenizer_file(name),
        2,
        shard_bytes=1_500,
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    store = TokenStore(spark, out_dir)
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    encoded_rows = zip(rows, encoded, strict=True)
    tokens = [
        (doc_id, *indexed_token)
        for (doc_id, _), ids in encoded_rows
        for indexed_token in enumerate(ids)
    ]

    stored_docs = store.documents().orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_docs] == encoded
    expected_starts = [
        (doc_id, position)
        for position, (doc_id, offset, _) in enumerate(tokens)
        if offset == 0
    ]
    assert [(row.doc_id, row.start) for row in stored_docs] == expected_starts

    token_id = encoded[0][0]
    occurrences = [
        (position, doc_id, offset)
        for position, (doc_id, offset, t) in enumerate(tokens)
        if t == token_id
    ]
    assert sorted(store.occurrences(token_id).collect()) == occurrences
    assert dict(store.counts([token_id, 10**6]).collect()) == {
        token_id: len(occurrences),
        10**6: 0,
    }
    expected_slice = [(position, tokens[position][2]) for position in range(700, 2_500)]
    assert sorted(store.tokens(700, 2_500).collect()) == expected_slice

    shards = [Shard.open(path) for path in sorted(Path(out_dir).glob("*.parquet"))]
    assert len(shards) > 10
    assert [t for shard in shards for t in shard.tokens.decode()] == sum(encoded, [])


def test_report_includes_token_id_checksum(spark):
    report_df = queries.written_tokens(documents(spark, [(1, None)]))
    assert collect_sorted_rows(report_df, *report_df.columns) == [
        (1, 0, 1, zlib.crc32(b"\x02\0\0\0"))
    ]


def test_handles_empty_input(spark):
    assert queries.written_tokens(documents(spark, [])).isEmpty()
