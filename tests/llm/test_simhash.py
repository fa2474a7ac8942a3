"""Tests for SimHash fingerprints and grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kinfold.llm import simhash
from kinfold.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    random_prose,
    collect_sorted_rows,
)


def signed(bits):
    return bits - 2**64 * (bits >> 63)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes))
    )


def near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def test_groups_near_duplicates_and_edge_case_rows(spark):
    base = random_prose(1, 1_500)
    texts = [
        base,
        base.replace(" ", "\n"),
        f"{base} more",
        base[20:],
        random_prose(2, 70_000),
    ]
    texts += ["A b", "a B", "É", "é", "a b c d", *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts, 1), (None, base), (4, "x"), (4, "x")]
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = groups(fingerprints, near_pairs(fingerprints, 3))
    expected = [
        (
            doc_id,
            value,
            min(i for i, other in doc_fingerprints if i and other in components[value]),
        )
        for doc_id, value in doc_fingerprints
    ]
    result_df = simhash.near_duplicate_groups(documents(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_null_safe(expected)


@pytest.mark.parametrize(("distance", "limit"), [(0, 256), (3, 256), (3, 12), (5, 256)])
def test_fingerprint_links_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, limit
):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", limit)
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(2**bit for bit in flipped_bits)
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    edges = simhash.link_fingerprints(fingerprints_df, distance).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, near_pairs(fingerprints, distance)
    )


def test_chain_filter_keeps_near_pair_only_at_viable_start():
    differences = np.full(2, 0x0001_0000_0003_0000, dtype=np.uint64)
    assert simhash.filter_viable_chains(differences, np.array([0, 2]), 3).tolist() == [
        1
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    duplicate_text = random_prose(1, 400)
    unique_text = random_prose(2, 400)
    rows = [
        *((n, duplicate_text) for n in range(5, 3_000)),
        (5, duplicate_text),
        (None, duplicate_text),
        (None, unique_text),
    ]
    corpus_df = documents(spark, [*rows, (2, None), (1, ""), (5, "other words")])
    deduplicated_df = simhash.remove_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    expected = [(1, ""), (5, duplicate_text), (5, "other words"), (None, unique_text)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_null_safe(
        expected
    )


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
