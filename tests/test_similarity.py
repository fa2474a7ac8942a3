"""Test similarity joins against brute-force pairwise comparison."""

import random
from itertools import combinations
from os.path import commonprefix

import pytest

from kinfold.operators.frames import create_local_df
from kinfold.operators.similarity import one_edit_pairs
from kinfold.plans import lookalikes
from tests.support import reference_sql_rows


def trigrams(*texts):
    return {text[n : n + 3] for text in texts if text for n in range(len(text) - 2)}


def check_against_brute_force(result_df, token_sets, threshold):
    expected = {}
    for a, b in combinations(sorted(key for key in token_sets if token_sets[key]), 2):
        overlap = len(token_sets[a] & token_sets[b])
        if (
            jaccard := overlap / (len(token_sets[a]) + len(token_sets[b]) - overlap)
        ) >= threshold:
            expected[a, b] = jaccard
    rows = result_df.collect()
    actual = {(a, b): jaccard for a, b, jaccard in rows}
    false_negatives = expected.keys() - actual.keys()
    assert expected
    assert len(actual) == len(rows)
    assert actual.items() <= expected.items()
    assert all(expected[pair] < 1 for pair in false_negatives)
    assert len(false_negatives) <= 0.02 * len(expected)


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def data_dir(request):
    if request.param == "hostile_dir":
        request.getfixturevalue("hot_routes")
    return request.getfixturevalue(request.param)


def test_similar_company_names(spark, data_dir):
    keys = {
        row["company_key"]
        for row in reference_sql_rows(data_dir, "standardize_contacts")
    }
    token_sets = {key: trigrams(key) for key in keys}
    check_against_brute_force(
        lookalikes.similar_company_names(spark, data_dir), token_sets, 0.7
    )


def test_near_duplicate_records(spark, data_dir):
    token_sets = {
        row["record_id"]: trigrams(
            row["name_key"],
            (row["email_key"] or "").partition("@")[0],
            row["phone_key"],
        )
        for row in reference_sql_rows(data_dir, "standardize_contacts")
        if row["feed"] == "crm" and row["name_key"]
    }
    check_against_brute_force(
        lookalikes.near_duplicate_records(spark, data_dir), token_sets, 0.75
    )


def is_one_edit(a, b):
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] in (b, b[1:]) or a == b[1:] or a[1::-1] + a[2:] == b


def test_one_edit_pairs_handles_repeated_characters(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("aab𐐨", k=rng.randint(1, 6))) for _ in range(400)}
    texts |= {"ab" * 20_000 + suffix for suffix in ("", "c", "cd", "dc")}
    rows = [("one", text) for text in texts] + [("two", "aab")]
    pairs_df = one_edit_pairs(
        create_local_df(spark, rows, "team STRING, text STRING"), "team", "text"
    )
    actual = sorted(
        tuple(sorted((row.left_text, row.right_text))) for row in pairs_df.collect()
    )
    assert actual == [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit(*pair)
    ]
