"""Compare matching and greedy assignment with brute-force results on every execution path."""

import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from kinfold.model import DETAIL_COLUMNS, IDENTITY_COLUMNS
from kinfold.operators import assignment, matching
from kinfold.operators.frames import create_local_df
from kinfold.rules import EMAIL_RULE, MatchRule
from tests.support import values

SCHEMA = "record_id BIGINT, " + ", ".join(
    f"{column} STRING" for column in IDENTITY_COLUMNS
)


def random_records(rng, count, choices):
    return [
        {"record_id": n, **{column: rng.choice(choices) for column in IDENTITY_COLUMNS}}
        for n in rng.sample(range(1000), count)
    ]


def make_df(spark, records):
    return create_local_df(spark, [row.values() for row in records], SCHEMA)


def matches(rule, left, right):
    def normalize(text):
        return text.rstrip(" ").lower() if text and rule.ignore_case else text

    def is_equal(column):
        null_values = (None, normalize("N/A")) if rule.unknown_is_null else (None,)
        return normalize(left[column]) == normalize(right[column]) not in null_values

    def is_equal_or_unknown(column):
        return is_equal(column) or normalize("N/A") in (
            normalize(left[column]),
            normalize(right[column]),
        )

    return (
        all(map(is_equal, rule.equal))
        and all(map(is_equal_or_unknown, rule.equal_or_unknown))
        and (not rule.any_equal or any(map(is_equal, rule.any_equal)))
    )


@st.composite
def rules(draw):
    columns = iter(draw(st.permutations(IDENTITY_COLUMNS)))
    sizes = draw(st.tuples(st.integers(1, 2), st.integers(0, 2), st.integers(0, 2)))
    clauses = [tuple(next(columns) for _ in range(size)) for size in sizes]
    return MatchRule(*clauses, draw(st.booleans()), draw(st.booleans()))


@hypothesis_settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(rule=rules(), seed=st.integers(0, 99))
def test_both_join_strategies_match_brute_force(spark, rule, seed):
    rng = random.Random(seed)
    left, right = (
        random_records(rng, 40, ["a", "a", "A ", "b", "N/A", None]) for _ in "lr"
    )
    expected = sorted(
        (
            (a["record_id"], b["record_id"])
            for a, b in product(left, right)
            if matches(rule, a, b)
        ),
        key=str,
    )
    input_dfs = make_df(spark, left), make_df(spark, right)
    for pairs_df in (
        matching.match_pairs(*input_dfs, rule, crowded=None),
        matching.join_on_match_keys(*input_dfs, rule, "record_id"),
    ):
        assert values(pairs_df, "left_record_id", "right_record_id") == expected


def test_match_rule_rejects_missing_join_key_and_duplicate_columns():
    with pytest.raises(ValueError, match="at least one"):
        MatchRule(equal=(), any_equal=("name", "phone_number"))
    with pytest.raises(ValueError, match="each column once"):
        MatchRule(equal=("name",), any_equal=("name", "phone_number"))


@pytest.mark.parametrize("walk_limit", [0, 40, 10_000])
def test_greedy_assignment_matches_brute_force(spark, monkeypatch, walk_limit):
    monkeypatch.setattr(matching, "CROWD_ROWS", 1)
    monkeypatch.setattr(assignment, "WALK_LIMIT", walk_limit)
    rng = random.Random(walk_limit)
    left, right = (random_records(rng, 30, [*"aaaaaab", "N/A", None]) for _ in "lr")
    ranked_pairs = sorted(
        (
            -sum(a[c] == b[c] not in (None, "N/A") for c in DETAIL_COLUMNS),
            a["record_id"],
            b["record_id"],
        )
        for a, b in product(left, right)
        if matches(EMAIL_RULE, a, b)
    )
    expected = []
    for negated_score, a, b in ranked_pairs:
        if all(a != used_a and b != used_b for used_a, used_b, _ in expected):
            expected.append((a, b, -negated_score))
    input_dfs = make_df(spark, left), make_df(spark, right)
    assigned_df = assignment.greedy_assignment(*input_dfs, EMAIL_RULE, DETAIL_COLUMNS)
    assert sorted(assigned_df.collect()) == sorted(expected)


def test_non_conflicting_pairs_bypass_python_udf(spark, monkeypatch):
    def assert_no_batches(batches):
        assert not list(batches)
        yield from ()

    monkeypatch.setattr(assignment, "_walk", assert_no_batches)
    rows = [
        {"record_id": n, **dict.fromkeys(IDENTITY_COLUMNS, "a"), "title": str(n)}
        for n in range(5)
    ]
    df = make_df(spark, rows)
    assigned_df = assignment.greedy_assignment(df, df, EMAIL_RULE, DETAIL_COLUMNS)
    assert sorted(assigned_df.collect()) == [(n, n, 5) for n in range(5)]
