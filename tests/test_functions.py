"""Tests for scalar expressions on synthetic edge cases and very long strings."""

import json

import pytest

from kinfold.functions import keys
from kinfold.functions.csv_text import join_record, split_record, unquote
from kinfold.functions.sql import literal
from kinfold.functions.topics import parse_topics
from kinfold.operators.frames import create_local_df

LONG_TEXT_LENGTH = 100_000


def evaluate(spark, expression, *texts):
    df = create_local_df(spark, [(text,) for text in texts], "text STRING")
    return [value for (value,) in df.selectExpr(expression).collect()]


@pytest.mark.parametrize(
    ("key", "cases"),
    [
        (
            keys.name_key,
            {"Lee, ANN": "ann lee", "O'Neil 3rd": "3rd neil o", "N/A": None},
        ),
        (
            keys.email_key,
            {" Ann@Oak.example ": "ann@oak.example", "a@b@c": None, "a b@c": None},
        ),
        (
            keys.phone_key,
            {"+1 (555) 010-0001 X22": "5550100001", "555-0100 x123456": None},
        ),
        (
            keys.company_key,
            {"Oak & Elm, Inc.": "oak elm", "Incline": "incline", "Ltd": None},
        ),
        (
            keys.domain_key,
            {" HTTPS://www.Oak.example/a ": "oak.example", "www./a": None},
        ),
    ],
)
def test_normalizes_match_keys(spark, key, cases):
    assert evaluate(spark, key("text"), *cases) == list(cases.values())


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "O'Brien \\n \\' \n"
    assert evaluate(spark, literal(text), "") == [text]


def test_long_csv_records_round_trip_without_truncation(spark):
    field = 'a",\n' * LONG_TEXT_LENGTH
    (serialized,) = evaluate(spark, join_record(["text"]), field)
    parse_expr = f"transform({split_record('text')}, cell -> {unquote('cell')})"
    valid_result, truncated_result = evaluate(
        spark, parse_expr, serialized + ",b" * LONG_TEXT_LENGTH, serialized[:-1]
    )
    assert valid_result == [field, *"b" * LONG_TEXT_LENGTH]
    assert truncated_result is None


def test_parses_long_topic_lists_without_truncation(spark):
    topics = [f'topic "{n}" é' for n in range(LONG_TEXT_LENGTH)]
    signals = json.dumps(topics)
    assert evaluate(
        spark, parse_topics("text"), signals, signals[:-1], '["\\ud800"]'
    ) == [topics, [], []]
