"""Test source mixing against hand-computed targets and expected sampling properties."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from kinfold.llm import mixing, queries
from kinfold.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_df, collect_sorted_rows


def make_corpus(spark, rows, partitions=3):
    return make_df(spark, rows, "doc_id BIGINT, source STRING, text STRING", partitions)


def weights(spark, rows):
    return create_local_df(spark, rows, "source STRING, weight DOUBLE")


def test_redistributes_excess_budget_from_capped_sources(spark):
    # The source weights are 5, 2, 1, 5 and 2, respectively. The total budget is 1,500 words.
    doc_counts = {"Z": 5, "a": 15, "\uffff": 50, "😀": 10, None: 20}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    plan_df = queries.plan_source_mix(
        make_corpus(spark, [(n, s, "word " * 10) for n, s in enumerate(sources)])
    )
    rows = plan_df.collect()
    expected_targets = {"Z": 100, "a": 300, "\uffff": 500, "😀": 200, None: 400}
    assert {row.source: row.target for row in rows} == pytest.approx(expected_targets)
    assert {row.copies for row in rows if row.source == "\uffff"} == {1}
    assert {row.copies for row in rows if row.source != "\uffff"} == {2}


def test_takes_full_epochs_then_samples_remainder_to_meet_target(spark, settings):
    rng = random.Random(1)
    rows = [(n, rng.choice("aaabc"), "w " * rng.randint(1, 30)) for n in range(3_000)]
    weights_df = weights(spark, [("a", 4), ("b", 0.5), ("c", 1)])
    plan_rows = sorted(mixing.plan_mix(make_corpus(spark, rows), weights_df).collect())
    for source, expected_copies in (("a", {1, 2}), ("b", {0, 1})):
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 15
    settings({"spark.sql.shuffle.partitions": "1"})
    assert (
        sorted(mixing.plan_mix(make_corpus(spark, rows[::-1], 5), weights_df).collect())
        == plan_rows
    )


def test_sampling_is_weighted_by_quality(spark):
    corpus_df = make_corpus(spark, [(n, "a", "word") for n in range(9_000)])
    quality = expr("CASE doc_id % 3 WHEN 0 THEN 4 WHEN 1 THEN 1 END")
    plan_df = mixing.plan_mix(
        corpus_df, weights(spark, [("a", 1)]), budget=0.2, quality=quality
    )
    unsampled_counts = Counter(
        row.doc_id % 3 for row in plan_df.filter("copies = 0").collect()
    )
    assert unsampled_counts[2] == 3_000
    assert unsampled_counts[0] / 3_000 == pytest.approx(
        (unsampled_counts[1] / 3_000) ** 4, abs=0.06
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, None, "w " * 200_000), (3, None, "one")]
    rows += [(3, "unlisted", "one"), (7, "zero", "a")]
    weights_df = weights(
        spark, [(None, 1), (None, None), ("zero", float("nan")), ("absent", 9)]
    )
    corpus_df = make_corpus(spark, rows)
    plan_df = mixing.plan_mix(corpus_df, weights_df, budget=5)
    assert Counter(collect_sorted_rows(plan_df, "source", "size", "copies")) == {
        (None, 0, 0): 3,
        **{(None, size, 2): 1 for size in (1, 2, 5, 200_000)},
        ("unlisted", 1, 0): 1,
        ("zero", 1, 0): 1,
    }
    mixed_df = mixing.apply_mix(corpus_df, plan_df)
    assert mixed_df.columns == corpus_df.columns
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", "source", "text")
    ) == dict.fromkeys(rows[3:7], 2)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_handles_corpus_without_words(spark, rows):
    plan_df = queries.plan_source_mix(make_corpus(spark, rows))
    assert collect_sorted_rows(plan_df, "target", "taken") == [(0.0, 0)] * len(rows)
