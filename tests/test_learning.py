"""Tests for sampling and ML models, covering held-out quality and target leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from kinfold.plans import candidates, company_models, people
from tests.support import reference_sql_rows, record, run_sql, values, write_tables

FEED_TABLES = ("crm_feed", "acme_feed", "rapid_feed")
TEST_FROM = datetime(2025, 3, 10)


def load(data_dir, *tables):
    return {table: run_sql(data_dir, f"FROM {table}").to_pylist() for table in tables}


def index_by_pair(rows):
    return {(row["rapid_id"], row["crm_id"]): row for row in rows}


def verdicts(pairs):
    return [
        {
            "review_id": n,
            "rapid_id": r,
            "crm_id": c,
            "reviewed_at": TEST_FROM,
            "same_person": True,
        }
        for n, (r, c) in enumerate(pairs)
    ]


def f1(outcomes):
    """Compute the F1 score from (predicted, actual) pairs."""
    counts = Counter(outcomes)
    numerator = 2 * counts[True, True]
    return numerator / (numerator + counts[True, False] + counts[False, True])


def undecided_candidates(data_dir):
    labelled_pairs = index_by_pair(reference_sql_rows(data_dir, "labelled_pairs"))
    pairs = index_by_pair(reference_sql_rows(data_dir, "compare_candidate_pairs"))
    return {
        pair: row["pattern"]
        for pair, row in pairs.items()
        if pair not in labelled_pairs
    }


def test_sample_fills_each_stratum_regardless_of_row_order(
    spark, hostile_dir, tmp_path
):
    patterns = undecided_candidates(hostile_dir)
    stratum_sizes = Counter(patterns.values())
    sample = sorted(candidates.sample_pairs_for_review(spark, hostile_dir).collect())
    draws = defaultdict(list)
    for row in sample:
        assert patterns.pop((row.rapid_id, row.crm_id)) == row.pattern
        assert row.stratum_pairs == stratum_sizes[row.pattern]
        assert row.weight == row.stratum_pairs / min(20, row.stratum_pairs)
        draws[row.pattern].append(row.draw_no)
    assert draws == {
        pattern: list(range(1, min(20, n) + 1)) for pattern, n in stratum_sizes.items()
    }

    tables = load(hostile_dir, *FEED_TABLES, "pair_reviews")
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in tables.items()}
    )
    assert (
        sorted(candidates.sample_pairs_for_review(spark, reversed_dir).collect())
        == sample
    )
    assert (
        sorted(
            candidates.sample_pairs_for_review(spark, reversed_dir, seed=1).collect()
        )
        != sample
    )


def test_every_unlabelled_pair_of_duplicate_records_can_be_sampled(spark, tmp_path):
    labelled_pairs = [(1, 1), (1, 2), (2, 3), (4, 5)]
    tables = {"rapid_feed": [record()] * 4, "crm_feed": [record()] * 5}
    data_dir = write_tables(tmp_path, **tables, pair_reviews=verdicts(labelled_pairs))
    sampled_pairs = values(
        candidates.sample_pairs_for_review(spark, data_dir), "rapid_id", "crm_id"
    )
    assert sorted(sampled_pairs + labelled_pairs) == list(
        product(range(1, 5), range(1, 6))
    )


def test_samples_pairs_uniformly_regardless_of_duplicate_count(spark, tmp_path):
    distinct_people = [
        record(name=f"P{n}", email_address=f"{n}@oak.example", phone_number=f"{n:010}")
        for n in range(900)
    ]
    rows = [record()] * 30 + distinct_people
    data_dir = write_tables(tmp_path, rapid_feed=rows, crm_feed=rows)
    sample = candidates.sample_pairs_for_review(
        spark, data_dir, per_pattern=600
    ).collect()
    assert {row.stratum_pairs for row in sample} == {1_800}
    assert sum(row.crm_id <= 30 for row in sample) == pytest.approx(300, abs=35)


def test_cluster_split_separates_people_and_preserves_true_matches(spark, tmp_path):
    # Ann and Bo share an email address and are linked through a record with a null name and
    # Ann's phone. Twelve unrelated people share only a placeholder name and phone number.
    ann = {"phone_number": "555-010-0001"}
    bo = {"phone_number": "555-010-0002"}
    colleagues = [
        record(email_address="info@oak.example", name=name, **phone)
        for name, phone in [
            ("Ann Lee", ann),
            ("A. Lee", ann),
            (None, ann),
            *[("Bo Kay", bo)] * 2,
        ]
    ]
    distinct_people = [
        record(
            name="Web Visitor",
            phone_number="000-000-0000",
            email_address=f"me@site{n}.example",
            company_name=f"Site {n}",
            company_domain=f"site{n}.example",
        )
        for n in range(12)
    ]
    single_person = [
        record(name="Cy Dorn", email_address=None, phone_number="555-010-0003")
    ] * 2
    data_dir = write_tables(
        tmp_path, crm_feed=colleagues + distinct_people + single_person
    )
    rows = sorted(people.split_overmerged_clusters(spark, data_dir).collect())
    assert [row.root_id for row in rows] == [1] * 5 + [6] * 12 + [18] * 2
    assert [row.person_id for row in rows] == [1, 1, 1, 4, 4, *range(6, 18), 18, 18]
    assert [row.was_split for row in rows] == [True] * 17 + [False] * 2


def test_cluster_split_keeps_each_person_intact_when_many_share_a_name(spark, tmp_path):
    visits = [
        record(
            name="John Smith",
            email_address=f"info@site{n}.example",
            phone_number=None,
            company_name=f"Site {n}",
            company_domain=f"site{n}.example",
            ip_address=f"{n}.{office}",
        )
        for n in range(1_000)
        for office in (1, 1, 2)
    ]
    split_df = people.split_overmerged_clusters(
        spark, write_tables(tmp_path, rapid_feed=visits)
    )
    assert values(split_df, "person_size") == [3] * 3_000


def test_cluster_split_undoes_false_merges_and_keeps_most_true_matches(
    spark, medium_dir
):
    rows = {
        row[:2]: row
        for row in people.split_overmerged_clusters(spark, medium_dir).collect()
    }
    outcomes = Counter()
    for pair in reference_sql_rows(medium_dir, "labelled_pairs"):
        a = rows["rapid", pair["rapid_id"]]
        b = rows["crm", pair["crm_id"]]
        if (a.root_feed, a.root_id) == (b.root_feed, b.root_id):
            predicted_match = (a.person_feed, a.person_id) == (
                b.person_feed,
                b.person_id,
            )
            outcomes[pair["label"], predicted_match] += 1
    assert outcomes[True, False] < 0.02 * outcomes[True, True]
    assert outcomes[False, False] > outcomes[True, False]


def relabel(data_dir, output_dir, **overrides):
    """Override fields of the most frequent company; return its domain and the new directory."""
    rows = load(data_dir, "acme_feed")["acme_feed"]
    ((domain, _),) = Counter(row["company_domain"] for row in rows).most_common(1)
    updated_rows = [
        {**row, **overrides} if row["company_domain"] == domain else row for row in rows
    ]
    return domain, write_tables(output_dir, acme_feed=updated_rows)


def test_predicts_industry_without_target_leakage(spark, medium_dir, tmp_path, out_dir):
    rows = company_models.predict_company_industry(spark, medium_dir, out_dir).collect()
    is_correct = [
        row.predicted_industry == row.known_industry
        for row in rows
        if row.known_industry
    ]
    assert all(0 < row.confidence <= 1 for row in rows)
    assert sum(is_correct) / len(is_correct) > 0.8
    metrics = spark.read.parquet(f"{out_dir}/industry_metrics").first()
    assert metrics == pytest.approx(
        (len(is_correct), sum(is_correct) / len(is_correct))
    )

    domain, data_dir = relabel(medium_dir, tmp_path, company_industry="Whaling")
    relabelled_rows = company_models.predict_company_industry(spark, data_dir).collect()
    before, after = (
        {row[0]: row[2:] for row in run}[domain] for run in (rows, relabelled_rows)
    )
    assert after == pytest.approx(before)


def test_predicts_revenue_without_target_leakage(spark, medium_dir, tmp_path, out_dir):
    rows = company_models.predict_company_revenue(spark, medium_dir, out_dir).collect()
    ratios = [
        row.predicted_revenue / row.known_revenue for row in rows if row.known_revenue
    ]
    within_factor_two = sum(0.5 <= ratio <= 2 for ratio in ratios) / len(ratios)
    assert all(0 < row.predicted_revenue < math.inf for row in rows)
    assert within_factor_two > 0.8
    metrics = spark.read.parquet(f"{out_dir}/revenue_metrics").first()
    assert metrics.within_factor_two == pytest.approx(within_factor_two)

    domain, data_dir = relabel(medium_dir, tmp_path, company_revenue="7")
    relabelled_rows = company_models.predict_company_revenue(spark, data_dir).collect()
    before, after = (
        {row[0]: row[3] for row in run}[domain] for run in (rows, relabelled_rows)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize("labelled", [9, 10])
@pytest.mark.parametrize(
    "job",
    [company_models.predict_company_industry, company_models.predict_company_revenue],
)
def test_predictions_require_at_least_ten_labelled_companies(
    spark, tmp_path, job, labelled
):
    unlabelled_row = {"company_domain": "bare.example", "company_employees": "5"}
    rows = [
        unlabelled_row,
        *(record(company_domain=f"site{n}.example") for n in range(labelled)),
    ]
    predictions = [
        row[-1] for row in job(spark, write_tables(tmp_path, acme_feed=rows)).collect()
    ]
    assert [value is not None for value in predictions] == [labelled == 10] * len(rows)
