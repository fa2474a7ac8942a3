"""Test that skewed keys are distributed across tasks without changing results."""

import random
from collections import Counter
from itertools import product

import pytest

from kinfold.catalog import get_all_jobs
from kinfold.model import FEEDS
from kinfold.operators import folding, skew
from kinfold.operators.frames import aggregate_by
from kinfold.operators.matching import find_skewed_blocks
from kinfold.operators.numbering import assign_ids, assign_ids_to_copies, sort_rows
from kinfold.operators.resolution import (
    combine_with_counts,
    combine_feeds_lazily,
    prepare_link_sources,
)
from kinfold.rules import LITERAL, MatchRule
from kinfold.sources.dataset import staged_feeds
from tests.support import (
    assert_matches_reference_sql,
    record,
    run_jobs_concurrently,
    values,
    write_tables,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
NUM_DUPLICATES = 30_000
NUM_SHARED_EMAIL_CONTACTS = 2_000


def largest_task_share(df):
    partition_sizes = Counter(
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_with_unmaterialized_aggregate_splits_hot_key(spark, settings, how):
    settings(NO_BROADCAST | SMALL_PARTITIONS)
    df = spark.range(0, 90_000, 1, 16).selectExpr(
        "md5(STRING(id)) AS payload", "STRING(IF(id % 3 = 0, 0, id)) AS key"
    )
    joined_df = skew.lookup_join(
        df, aggregate_by(df, ["key"], n="count(*)"), ["key"], how
    )
    assert joined_df.count() == 90_000
    assert largest_task_share(joined_df) < 0.1


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = spark.sql("VALUES (STRING(NULL)), ('a') AS t (key)")
    assert values(skew.lookup_join(df, df, ["key"], "left_semi"), "key") == ["a"]
    assert skew.lookup_join(df, df, ["key"], "left_semi", null_safe=True).count() == 2


def test_skew_join_distributes_hot_key_pairs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 10)
    left_df, right_df = (
        spark.range(300).selectExpr(f"id AS {side}", "IF(id < 100, 0, id) AS key")
        for side in "ab"
    )
    pairs_df = skew.skew_join(left_df, right_df, "key", "a", "b")
    expected = [*product(range(100), repeat=2), *((n, n) for n in range(100, 300))]
    assert sorted(values(pairs_df, "a", "b")) == expected
    assert largest_task_share(pairs_df) < 0.3


def test_sort_distributes_duplicate_keys_across_partitions(spark, settings):
    settings(SMALL_PARTITIONS)
    df = spark.range(0, 30_000, 1, 16).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    assert largest_task_share(sort_rows(df, ["key"])) < 0.1


def test_ids_are_contiguous_across_partitions(spark, settings):
    settings(SMALL_PARTITIONS)
    df = spark.range(5_000).selectExpr("IF(id % 3 = 0, NULL, xxhash64(id)) AS key")
    rows_with_ids = sorted(assign_ids(df, ["key"], start=7).collect())
    assert [row.contact_id for row in rows_with_ids] == list(range(7, 5_007))
    keys = [row.key for row in rows_with_ids]
    assert keys == sorted(keys, key=lambda key: (key is not None, key))


def test_duplicate_rows_get_unique_ids(spark, monkeypatch):
    monkeypatch.setattr(skew, "RUN_COPIES", 4)
    df = spark.sql("VALUES ('b', 9L), ('a', 4L), ('c', 1L) AS t (key, copies)")
    rows_with_ids = sorted(assign_ids_to_copies(df, ["key"]).collect())
    assert rows_with_ids == list(enumerate("aaaa" + "b" * 9 + "c"))


# Maps each job to an output column and its expected value counts.
DUPLICATE_RECORD_CASES = {
    "assign_one_to_one": ("crm_id", dict.fromkeys(range(1, NUM_DUPLICATES + 1), 1)),
    "trace_cluster_links": ("hops", {1: 3 * NUM_DUPLICATES - 1}),
    "resolve_contacts": ("contact_id", {0: 1}),
    "reconcile_row_counts": ("combined_rows", {NUM_DUPLICATES**3: 1}),
    "match_fanout": ("max_copies", {NUM_DUPLICATES**2: 1}),
    "forecast_match_pairs": ("pairs", {NUM_DUPLICATES**2: 3}),
    "contact_lineage": ("linked_rows", {NUM_DUPLICATES**2: 3 * NUM_DUPLICATES}),
    "stream_match_crm": ("match_count", {NUM_DUPLICATES: NUM_DUPLICATES}),
    "estimate_match_weights": ("pairs", {NUM_DUPLICATES**2: 4}),
    "field_conflicts": ("field", {}),
    "sample_pairs_for_review": ("stratum_pairs", {NUM_DUPLICATES**2: 20}),
}


@pytest.fixture(scope="module")
def results_on_copies(spark, tmp_path_factory):
    """Run the jobs on one record duplicated in every feed, giving 27 trillion combined rows."""
    rows = [record()] * NUM_DUPLICATES
    tmp_dir = tmp_path_factory.mktemp("copies")
    data_dir = write_tables(tmp_dir, crm_feed=rows, acme_feed=rows, rapid_feed=rows)
    return run_jobs_concurrently(spark, data_dir, DUPLICATE_RECORD_CASES)


@pytest.mark.parametrize("job", DUPLICATE_RECORD_CASES)
def test_duplicates_are_counted_without_row_explosion(results_on_copies, job):
    column, expected = DUPLICATE_RECORD_CASES[job]
    assert Counter(results_on_copies[job].result()[column].to_pylist()) == expected


def test_duplicates_are_paired_in_id_order(results_on_copies):
    assignments = results_on_copies["assign_one_to_one"].result()
    assert assignments["acme_id"].equals(assignments["crm_id"])


def test_large_duplicate_counts_are_exact_or_raise_on_overflow(spark):
    rule = MatchRule(equal=("email_address",))
    df = spark.range(3_000_000).selectExpr("id AS record_id", "'a' AS email_address")
    sources = dict.fromkeys("abc", df)
    skewed_blocks = find_skewed_blocks(sources.values(), rule)
    members_df = folding.link_members(sources, rule, skewed_blocks, rule.equal).filter(
        "record_id = 7"
    )
    assert (
        values(members_df.selectExpr(f"{folding.cast_count('copies')} AS n"), "n")
        == [9 * 10**12] * 3
    )
    linked_df = folding.link_with_counts(sources, rule, skewed_blocks, rule.equal)
    assert values(linked_df, "copies") == [27 * 10**18]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        linked_df.selectExpr(folding.cast_count("copies")).collect()


# Same format as above, for an email shared by NUM_SHARED_EMAIL_CONTACTS distinct records per feed.
SHARED_EMAIL_CASES = {
    "resolve_contacts": (
        "contact_id",
        dict.fromkeys(range(NUM_SHARED_EMAIL_CONTACTS), 1),
    ),
    "group_date_bounds": (
        "row_count",
        {NUM_SHARED_EMAIL_CONTACTS**2: NUM_SHARED_EMAIL_CONTACTS},
    ),
    "reconcile_row_counts": ("combined_pairs", {NUM_SHARED_EMAIL_CONTACTS**3: 1}),
    "feed_overlap": ("linked_rows", {NUM_SHARED_EMAIL_CONTACTS**3: 1}),
    "match_fanout": ("max_copies", {NUM_SHARED_EMAIL_CONTACTS**2: 1}),
    "contact_lineage": (
        "linked_rows",
        {
            NUM_SHARED_EMAIL_CONTACTS**2: NUM_SHARED_EMAIL_CONTACTS,
            NUM_SHARED_EMAIL_CONTACTS: 2 * NUM_SHARED_EMAIL_CONTACTS**2,
        },
    ),
}


@pytest.fixture(scope="module")
def shared_email_dir(tmp_path_factory):
    """Write feeds where rapid records have null names and match every distinct CRM and Acme record."""

    def make_contacts(feed):
        return [
            record(name=f"{feed} {n}", phone_number=f"{feed} {n}")
            for n in range(NUM_SHARED_EMAIL_CONTACTS)
        ]

    rapid_rows = [
        record(name=None, ip_address=str(n), phone_number=str(n))
        for n in range(NUM_SHARED_EMAIL_CONTACTS)
    ]
    tables = {
        "crm_feed": make_contacts("crm"),
        "acme_feed": make_contacts("acme"),
        "rapid_feed": rapid_rows,
    }
    return write_tables(tmp_path_factory.mktemp("shared"), **tables)


@pytest.fixture(scope="module")
def results_on_a_shared_email(spark, shared_email_dir):
    return run_jobs_concurrently(spark, shared_email_dir, SHARED_EMAIL_CASES)


@pytest.mark.parametrize("job", SHARED_EMAIL_CASES)
def test_shared_email_matches_are_counted_without_row_explosion(
    results_on_a_shared_email, job
):
    column, expected = SHARED_EMAIL_CASES[job]
    counts = results_on_a_shared_email[job].result()[column].value_counts().to_pylist()
    assert {entry["values"]: entry["counts"] for entry in counts} == expected


def test_only_distinct_combined_rows_are_stored(spark, shared_email_dir):
    assert (
        combine_with_counts(staged_feeds(spark, shared_email_dir)).count()
        == NUM_SHARED_EMAIL_CONTACTS
    )


@pytest.mark.parametrize("seed", range(2))
def test_pruning_skewed_block_preserves_results(spark, tmp_path, hot_routes, seed):
    rng = random.Random(seed)
    dates = [
        None,
        *(
            f"{year}-{month}-01"
            for year in (1923, 2022, 2023)
            for month in (10, 11, 12)
        ),
    ]

    def make_random_record(index):
        return record(
            name=rng.choice([None, None, *"abcd"]),
            phone_number=rng.choice([None, "-1", *"123456"]),
            company_name=rng.choice([None, "Oak", "Elm"]),
            created_at=rng.choice(dates),
            updated_at=rng.choice(dates),
            favorite_color=rng.choice([None, "Blue", "red"]),
            intent_signals=rng.choice([None, "A"]),
            company_revenue=str(index),
            ip_address=str(index),
        )

    tables = {
        f"{feed}_feed": [make_random_record(n) for n in range(40)] for feed in FEEDS
    }
    data_dir = write_tables(tmp_path, **tables)
    jobs = [
        "resolve_contacts",
        "resolve_contacts_corrected",
        "group_date_bounds",
        "donor_profiles",
    ]
    jobs += ["contact_lineage", "match_fanout"]
    for name, future in run_jobs_concurrently(spark, data_dir, jobs).items():
        assert_matches_reference_sql(future.result(), data_dir, name)
    sources, _ = prepare_link_sources(staged_feeds(spark, data_dir))
    assert_matches_reference_sql(
        combine_feeds_lazily(sources, LITERAL), data_dir, "combine_contacts"
    )


def test_placeholder_email_does_not_cause_cartesian_product(spark, tmp_path):
    names = [f"Person {n}" for n in range(100_000)]
    crm_rows = [record(name=name) for name in names]
    acme_rows = [record(name=name) for name in random.Random(0).sample(names, 50_000)]
    data_dir = write_tables(tmp_path, crm_feed=crm_rows, acme_feed=acme_rows)
    linked_df = get_all_jobs()["link_chain"](spark, data_dir)
    assert linked_df.selectExpr("count(*)", "count(acme_id + crm_id)").first() == (
        100_000,
        50_000,
    )
