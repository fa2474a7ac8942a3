"""Groups are processed in one shuffle; hot (skewed) groups use joins and give the same results."""

from kinfold.operators import skew
from kinfold.plans import people
from tests.support import (
    to_multiset,
    lower_skew_thresholds,
    record,
    values,
    write_tables,
)


def test_hot_group_is_processed_separately_from_small_groups(spark):
    df = spark.range(600_000).selectExpr("IF(id % 3 = 0, NULL, id DIV 3) AS key")
    small_df, hot_df = skew.repartition_and_split_hot_groups(df, ["key"])
    assert (small_df.count(), hot_df.filter("key IS NULL").count()) == (
        400_000,
        200_000,
    )
    sized_df = skew.transform_groups(
        df, ["key"], lambda part_df, add_aggs: add_aggs(part_df, ["key"], n="count(*)")
    )
    assert dict(sized_df.groupBy("n").count().collect()) == {
        2: 400_000,
        200_000: 200_000,
    }


def test_cluster_split_is_unchanged_by_skew_handling(spark, hostile_dir, monkeypatch):
    expected = to_multiset(
        people.split_overmerged_clusters(spark, hostile_dir, max_sharers=2)
    )
    lower_skew_thresholds(monkeypatch)
    assert (
        to_multiset(people.split_overmerged_clusters(spark, hostile_dir, max_sharers=2))
        == expected
    )


def test_placeholder_name_does_not_link_records_without_domain(spark, tmp_path):
    unrelated_records = [
        record(
            name="Web Visitor",
            email_address=f"me@site{n}.example",
            phone_number=f"555-010-00{n:02}",
            company_name=f"Site {n}",
            company_domain=f"site{n}.example" if n > 1 else None,
        )
        for n in range(6)
    ]
    data_dir = write_tables(tmp_path, rapid_feed=unrelated_records)
    split_df = people.split_overmerged_clusters(spark, data_dir, max_sharers=3)
    assert values(split_df, "cluster_size", "person_size") == [(6, 1)] * 6
