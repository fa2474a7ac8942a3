"""Test sketch estimates against exact counts, including inputs that exceed sketch capacity."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from kinfold.model import FEEDS
from kinfold.plans import sketches
from tests.support import reference_sql_rows, record, write_tables


@pytest.fixture(scope="module", params=["hostile", "wide"])
def data(request, hostile_dir, tmp_path_factory):
    """Return a data directory and its staged records grouped by feed."""
    data_dir = hostile_dir
    if request.param == "wide":
        rng = random.Random(0)
        tables = {
            f"{feed}_feed": [
                record(
                    name=f"Person {int(rng.paretovariate(0.1))}",
                    email_address=f"user{rng.randrange(100_000)}@oak.example",
                    updated_at=str(date(2018, 1, 1) + timedelta(rng.randrange(3_000))),
                )
                for _ in range(50_000)
            ]
            for feed in FEEDS
        }
        data_dir = write_tables(tmp_path_factory.mktemp("wide"), **tables)
    records = reference_sql_rows(data_dir, "staged_records")
    by_feed = {feed: [row for row in records if row["feed"] == feed] for feed in FEEDS}
    return data_dir, {**by_feed, "all": records}


def known(rows, column):
    return [row[column] for row in rows if row[column] not in (None, "N/A")]


def test_approx_distinct_keys(spark, data, out_dir):
    data_dir, records = data
    rows = sketches.approx_distinct_keys(spark, data_dir, out_dir).collect()
    assert len(rows) == 20
    for feed, column, known_count, estimate in rows:
        known_values = known(records[feed], column)
        assert known_count == len(known_values)
        assert estimate == pytest.approx(len(set(known_values)), rel=0.03)

    sketches_df = spark.read.parquet(f"{out_dir}/key_sketches")
    merged_rows = sketches.estimate_distinct(sketches_df.union(sketches_df)).collect()
    for original, merged in zip(sorted(rows), sorted(merged_rows), strict=True):
        assert merged.known_rows == 2 * original.known_rows
        assert merged.distinct_estimate == pytest.approx(
            original.distinct_estimate, rel=0.03
        )


def test_approx_feed_overlap(spark, data):
    data_dir, records = data
    rows = sketches.approx_feed_overlap(spark, data_dir).collect()
    assert len(rows) == 9
    for left_feed, right_feed, column, union_estimate, intersection_estimate in rows:
        a = set(known(records[left_feed], column))
        b = set(known(records[right_feed], column))
        assert union_estimate == pytest.approx(len(a | b), rel=0.03)
        assert intersection_estimate == pytest.approx(len(a & b), abs=0.03 * len(a | b))


def test_approx_hot_keys(spark, data):
    data_dir, records = data
    hot_keys = {
        row[:3]: row[3:] for row in sketches.approx_hot_keys(spark, data_dir).collect()
    }
    counts = Counter(
        (row["feed"], column, row[column])
        for row in records["all"]
        for column in (*sketches.KEY_COLUMNS, "ip_address")
        if row[column] is not None
    )
    assert {
        key for key, n in counts.items() if n >= 0.005 * len(records[key[0]])
    } <= set(hot_keys)
    for key, (estimate, feed_row_count) in hot_keys.items():
        assert feed_row_count == len(records[key[0]])
        assert counts[key] >= 0.004 * feed_row_count
        assert estimate == pytest.approx(counts[key], abs=0.001 * feed_row_count)


def test_approx_record_age(spark, data):
    data_dir, records = data
    rows = sketches.approx_record_age(spark, data_dir).collect()
    assert len(rows) == 18
    for feed, percentile, dated_count, age in rows:
        ages = [
            (date(2025, 1, 1) - day).days for day in known(records[feed], "updated_at")
        ]
        assert dated_count == len(ages)
        assert age in ages
        assert 100 * sum(other <= age for other in ages) >= (percentile - 0.5) * len(
            ages
        )
        assert 100 * sum(other < age for other in ages) <= (percentile + 0.5) * len(
            ages
        )
