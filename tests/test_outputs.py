"""Tests for job outputs: CSV files, tables, views and database tables."""

import csv
from datetime import date
from pathlib import Path

import pytest

from kinfold.model import FEED_COLUMNS, FEEDS
from kinfold.plans import (
    history,
    linking,
    people,
    publishing,
    resolve,
    staging,
    steps,
)
from kinfold.rules import LITERAL
from kinfold.sources.deliveries import staged_versions
from kinfold.sources.tables import refresh_table
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    reference_sql_rows,
    record,
    run_sql,
    run_jobs_concurrently,
    values,
    write_tables,
)


def csv_rows(directory):
    """Read the rows of all CSV files in a directory without using Spark."""
    rows = []
    for path in Path(directory).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_staging_overwrites_previous_load(spark, tmp_path, out_dir):
    first_dir = write_tables(
        tmp_path / "first", crm_feed=[record(name="Ann"), record(name="Bo")]
    )
    second_dir = write_tables(tmp_path / "second", crm_feed=[record(name="Cy")])
    staging.stage_crm_feed(spark, first_dir, out_dir)
    staging.stage_crm_feed(spark, second_dir, out_dir)
    assert values(spark.read.parquet(f"{out_dir}/staging/crm"), "name") == ["Cy"]
    assert values(spark.table("crm_contacts"), "name") == ["Cy"]


@pytest.fixture
def csv_dir(hostile_dir, tmp_path):
    """Return a directory containing the adversarial feeds as CSV files with a byte order mark."""
    for feed, columns in FEED_COLUMNS.items():
        with open(
            tmp_path / f"{feed}_feed.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(
                file, columns, extrasaction="ignore", dialect="unix"
            )
            writer.writeheader()
            writer.writerows(run_sql(hostile_dir, f"FROM {feed}_feed").to_pylist())
    return str(tmp_path)


def test_jobs_fall_back_to_csv_when_feed_table_is_missing(spark, csv_dir, hostile_dir):
    jobs = ["combine_contacts", "feed_overlap", "profile_feeds", "record_lifespan"]
    for name, future in run_jobs_concurrently(spark, csv_dir, jobs).items():
        assert_matches_reference_sql(future.result(), hostile_dir, name)


def test_full_pipeline_from_csv_overwrites_previous_run(
    spark, csv_dir, hostile_dir, small_dir, out_dir
):
    input_paths = {feed: f"{csv_dir}/{feed}_feed.csv" for feed in FEEDS}
    resolve.resolve_contacts(spark, small_dir, out_dir)
    contacts_df = resolve.run_resolution(spark, input_paths, out_dir, LITERAL)

    assert_matches_reference_sql(contacts_df, hostile_dir, "resolve_contacts")
    assert_matches_reference_sql(
        spark.table("combined_contacts"), hostile_dir, "combine_contacts"
    )
    assert spark.table("rapid_latest").count() == len(
        reference_sql_rows(hostile_dir, "keep_latest")
    )
    output_rows = csv_rows(f"{out_dir}/contacts")
    assert sorted(output_rows, key=str) == sorted(
        reference_sql_rows(hostile_dir, "write_csv"), key=str
    )


def test_read_recovers_from_partial_write_and_interrupted_swap(
    spark, tmp_path, out_dir
):
    old_dir = write_tables(tmp_path / "old", acme_feed=[record(name="Old")])
    new_dir = write_tables(tmp_path / "new", crm_feed=[record(name="New")])
    staging.stage_acme_feed(spark, old_dir, out_dir)
    staging_dir = Path(out_dir) / "staging"
    (staging_dir / "acme").rename(staging_dir / ".acme.versions" / "outgoing")
    (staging_dir / "crm").mkdir()
    (staging_dir / "crm" / "part-0.parquet").write_text("cut off")
    assert values(steps.read_table(spark, new_dir, out_dir), "name") == ["New", "Old"]
    assert [
        path.read_text() for path in staging_dir.glob(".crm.versions/*/part-*")
    ] == ["cut off"]


def test_catalog_tables_and_views_are_visible_to_other_sessions(
    spark, hostile_dir, out_dir
):
    staged_df = staging.stage_crm_feed(
        spark, hostile_dir, f"{out_dir}/crm", table="staged_crm"
    )
    published_df = publishing.publish_contact_catalog(
        spark, hostile_dir, out_dir, "sales"
    )
    other_session = spark.newSession()
    assert to_multiset(other_session.table("staged_crm")) == to_multiset(staged_df)
    assert {table.name for table in other_session.catalog.listTables("sales")} == {
        *publishing.CATALOG_TABLES.values(),
        *publishing.linking_views("sales"),
    }
    latest_df = published_df.filter("state = 'new'").drop("state")
    assert to_multiset(other_session.table("sales.total_combined")) == to_multiset(
        latest_df
    )


def test_combine_contacts_publishes_intermediate_views(spark, hostile_dir):
    linking.combine_contacts(spark, hostile_dir)
    assert_matches_reference_sql(
        spark.table("rapid_crm_links"), hostile_dir, "link_sources"
    )
    assert_matches_reference_sql(
        spark.table("three_feed_links"), hostile_dir, "link_chain"
    )


def test_call_list_export_removes_stale_country_partitions(spark, tmp_path, out_dir):
    for country in ("DE", "US"):
        data_dir = write_tables(tmp_path / country, acme_feed=[record(country=country)])
        people.export_call_list(spark, data_dir, out_dir)
    (partition_dir,) = Path(out_dir).glob("call_list/country=*")
    assert partition_dir.name == "country=US"
    assert [row["phone_key"] for row in csv_rows(partition_dir)] == ["5550100001"]


def test_long_or_unsafe_country_values_get_separate_partitions(
    spark, tmp_path, out_dir
):
    countries = ["x" * 300, "x" * 301, "../up", "Côte d'Ivoire", "DE"]
    rows = [
        record(name=f"P{n}", phone_number=f"555-010-000{n}", country=country)
        for n, country in enumerate(countries)
    ]
    people.export_call_list(spark, write_tables(tmp_path, acme_feed=rows), out_dir)
    partition_dirs = Path(out_dir).glob("call_list/country=*")
    actual = [
        [row["country_text"] for row in csv_rows(path)] for path in partition_dirs
    ]
    assert sorted(actual) == [[country] for country in sorted(countries)]


def test_quality_gate_stages_latest_valid_versions(spark, hostile_dir, out_dir):
    history.gate_feed_versions(spark, hostile_dir, out_dir)
    expected = staged_versions(spark, hostile_dir, {"crm": 5, "acme": 7, "rapid": 8})
    for feed, df in expected.items():
        assert to_multiset(
            spark.read.parquet(f"{out_dir}/staging/{feed}")
        ) == to_multiset(df)


def test_backfill_overwrites_only_requested_partitions(spark, hostile_dir, out_dir):
    first_date = date(2025, 1, 10)
    second_date = date(2025, 1, 16)
    history.backfill_contacts(spark, hostile_dir, out_dir, [first_date, second_date])
    files_before = set(Path(out_dir).glob("backfill/*/*.csv"))
    rebuilt_df = history.backfill_contacts(spark, hostile_dir, out_dir, [second_date])
    retained_files = files_before & set(Path(out_dir).glob("backfill/*/*.csv"))
    assert {path.parent.name for path in retained_files} == {f"as_of={first_date}"}
    assert (
        len(csv_rows(f"{out_dir}/backfill/as_of={second_date}")) == rebuilt_df.count()
    )
