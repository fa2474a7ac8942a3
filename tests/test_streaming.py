"""Test that streaming matches batch results across micro-batch splits, restarts and replays."""

import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from kinfold.catalog import get_all_jobs
from kinfold.sources import scratch
from kinfold.streaming import live_matching, snapshots
from kinfold.streaming.snapshots import DeliveryFolders, StagingArea
from tests.hostile import make_adversarial_tables
from tests.support import append_rows, assert_matches_reference_sql, record, values


def scratch_tables(spark):
    return set(
        Path(urlparse(scratch.new_folder(spark, "unused")).path).parent.glob("*")
    )


def delete_last_commit(out_dir):
    """Delete the last checkpoint commit to simulate a crash between processing and committing."""
    (commits_dir,) = Path(out_dir).glob("*/progress/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.mark.parametrize(
    "name",
    [
        "stream_keep_latest",
        "stream_company_profiles",
        "stream_weekly_intent",
        "stream_match_crm",
        "stream_link_feeds",
    ],
)
def test_stream_handles_out_of_order_files_and_batch_replay(
    spark, tmp_path, out_dir, name
):
    data_dir = str(tmp_path / "data")
    tables = make_adversarial_tables(seed=2)
    streaming_tables = {"rapid_feed"} if name == "stream_match_crm" else set(tables)
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    for run_index in range(3):
        for table, rows in tables.items():
            if table in streaming_tables or run_index == 0:
                new_rows = rows[run_index::3] if table in streaming_tables else rows
                append_rows(data_dir, table, new_rows, days_old=365 * run_index)
        assert_matches_reference_sql(
            get_all_jobs()[name](spark, data_dir, out_dir), data_dir, name
        )
        if run_index == 1:
            delete_last_commit(out_dir)


def test_linking_reads_only_affected_partitions_and_cleans_up_scratch_tables(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = str(tmp_path / "data")
    partitions_read = []
    link_changes = live_matching.link_changes

    def link_changes_spy(new_df, existing_df):
        partitions_read.append(
            {Path(file).parents[1].name for file in existing_df.inputFiles()}
        )
        return link_changes(new_df, existing_df)

    monkeypatch.setattr(live_matching, "link_changes", link_changes_spy)
    scratch_before = scratch_tables(spark)
    append_rows(
        data_dir,
        "crm_feed",
        [record(email_address=f"{n}@oak.example") for n in range(99)],
    )
    live_matching.stream_link_feeds(spark, data_dir, out_dir, parts=8)
    append_rows(data_dir, "acme_feed", [record(email_address="6@oak.example")])
    links_df = live_matching.stream_link_feeds(spark, data_dir, out_dir)
    assert values(links_df.filter("acme_id = 1"), "crm_id") == [7]
    append_rows(data_dir, "acme_feed", [record(record_id=2, email_address=None)])
    assert live_matching.stream_link_feeds(spark, data_dir, out_dir).count() == 100
    assert [len(partitions) for partitions in partitions_read] == [8, 1, 0]
    assert scratch_tables(spark) == scratch_before


def write_feed_version(data_dir, version_id, feed, day, names, announce=True):
    """Write one file per row, then optionally the notification. Later versions get older mtimes."""
    days_old = 365 * version_id
    for name in names:
        row = record(version_id=version_id, name=name)
        append_rows(data_dir, f"{feed}_snapshots", [row], days_old)
    if announce:
        notification = {
            "version_id": version_id,
            "feed": feed,
            "modified_at": datetime(2025, 1, day),
            "observed_at": datetime(2025, 2, version_id),
        }
        append_rows(data_dir, "feed_versions", [notification], days_old)


def test_staging_uses_latest_announced_version(spark, tmp_path, out_dir):
    data_dir = str(tmp_path / "data")

    def run_ingest():
        return values(
            snapshots.ingest_snapshots(spark, data_dir, out_dir), "feed", "name"
        )

    write_feed_version(data_dir, 1, "crm", 10, ["Ann", "Ann"])
    write_feed_version(data_dir, 2, "acme", 10, ["Bo"])
    initial_rows = [("acme", "Bo"), ("crm", "Ann"), ("crm", "Ann")]
    assert run_ingest() == initial_rows

    delete_last_commit(out_dir)
    write_feed_version(data_dir, 3, "crm", 5, ["Late"])
    write_feed_version(data_dir, 4, "crm", 20, ["Cy"], announce=False)
    assert run_ingest() == initial_rows

    write_feed_version(data_dir, 4, "crm", 20, ["Di"])
    write_feed_version(data_dir, 5, "acme", 20, [])
    assert run_ingest() == [("crm", "Cy"), ("crm", "Di")]


def test_partial_version_is_never_staged(spark, tmp_path, out_dir):
    data_dir = str(tmp_path / "data")
    write_feed_version(data_dir, 1, "crm", 10, ["Ann", "Bo", "Cy"])
    row_counts = []
    snapshots.start_ingest(
        spark,
        replace(DeliveryFolders.under(data_dir), files_per_batch=1),
        out_dir,
        f"{out_dir}/progress",
        poll_seconds=None,
        after_batch=lambda staging: row_counts.append(staging.tables()["crm"].count()),
    ).awaitTermination()
    assert row_counts == [0, 0, 3]


def test_running_query_ingests_new_versions(spark, tmp_path, out_dir):
    data_dir = str(tmp_path / "data")
    folders = DeliveryFolders.under(data_dir)
    query = snapshots.start_ingest(
        spark, folders, out_dir, f"{out_dir}/progress", poll_seconds=1
    )
    try:
        for version_id, name in enumerate(["Ann", "Bo"], 1):
            write_feed_version(data_dir, version_id, "rapid", version_id, [name])
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(StagingArea(spark, out_dir).tables()["rapid"], "name") == [
                name
            ]
    finally:
        query.stop()


@pytest.mark.parametrize("start", [snapshots.start_ingest, snapshots.start_refresh])
def test_default_trigger_interval_is_45_seconds(spark, tmp_path, out_dir, start):
    query = start(
        spark, DeliveryFolders.under(str(tmp_path)), out_dir, f"{out_dir}/progress"
    )
    query.stop()
    assert query._jsq.streamingQuery().trigger().intervalMs() == 45_000


def test_contacts_are_rebuilt_only_for_new_version(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = str(tmp_path / "data")

    def run_refresh():
        contacts_df = snapshots.refresh_on_change(spark, data_dir, out_dir)
        return values(contacts_df, "contact_id", "name"), set(
            Path(out_dir).glob("contacts/*.csv")
        )

    write_feed_version(data_dir, 1, "crm", 10, ["Ann", "Bo"])
    write_feed_version(data_dir, 2, "acme", 10, ["Cy"])
    scratch_before = scratch_tables(spark)
    initial_output = run_refresh()
    assert initial_output[0] == [(0, "Ann"), (1, "Bo"), (2, "Cy")]

    write_feed_version(data_dir, 3, "crm", 5, ["Late"])
    assert run_refresh() == initial_output

    def fail_publish(*_):
        raise RuntimeError("stopped midway")

    write_feed_version(data_dir, 4, "crm", 20, ["Bo"])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(snapshots, "publish_contacts", fail_publish)
        run_refresh()
    contacts, files = run_refresh()
    assert contacts == [(0, "Bo"), (1, "Cy")]
    assert files.isdisjoint(initial_output[1])
    assert scratch_tables(spark) == scratch_before


def test_refresh_publishes_previously_ingested_data(spark, tmp_path, out_dir):
    data_dir = str(tmp_path / "data")
    write_feed_version(data_dir, 1, "crm", 10, ["Ann"])
    snapshots.ingest_snapshots(spark, data_dir, out_dir)
    assert values(snapshots.refresh_on_change(spark, data_dir, out_dir), "name") == [
        "Ann"
    ]
