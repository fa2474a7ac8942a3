"""Tests for persisted tables: atomic writes, stable IDs and incremental updates."""

from pathlib import Path

import pytest

from kinfold.model import CONTACT_COLUMNS, typed_schema
from kinfold.operators.frames import with_columns, create_local_df
from kinfold.operators.maintenance import ClusterTable, CombinedTable, ContactMaster
from kinfold.operators.numbering import assign_ids
from kinfold.plans import history, people
from kinfold.sources import versioned
from kinfold.sources.commits import CommitLog
from kinfold.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    reference_sql_rows,
    values,
)


def pairs(spark, *rows):
    return create_local_df(spark, rows, "key STRING, value INT")


def test_commit_log_returns_latest_commit(spark, out_dir):
    assert CommitLog(spark, out_dir).latest() is None
    for number in range(10):
        CommitLog(spark, out_dir).append({"number": number})
        assert CommitLog(spark, out_dir).latest() == {"number": number}


@pytest.mark.parametrize(("other_rows", "patches_left"), [(0, 0), (100, 1)])
def test_upserts_apply_in_order_and_survive_compaction(
    spark, out_dir, monkeypatch, other_rows, patches_left
):
    monkeypatch.setattr(versioned, "MAX_PATCHES", 2)
    unchanged = {f"other {n}": 0 for n in range(other_rows)}
    table = VersionedTable(spark, out_dir, ["key"])
    table.upsert(pairs(spark, ("a", 1), ("b", 1), (None, 1), *unchanged.items()))
    table.upsert(pairs(spark, (None, 2)), deleted=pairs(spark, ("a", 0), ("b", 0)))
    table.upsert(pairs(spark, ("a", 3)), note="kept")
    assert dict(table.read().collect()) == {"a": 3, None: 2, **unchanged}
    table.upsert(pairs(spark, ("c", 4)))
    assert len(table.head().patches) == patches_left
    assert dict(table.read().collect()) == {"a": 3, None: 2, "c": 4, **unchanged}
    assert table.notes() == {"note": "kept"}


def test_failed_write_preserves_existing_rows(spark, out_dir):
    table = VersionedTable(spark, out_dir, ["key"])
    table.replace(pairs(spark, ("a", 1)))
    failing_df = spark.range(100).selectExpr(
        "STRING(id) AS key", "IF(id < 99, 2, raise_error('stopped midway')) AS value"
    )
    with pytest.raises(Exception, match="stopped midway"):
        table.upsert(failing_df)
    assert dict(table.read().collect()) == {"a": 1}


def test_table_instance_deletes_only_directories_it_wrote(spark, out_dir):
    VersionedTable(spark, out_dir).replace(pairs(spark, ("a", 0)))
    (existing_dir,) = Path(out_dir).glob("rows-*")
    table = VersionedTable(spark, out_dir)
    for value in range(4):
        table.replace(pairs(spark, ("a", value)))
    assert existing_dir.exists()
    assert len(list(Path(out_dir).glob("rows-*"))) == 3


def test_contact_master_upsert_is_idempotent(spark, hostile_dir, out_dir):
    actions_df = history.upsert_contact_master(spark, hostile_dir, out_dir)
    expected = to_multiset(actions_df.filter("action <> 'delete'").drop("action"))
    master = ContactMaster(spark, f"{out_dir}/contact_master")
    assert to_multiset(master.read()) == expected
    rerun_df = history.upsert_contact_master(spark, hostile_dir, out_dir)
    assert set(values(rerun_df, "action")) == {"unchanged"}
    assert to_multiset(master.read()) == expected


def test_deleted_contact_id_is_not_reused(spark, out_dir):
    def make_contacts(*names):
        rows = [(name, *[None] * (len(CONTACT_COLUMNS) - 1)) for name in names]
        return with_columns(
            create_local_df(spark, rows, typed_schema(CONTACT_COLUMNS)),
            phone_number="'1'",
        )

    master = ContactMaster(spark, out_dir)
    master.create(assign_ids(make_contacts("Ann", "Bo"), ["name"]))
    master.refresh(make_contacts("Ann"))
    master.refresh(make_contacts("Abe", "Ann", "Bo"))
    assert values(master.read(), "contact_id", "name") == [
        (0, "Ann"),
        (2, "Abe"),
        (3, "Bo"),
    ]


def test_relinking_matches_full_rebuild_and_is_idempotent(spark, hostile_dir, out_dir):
    assert history.relink_changed_contacts(spark, hostile_dir, out_dir).count() > 0
    assert history.relink_changed_contacts(spark, hostile_dir, out_dir).count() == 0
    stored_df = CombinedTable(spark, f"{out_dir}/combined").contacts()
    assert_matches_reference_sql(stored_df, hostile_dir, "newest_combined")


def test_incremental_clustering_matches_full_rebuild(spark, medium_dir, out_dir):
    assert people.update_contact_clusters(spark, medium_dir, out_dir).count() > 0
    assert people.update_contact_clusters(spark, medium_dir, out_dir).count() == 0
    columns = ("feed", "record_id", "root_feed", "root_id")
    expected = [
        tuple(row[c] for c in columns)
        for row in reference_sql_rows(medium_dir, "cluster_contacts")
    ]
    stored_df = ClusterTable(spark, f"{out_dir}/clusters").read()
    assert values(stored_df, *columns) == sorted(expected, key=str)
