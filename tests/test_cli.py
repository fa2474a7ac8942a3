"""Tests for the CLI and scratch storage cleanup."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from kinfold import cli
from kinfold.catalog import get_all_jobs
from kinfold.rules import CORRECTED
from kinfold.sources import scratch
from tests.support import record, values, write_tables


def parse(*args):
    return cli.build_parser().parse_args(args)


def test_parses_options_by_type():
    assert parse("resolve_contacts", "in", "--preset", "corrected").preset == CORRECTED
    assert parse("backfill_contacts", "in", "--days", "2025-01-03").days == [
        date(2025, 1, 3)
    ]
    assert parse("ingest_snapshots", "in", "--poll-seconds").poll_seconds == 45
    with pytest.raises(SystemExit):
        parse("resolve_contacts", "in", "--preset", "other")


def test_runs_custom_rule_from_cli(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        crm_feed=[record(name="Ann")],
        acme_feed=[record(name="Bo", email_address=None)],
    )
    options = [
        "--rule",
        '{"equal": ["phone_number"]}',
        "--priority",
        "rapid",
        "crm",
        "acme",
    ]
    cli.run(
        spark,
        parse("combine_contacts_custom_rule", data_dir, "--save", out_dir, *options),
    )
    assert values(spark.read.parquet(out_dir), "name", "country") == [("Ann", "US")]


@pytest.mark.parametrize(
    "options", [["--priority", "crm"], ["--rule", '{"equal": ["country"]}']]
)
def test_custom_rule_must_cover_all_feeds(spark, empty_dir, options):
    with pytest.raises(ValueError):
        cli.run(spark, parse("combine_contacts_custom_rule", empty_dir, *options))


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_scratch_tables_persist_in_checkpoint_dir_until_cleanup(
    spark, settings, tmp_path
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({scratch.CHECKPOINT_SETTING: str(tmp_path)})
    (file_uri,) = scratch.materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    file_path = Path(urlparse(file_uri).path)
    assert file_path.is_relative_to(tmp_path)
    scratch.cleanup(spark)
    assert tmp_path.exists() and not file_path.exists()
