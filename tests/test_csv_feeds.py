"""Tests that each CSV file is read losslessly or rejected. Malformed inputs are intentional."""

import csv
import random
from collections import Counter

import pytest

from kinfold.model import FEED_COLUMNS
from kinfold.plans import csv_intake, staging
from kinfold.sources import csv_feeds
from kinfold.sources.dataset import read_export
from tests.support import record, values, write_tables

HEADER = ",".join(FEED_COLUMNS["crm"])


@pytest.mark.parametrize("ending", ["\r\n", "\n", "\r"])
def test_multi_partition_read_preserves_values_and_row_order(
    spark, settings, tmp_path, ending
):
    settings({"spark.sql.files.maxPartitionBytes": "1KB"})
    rng = random.Random(1)
    fragments = ["a", "é", " ", ",", '"', "\\", "\n", "\r", "\r\n", "\n\n"]
    rows = [
        ["".join(rng.choices(fragments, k=3)) for _ in FEED_COLUMNS["crm"]]
        for _ in range(200)
    ]
    rows[7][3] = "a long note\r\n" * 300
    with open(tmp_path / "crm.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows([FEED_COLUMNS["crm"], *rows])
    result_df = read_export(spark, str(tmp_path / "crm.csv"), "crm")
    assert sorted(result_df.collect()) == [
        (index, *row) for index, row in enumerate(rows)
    ]


def test_multiline_parsing_can_be_disabled(spark, tmp_path):
    path = tmp_path / "crm_feed.csv"
    path.write_text(HEADER + '\n"Lee, Ann",,,,,,,,red' * 3)
    staged_df = staging.stage_crm_feed(spark, str(tmp_path), line_breaks=False)
    assert values(staged_df, "record_id", "name") == [(n, "Lee, Ann") for n in range(3)]
    path.write_text(HEADER + '\n"Lee\nAnn"')
    with pytest.raises(ValueError, match="bad_quoting"):
        staging.stage_crm_feed(spark, str(tmp_path), line_breaks=False)


@pytest.mark.parametrize(
    ("text", "status"),
    [
        (",".join(reversed(FEED_COLUMNS["crm"])) + "\nAnn", "bad_header"),
        (HEADER + '\nAnn\n"Bo' + "\nCy" * 100, "bad_quoting"),
        (HEADER + "\nLee, Ann,,,,,,,2023-01-01,red", "extra_cells"),
    ],
    ids=["header", "quote", "comma"],
)
def test_malformed_file_fails_load(spark, tmp_path, text, status):
    (tmp_path / "crm_feed.csv").write_text(text)
    with pytest.raises(ValueError, match=f"crm_feed.csv: {status}"):
        staging.stage_crm_feed(spark, str(tmp_path))


def test_parses_file_content_regardless_of_input_row_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_feeds, "PART_LINES", 2)
    files = {
        (1, "crm"): [f"\ufeff{HEADER}\nAnn", '"B', "", 'o",,,"x', '"\rCy\n\nCy', '""'],
        (1, "acme"): [HEADER, "Di"],
        (2, "other"): [HEADER],
        (3, "crm"): ["", HEADER],
        (4, "crm"): [HEADER, 'E"d', "x" + "," * 9, 'F"o'],
        (5, "crm"): [HEADER, "Gil", "x" + "," * 9],
        (6, "crm"): [HEADER],
    }
    lines = [
        {"file_id": file_id, "feed": feed, "line_no": line_no, "line_text": text}
        for (file_id, feed), texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    report_df = csv_intake.load_csv_files(
        spark, write_tables(tmp_path, csv_lines=lines * 2)
    )
    assert Counter(values(report_df, "file_id", "feed", "status", "name")) == Counter(
        [
            *(
                (1, "crm", "loaded", name)
                for name in ("Ann", "B\r\n\r\no", "Cy", "Cy", "N/A")
            ),
            (1, "acme", "bad_header", None),
            (2, "other", "bad_header", None),
            (3, "crm", "bad_header", None),
            (4, "crm", "bad_quoting", None),
            (5, "crm", "extra_cells", None),
        ]
    )


def test_preserves_staging_table_when_feed_has_no_valid_files(spark, tmp_path, out_dir):
    staging.stage_acme_feed(
        spark, write_tables(tmp_path / "old", acme_feed=[record()]), out_dir
    )
    files = {
        "crm_feed.csv/a": f"{HEADER}\nBo",
        "crm_feed.csv/b": "Cy",
        "acme_feed.csv/a": HEADER,
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    report_df = csv_intake.load_csv_files(spark, str(tmp_path), out_dir)
    assert values(report_df, "status") == ["bad_header", "bad_header", "loaded"]
    for feed, name in (("crm", "Bo"), ("acme", "Ann Lee")):
        assert values(spark.read.parquet(f"{out_dir}/staging/{feed}"), "name") == [name]
