"""Steward verdicts: check every person-assignment invariant against the explicit links."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

from kinfold.operators import constraints
from kinfold.operators.frames import create_local_df, aggregate_by
from kinfold.plans.stewardship import apply_steward_verdicts
from kinfold.sources.dataset import REVIEWED_FEEDS
from kinfold.sources.scratch import materialize
from tests.hostile import make_adversarial_tables
from tests.support import reference_sql_rows, run_sql, write_tables


def connected(records, links):
    """Map each record to the smallest record in its connected component."""
    neighbours, root = defaultdict(list), {}
    for a, b in links:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(records):
        stack = [start]
        while stack:
            if (record := stack.pop()) not in root:
                root[record] = start
                stack += neighbours[record]
    return root


def assert_verdict_invariants(rows, data_dir):
    person = {row[:2]: (row.person_feed, row.person_id) for row in rows}
    labels = {}
    for table, feeds in REVIEWED_FEEDS.items():
        query = f"FROM {table} WHERE same_person IS NOT NULL ORDER BY reviewed_at, review_id"
        for review in run_sql(data_dir, query).to_pylist():
            labels[tuple((feed, review[f"{feed}_id"]) for feed in feeds)] = review[
                "same_person"
            ]
    reviewed = [(a, b) for a, b in labels if a in person and b in person]
    confirmed, denied = (
        [pair for pair in reviewed if labels[pair] == y] for y in (True, False)
    )
    links = confirmed + [
        tuple((link[end]["feed"], link[end]["id"]) for end in "ab")
        for link in reference_sql_rows(data_dir, "record_links")
    ]

    group = connected(person, links)
    sizes = Counter(person.values())
    contested = {group[a] for a, b in denied if group[a] == group[b]}
    assert contested and len(rows) == len(reference_sql_rows(data_dir, "raw_records"))
    for row in rows:
        assert row[2:5] == (*group[row[:2]], group[row[:2]] in contested)
        assert row.person_size == sizes[person[row[:2]]]
    cannot_link = {frozenset((person[a], person[b])) for a, b in denied}
    assert {len(pair) for pair in cannot_link} == {2}
    assert (
        connected(person, [(a, b) for a, b in links if person[a] == person[b]])
        == person
    )
    assert {
        frozenset((person[a], person[b])) for a, b in links if person[a] != person[b]
    } <= cannot_link
    unit = connected(person, confirmed)
    inconsistent_units = {unit[a] for a, b in denied if unit[a] == unit[b]}
    assert all(
        person[a] == person[b]
        for a, b in confirmed
        if unit[a] not in inconsistent_units
    )


def test_verdict_invariants_hold_on_sample_tables(spark, medium_dir):
    assert_verdict_invariants(
        apply_steward_verdicts(spark, medium_dir).collect(), medium_dir
    )


def test_piece_size_is_bounded_for_long_chain(spark, monkeypatch):
    piece_sizes = []

    def materialize_spy(df, label):
        df = materialize(df, label)
        if "piece" in df.columns:
            pieces_df = aggregate_by(df, ["piece"], size="count(DISTINCT unit)")
            piece_sizes.extend(piece.size for piece in pieces_df.collect())
        return df

    monkeypatch.setattr(constraints, "PIECE_UNITS", 4)
    monkeypatch.setattr(constraints, "materialize", materialize_spy)
    links = [
        (constraints._NAMED, n, 0, True, n + end) for n in range(63) for end in (0, 1)
    ]
    links += [(constraints._DENIED, 0, 63, True, node) for node in (0, 63)]
    schema = "turn INT, anchor BIGINT, kind BIGINT, is_core BOOLEAN, node BIGINT"
    units_df = spark.range(64).selectExpr("id AS node", "0L AS group", "id AS unit")
    person = dict(
        constraints._resolve_contested_groups(
            units_df, create_local_df(spark, links, schema)
        ).collect()
    )
    assert person[0] != person[63]
    assert sum(person[n] != person[n + 1] for n in range(63)) == 1
    assert max(piece_sizes) <= 3 * constraints.PIECE_UNITS


def split_group_with_denial_limit(
    spark, monkeypatch, max_denials, units, linked, denied
):
    """Map one group's nodes to people, failing if a task holds over `max_denials` denied pairs."""
    original_merge = constraints._merge_piece
    denied_turn = constraints._DENIED

    def merge_with_limit(rows):
        rows = list(rows)
        if (
            count := len({link for turn, link, *_ in rows if turn == denied_turn})
        ) > max_denials:
            raise ValueError(f"a task held {count} denied pairs at once")
        return original_merge(rows)

    monkeypatch.setattr(constraints, "_merge_piece", merge_with_limit)
    links = [
        (constraints._NAMED, nodes[0], 0, True, node)
        for nodes in linked
        for node in nodes
    ]
    links += [(denied_turn, *pair, True, node) for pair in denied for node in pair]
    schema = "turn INT, anchor BIGINT, kind BIGINT, is_core BOOLEAN, node BIGINT"
    units = create_local_df(spark, enumerate(units), "node BIGINT, unit BIGINT")
    units = units.selectExpr("node", "0L AS group", "unit")
    return dict(
        constraints._resolve_contested_groups(
            units, create_local_df(spark, links, schema)
        ).collect()
    )


def test_tasks_exclude_duplicate_and_out_of_group_denials(spark, monkeypatch):
    units = [0] * 20 + [20] * 20 + [40]
    denied = [(a, b) for a in range(20) for b in (*range(20, 40), *range(100, 120))]
    person = split_group_with_denial_limit(
        spark, monkeypatch, 1, units, [range(41)], denied
    )
    assert [n for n in range(41) if person[n] == person[0]] == [*range(20), 40]
    assert [n for n in range(41) if person[n] == person[20]] == [*range(20, 40)]


def test_denied_pairs_per_piece_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(constraints, "PIECE_DENIALS", 200, raising=False)
    linked = [(n, n + 40) for n in range(40)]
    denied = combinations(range(40), 2)
    person = split_group_with_denial_limit(
        spark, monkeypatch, 200, range(80), linked, denied
    )
    assert len(set(person.values())) == 40
    assert all(person[a] == person[b] for a, b in linked)


def test_conflicting_verdicts_resolve_deterministically_across_pieces(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(constraints, "PIECE_UNITS", 30)
    tables = make_adversarial_tables(seed=3)
    rng = random.Random(3)
    for table, feeds in REVIEWED_FEEDS.items():
        tables[table] = [
            {
                "review_id": review_id,
                **{
                    f"{f}_id": rng.choice(tables[f"{f}_feed"][:40])["record_id"]
                    for f in feeds
                },
                "reviewed_at": datetime(2025, 3, rng.choice([1, 2])),
                "same_person": rng.choice([True, False, None]),
            }
            for review_id in range(70)
        ]
    data_dir = write_tables(tmp_path / "forwards", **tables)
    rows = sorted(apply_steward_verdicts(spark, data_dir).collect())
    assert_verdict_invariants(rows, data_dir)
    reversed_dir = write_tables(
        tmp_path / "backwards", **{n: t[::-1] for n, t in tables.items()}
    )
    assert sorted(apply_steward_verdicts(spark, reversed_dir).collect()) == rows
