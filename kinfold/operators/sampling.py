"""Stratified sampling of candidate pairs without enumerating the pairs of duplicate records.

Records with the same keys form a *profile*, and a *grid* is the cross product of two profiles'
records. Sampling is equivalent to giving every undecided pair a random sort key and taking the
smallest. Spark computes only the minimum key per grid. For the few grids that can contribute to
the sample, the driver generates further keys from the grid size, and only the sampled positions
are resolved to records.
"""

import random
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row

from kinfold.functions.sql import comma_join
from kinfold.operators import blocking
from kinfold.operators.blocking import PAIR, RAPID_AND_CRM
from kinfold.operators.frames import with_columns, create_local_df, aggregate_by
from kinfold.operators.numbering import assign_ids_within_groups
from kinfold.operators.skew import lookup_join
from kinfold.sources.scratch import materialize

GRID_KEY = ("rapid_profile", "crm_profile")

# Number of salt buckets per stratum in the first top-k pass.
_NUM_SLICES = 64


def top_k_per_stratum(
    pairs: DataFrame, stratum: str, sort_expr: str, k: int
) -> DataFrame:
    """Return the ``k`` pairs per stratum with the smallest ``sort_expr``, ranked in ``draw_no``.

    Spark keeps only each task's top k per salt bucket before the shuffle, and only each bucket's
    top k reach the task that ranks the whole stratum.
    """
    order_by = f"ORDER BY lot, {comma_join(PAIR)}"
    ranked = with_columns(pairs, lot=sort_expr)
    for partition_key in (f"{stratum}, pmod(xxhash64(lot), {_NUM_SLICES})", stratum):
        ranked = with_columns(
            ranked,
            draw_no=f"row_number() OVER (PARTITION BY {partition_key} {order_by})",
        )
        ranked = ranked.filter(f"draw_no <= {k}")
    return ranked


def dedupe_profiles(
    records: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the profiles (lowest record ID and ``members`` count) and each record's profile."""
    key = ["feed", *columns]
    profiles = aggregate_by(
        records, key, record_id="min(record_id)", members="count(*)"
    )
    profiles = materialize(profiles, "profiles")
    profile_lookup = profiles.withColumnRenamed("record_id", "profile")
    members = lookup_join(records, profile_lookup, key, null_safe=True)
    return profiles, materialize(
        members.select("feed", "record_id", "profile"), "members"
    )


def with_profile_membership(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join both sides of each pair to ``members``, prefixing the added columns by feed."""
    for feed in RAPID_AND_CRM:
        feed_members = (
            members.filter(f"feed = '{feed}'")
            .drop("feed")
            .withColumnRenamed("record_id", "id")
        )
        feed_members = feed_members.toDF(
            *(f"{feed}_{column}" for column in feed_members.columns)
        )
        pairs = lookup_join(pairs, feed_members, [f"{feed}_id"], "inner")
    return pairs


def _sample_positions(
    grids: Sequence[Row], sample_size: int, seed: int
) -> Iterator[tuple]:
    """Yield each sampled pair's pattern, draw number, grid and rank among its undecided pairs."""
    for pattern, stratum in groupby(sorted(grids), lambda grid: grid.pattern):
        candidates = []
        for _, *grid_key, width, num_undecided, min_sort_key in stratum:
            rng = random.Random(f"{seed} {grid_key}")
            ranks = rng.sample(range(num_undecided), min(num_undecided, sample_size))
            # The spacings between exponential order statistics are also exponential.
            spacings = (
                rng.expovariate(num_undecided - num_drawn)
                for num_drawn in range(1, len(ranks))
            )
            keyed_ranks = zip(
                accumulate(spacings, initial=min_sort_key), ranks, strict=True
            )
            candidates += [
                (sort_key, *grid_key, width, rank) for sort_key, rank in keyed_ranks
            ]
        for draw_no, (_, *position) in enumerate(sorted(candidates)[:sample_size], 1):
            yield pattern, draw_no, *position


def _ranks_to_record_ids(
    samples: DataFrame, members: DataFrame, decided: DataFrame
) -> DataFrame:
    """Convert row-major ranks among a grid's undecided pairs to record IDs."""
    sampled_profiles = samples.selectExpr(
        "stack(2, 'rapid', rapid_profile, 'crm', crm_profile) AS (feed, profile)"
    )
    members = lookup_join(
        members, sampled_profiles, sampled_profiles.columns, "left_semi"
    )
    members = materialize(
        assign_ids_within_groups(
            members, sampled_profiles.columns, "record_id", "place"
        ),
        "places",
    )

    grids = samples.select(*GRID_KEY, "width").distinct()
    decided_cells = lookup_join(
        with_profile_membership(decided, members), grids, GRID_KEY, "inner"
    )
    decided_cells = decided_cells.selectExpr(
        *GRID_KEY, "rapid_place * width + crm_place AS gap"
    )
    decided_cells = assign_ids_within_groups(
        decided_cells, GRID_KEY, "gap", "earlier_gaps"
    ).join(samples, list(GRID_KEY), "right")
    sampled_cells = aggregate_by(
        decided_cells,
        samples.columns,
        cell="rank + count_if(gap - earlier_gaps <= rank)",
    )
    sampled_pairs = with_columns(
        sampled_cells, rapid_place="cell DIV width", crm_place="cell % width"
    )
    for feed in RAPID_AND_CRM:
        join_keys = [f"{feed}_profile", f"{feed}_place"]
        feed_members = members.filter(f"feed = '{feed}'").select(
            "profile", "place", "record_id"
        )
        sampled_pairs = sampled_pairs.join(
            feed_members.toDF(*join_keys, f"{feed}_id"), join_keys
        )
    return sampled_pairs


def sample_undecided(
    records: DataFrame,
    keys: Sequence[str],
    decided: DataFrame,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Uniformly sample ``sample_size`` undecided candidate pairs per agreement ``pattern``.

    Returns ``pattern``, ``draw_no``, the pair's IDs and the ``stratum_pairs`` count. At most
    ``sample_size`` grids per pattern are collected to the driver.
    """
    profiles, members = dedupe_profiles(records, keys)
    decided = materialize(decided.select(*PAIR), "decided")
    decided_counts = aggregate_by(
        with_profile_membership(decided, members), GRID_KEY, judged="count(*)"
    ).toDF(*PAIR, "judged")
    grids = blocking.candidate_pairs(blocking.flag_communal(profiles))
    grids = grids.join(decided_counts, list(PAIR), "left").selectExpr(
        f"{blocking.agreement_pattern()} AS pattern",
        *PAIR,
        "right_members AS width",
        "left_members * right_members - coalesce(judged, 0) AS undecided",
    )
    grids = materialize(grids.filter("undecided > 0"), "grids")

    uniform_expr = f"(shiftrightunsigned(xxhash64({seed}L, {comma_join(PAIR)}), 12) + 0.5D) / {2**52}"
    top_grids = top_k_per_stratum(
        grids, "pattern", f"-ln({uniform_expr}) / undecided", sample_size
    )
    samples = create_local_df(
        records.sparkSession,
        _sample_positions(top_grids.drop("draw_no").collect(), sample_size, seed),
        "pattern STRING, draw_no INT, rapid_profile BIGINT, crm_profile BIGINT, "
        "width BIGINT, rank BIGINT",
    )
    sampled_pairs = _ranks_to_record_ids(samples, members, decided).select(
        "pattern", "draw_no", *PAIR
    )
    return sampled_pairs.join(
        aggregate_by(grids, ["pattern"], stratum_pairs="sum(undecided)"), "pattern"
    )
