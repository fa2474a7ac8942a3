"""Reduce many-to-many matches to a greedy one-to-one assignment.

Candidate pairs are ranked by score, then left id, then right id. A pair is selected unless a
previously selected pair uses either of its records.

Mutual best matches are selected immediately, which resolves nearly all candidates. Blocks are
independent, so when a block has a bounded number of candidates, one task scans the remaining ones
in rank order. A larger block, such as a record duplicated many times on both sides, is first
reduced by passes that pair records in bulk by rank without enumerating the candidates.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kinfold.functions.cells import is_known
from kinfold.functions.sql import all_of, any_of, comma_join
from kinfold.operators import matching
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.operators.numbering import assign_ids_within_groups
from kinfold.operators.skew import lookup_join
from kinfold.rules import MatchRule
from kinfold.sources.scratch import materialize

# Maximum number of candidate pairs per block that a single task scans.
WALK_LIMIT = 250_000


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Select pairs whose records are both unmatched. Input must be sorted by block and rank."""
    current_block = None
    matched_left = set()
    matched_right = set()
    for batch in batches:
        selected_indices = []
        candidates = batch[["block", "left_id", "right_id"]].itertuples(name=None)
        for index, block, left_id, right_id in candidates:
            if block != current_block:
                current_block = block
                matched_left = set()
                matched_right = set()
            if left_id not in matched_left and right_id not in matched_right:
                matched_left.add(left_id)
                matched_right.add(right_id)
                selected_indices.append(index)
        yield batch.loc[selected_indices, ["left_id", "right_id", "score"]]


def _select_greedy_pairs(
    pairs: DataFrame, rule: MatchRule, score_columns: Sequence[str]
) -> DataFrame:
    score_terms = (
        f"INT({is_known(f'left_{c}')} AND left_{c} <=> right_{c})"
        for c in score_columns
    )
    candidates = pairs.selectExpr(
        f"xxhash64({comma_join(matching.blocking_key_exprs(rule, 'left_'))}) AS block",
        "left_record_id AS left_id",
        "right_record_id AS right_id",
        f"{' + '.join(score_terms)} AS score",
    )
    id_columns = ("left_id", "right_id")
    rank_template = "row_number() OVER (PARTITION BY block, {} ORDER BY score DESC, left_id, right_id)"
    flagged = with_columns(
        candidates.repartition("block"),
        mutual=all_of(f"{rank_template.format(c)} = 1" for c in id_columns),
    )
    is_matched = any_of(
        f"bool_or(mutual) OVER (PARTITION BY block, {column})" for column in id_columns
    )
    flagged = materialize(
        with_columns(flagged, taken=is_matched).where("mutual OR NOT taken"),
        "candidates",
    )
    unresolved = flagged.where("NOT mutual").repartition("block")
    unresolved = unresolved.sortWithinPartitions("block", desc("score"), *id_columns)
    greedy_pairs = unresolved.mapInPandas(
        _walk, "left_id BIGINT, right_id BIGINT, score INT"
    )
    return flagged.where("mutual").select(*greedy_pairs.columns).union(greedy_pairs)


def _union_match_keys(
    left: DataFrame,
    right: DataFrame,
    rule: MatchRule,
    alternatives: Sequence[tuple[str, ...]] | None = None,
) -> DataFrame:
    """Union the match keys of both sides into one DataFrame."""
    return union_all(
        matching.with_match_keys(df, rule, side, alternatives).selectExpr(
            "block", "match_key", f"{side == 'left'} AS on_left", "record_id"
        )
        for df, side in ((left, "left"), (right, "right"))
    )


def _find_shared_keys(members: DataFrame) -> DataFrame:
    """Return the keys present on both sides, with their pair count and each side's minimum id."""
    return aggregate_by(
        members,
        ["block", "match_key"],
        pairs="CAST(count_if(on_left) AS DOUBLE) * count_if(NOT on_left)",
        first_left="min(IF(on_left, record_id, NULL))",
        first_right="min(IF(on_left, NULL, record_id))",
    ).where("pairs > 0")


def _compute_preferences(
    left: DataFrame, right: DataFrame, rule: MatchRule, score_columns: Sequence[str]
) -> DataFrame:
    """Return the match key of each record's best candidate and its best ``rival`` outside that key.

    Keys enumerate every combination of matching score columns, so each key has one score and a
    pair's score is that of its best shared key. A ``rival`` is a candidate preferring another key.
    """
    optional = matching.subsets(
        [column for column in score_columns if column not in rule.columns]
    )
    required = matching.subsets(rule.any_equal)[1:] or [()]
    members = _union_match_keys(
        left, right, rule, [a + b for a in required for b in optional]
    )
    score_expr = " + ".join(
        f"INT({is_known(f'match_key.{column}')})" for column in score_columns
    )
    members = lookup_join(
        members, _find_shared_keys(members), ["block", "match_key"], "inner"
    )
    members = materialize(with_columns(members, loss=f"-({score_expr})"), "scored-keys")

    record_keys = ["on_left", "record_id"]
    side_keys = ["match_key", "on_left"]
    best_match_expr = (
        "min(struct(loss, IF(on_left, first_right, first_left), -pairs, match_key))"
    )
    preferred_keys = aggregate_by(
        members, record_keys, best=best_match_expr
    ).selectExpr(*record_keys, "best.match_key AS choice", "-best.loss AS score")
    members = materialize(members.join(preferred_keys, record_keys), "choices")

    # Per key and side, find the first two records with different preferred keys. For any given
    # key, one of the two is the first record that does not prefer it.
    first_records = aggregate_by(
        members, side_keys, lead="min(struct(record_id, choice))"
    )
    top_two = aggregate_by(
        lookup_join(members, first_records, side_keys),
        [*side_keys, "lead"],
        runner_up="min(IF(choice = lead.choice, NULL, record_id))",
    )
    candidates = with_columns(
        lookup_join(members, with_columns(top_two, on_left="NOT on_left"), side_keys),
        partner="IF(choice = lead.choice, runner_up, lead.record_id)",
    )
    rival_expr = "min(IF(partner IS NULL, NULL, struct(loss, partner)))"
    return aggregate_by(candidates, ["choice", "score", *record_keys], rival=rival_expr)


def _pair_by_rank(preferences: DataFrame) -> DataFrame:
    """Pair the n-th left and n-th right records of each key, until one has a better ``rival``.

    Each pair is a mutual best match once the preceding pairs are removed, so the sequential
    greedy scan would select it too. Every block yields at least one pair.
    """
    ranked = assign_ids_within_groups(
        preferences, ["choice", "on_left"], "record_id", "turn"
    )
    left, right = (
        ranked.where(condition).selectExpr(
            "choice",
            "score",
            "turn",
            f"record_id AS {side}_id",
            f"rival AS {side}_rival",
        )
        for side, condition in (("left", "on_left"), ("right", "NOT on_left"))
    )
    pairs = left.join(right, ["choice", "score", "turn"])
    outranked_pairs = pairs.where(
        """left_rival < struct(-score AS loss, right_id AS partner)
           OR right_rival < struct(-score AS loss, left_id AS partner)"""
    )
    cutoffs = aggregate_by(outranked_pairs, ["choice"], stop="min(turn)")
    selected_pairs = lookup_join(pairs, cutoffs, ["choice"]).where(
        "stop IS NULL OR turn < stop"
    )
    return selected_pairs.selectExpr("left_id", "right_id", "score")


def greedy_assignment(
    left: DataFrame, right: DataFrame, rule: MatchRule, score_columns: Sequence[str]
) -> DataFrame:
    """Return the greedy one-to-one matches as ``left_id``, ``right_id`` and ``score``.

    A pair's score is the number of ``score_columns`` in which both records share a known value.
    """
    columns = dict.fromkeys(["record_id", *rule.columns, *score_columns])
    left, right = (df.selectExpr(*columns) for df in (left, right))
    skewed_blocks = matching.find_skewed_blocks([left, right], rule)
    if skewed_blocks is None:
        return _select_greedy_pairs(
            matching.match_pairs(left, right, rule, None), rule, score_columns
        )

    small_left, left = matching.split_skewed_blocks(left, rule, skewed_blocks)
    small_right, right = matching.split_skewed_blocks(right, rule, skewed_blocks)
    matches = [
        _select_greedy_pairs(
            matching.match_pairs(small_left, small_right, rule, None),
            rule,
            score_columns,
        )
    ]
    left, right = matching.with_block_hash(left, rule), matching.with_block_hash(
        right, rule
    )
    while True:
        left, right = materialize(left, "free-left"), materialize(right, "free-right")
        shared_keys = _find_shared_keys(_union_match_keys(left, right, rule))
        pair_counts = aggregate_by(shared_keys, ["block"], pairs="sum(pairs)")
        oversized_blocks = materialize(
            pair_counts.where(f"pairs > {WALK_LIMIT}").drop("pairs"), "heavy-blocks"
        )
        small_block_dfs = (
            lookup_join(df, oversized_blocks, ["block"], "left_anti")
            for df in (left, right)
        )
        pairs = matching.join_on_match_keys(*small_block_dfs, rule, "record_id")
        matches.append(_select_greedy_pairs(pairs, rule, score_columns))
        if oversized_blocks.isEmpty():
            return union_all(matches)
        left, right = (
            lookup_join(df, oversized_blocks, ["block"], "left_semi")
            for df in (left, right)
        )
        rank_matches = materialize(
            _pair_by_rank(_compute_preferences(left, right, rule, score_columns)),
            "runs",
        )
        matches.append(rank_matches)
        left = left.join(
            rank_matches.selectExpr("left_id AS record_id"), "record_id", "left_anti"
        )
        right = right.join(
            rank_matches.selectExpr("right_id AS record_id"), "record_id", "left_anti"
        )
