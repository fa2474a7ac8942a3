"""Count matches without generating the matching pairs."""

from pyspark.sql import DataFrame

from kinfold.functions.sql import comma_join, present
from kinfold.operators import matching
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.operators.skew import lookup_join
from kinfold.rules import MatchRule
from kinfold.sources.scratch import materialize

# Blocks of up to this many indexed records are stored as a list and scanned linearly.
LIST_LIMIT = 50


def signed_match_keys(
    rows: DataFrame, rule: MatchRule, side: matching.Side
) -> DataFrame:
    """Add a match key and a ``sign`` for every non-empty subset of the ``any_equal`` columns.

    By the inclusion-exclusion principle, the signs of a matching pair's shared keys sum to one.
    """
    keys = matching.with_match_keys(
        rows, rule, side, matching.subsets(rule.any_equal)[1:]
    )
    subset_size = " + ".join(
        f"INT(match_key.{column} IS NOT NULL)" for column in rule.any_equal
    )
    return with_columns(keys, sign=f"IF(({subset_size or 1}) % 2 = 1, 1, -1)")


def count_pairs(left: DataFrame, right: DataFrame, rule: MatchRule) -> DataFrame:
    """Count the matching ``pairs`` per block, omitting blocks with no matches."""
    keys = union_all(
        signed_match_keys(df, rule, side).selectExpr(
            "match_key", "sign", f"'{side}' AS side"
        )
        for df, side in ((left, "left"), (right, "right"))
    )
    pair_counts = aggregate_by(
        keys,
        ["match_key", "sign"],
        n="count_if(side = 'left') * count_if(side = 'right')",
    )
    signed_counts = pair_counts.filter("n > 0").selectExpr(
        "match_key.*", "sign * n AS signed"
    )
    return aggregate_by(signed_counts, rule.equal, pairs="sum(signed)")


class MatchIndex:
    """A materialized index of existing records to match incoming records against.

    Small blocks are stored as lists of records. Larger blocks store only a count and the latest
    record per match key, which bounds the lookup cost for each incoming record.
    """

    def __init__(self, existing: DataFrame, rule: MatchRule) -> None:
        self._rule = rule
        self._crowded = matching.find_skewed_blocks([existing], rule, LIST_LIMIT)
        if self._crowded is not None:
            existing, skewed = matching.split_skewed_blocks(
                existing, rule, self._crowded
            )
            key_stats = aggregate_by(
                signed_match_keys(skewed, rule, "right"),
                ["match_key"],
                records="count(*)",
                newest="max(struct(updated_at, record_id))",
            )
            self._keys = materialize(key_stats, "index-keys")
        block_lists = aggregate_by(
            matching.with_block_hash(
                existing.filter(present(*matching.blocking_key_exprs(rule))), rule
            ),
            ["block"],
            members=f"collect_list(struct(updated_at, record_id, {comma_join(rule.columns)}))",
        )
        self._lists = materialize(block_lists, "index-lists")

    def best_matches(self, records: DataFrame) -> DataFrame:
        """Return ``has_block``, ``match_count`` and the latest ``match_id`` per ``record_id``."""
        records = with_columns(
            records, has_block=present(*matching.blocking_key_exprs(self._rule))
        )
        if self._crowded is None:
            return self._search_lists(records)
        regular, skewed = matching.split_skewed_blocks(
            records, self._rule, self._crowded
        )
        return self._search_lists(regular).unionByName(self._sum_keys(skewed))

    def _search_lists(self, records: DataFrame) -> DataFrame:
        candidates = lookup_join(
            matching.with_block_hash(records, self._rule), self._lists, ["block"]
        )
        is_match = matching.match_condition(self._rule, "", "member.")
        return with_columns(
            candidates, matches=f"filter(members, member -> {is_match})"
        ).selectExpr(
            "record_id",
            "has_block",
            "coalesce(array_size(matches), 0L) AS match_count",
            "array_max(matches).record_id AS match_id",
        )

    def _sum_keys(self, records: DataFrame) -> DataFrame:
        matched = lookup_join(
            signed_match_keys(records, self._rule, "left"),
            self._keys,
            ["match_key"],
            "inner",
        )
        return aggregate_by(
            union_all([matched, records]),
            ["record_id", "has_block"],
            match_count="coalesce(sum(sign * records), 0)",
            match_id="max(newest).record_id",
        )
