"""Pre-aggregated linking for results that need only a subset of columns and their row counts.

In a skewed block, most matching pairs merge into the same row: they differ only in unused
columns, or in values that the higher-priority side overwrites. Both sides are therefore
aggregated before every step into distinct rows with a ``copies`` count, and each pair multiplies
the two counts. The cost scales with pairs of distinct rows instead of pairs of records.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from kinfold.functions.cells import is_known
from kinfold.functions.sql import comma_join, literal, present
from kinfold.model import Feeds
from kinfold.operators import linking
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.operators.match_counts import signed_match_keys
from kinfold.operators.matching import Side, prefix_columns, with_match_keys
from kinfold.operators.skew import lookup_join, skew_join
from kinfold.rules import MatchRule
from kinfold.session import run_concurrently
from kinfold.sources.scratch import materialize

PruneFunction = Callable[[DataFrame], DataFrame]

# Count copies as decimals: a few million in each of three sources would overflow 64 bits.
_DECIMAL_ONE = "CAST(1 AS DECIMAL(38))"
# Merge expressions for columns that combine both sides instead of following source priority.
_MERGE_EXPRESSIONS = {
    "created_at": "least(left_created_at, right_created_at)",
    "updated_at": "greatest(left_updated_at, right_updated_at)",
    "copies": "coalesce(left_copies * right_copies, left_copies, right_copies)",
}


def cast_count(count_expr: str) -> str:
    """Return SQL that casts a count to BIGINT. Evaluating it fails the job on overflow."""
    overflow_error = (
        f"raise_error(concat('a count does not fit 64 bits: ', {count_expr}))"
    )
    return f"coalesce(try_cast({count_expr} AS BIGINT), {overflow_error})"


def _get_present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    available = set(df.columns)
    return [column for column in dict.fromkeys(columns) if column in available]


def _sum_copies(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return aggregate_by(df, _get_present_columns(df, columns), copies="sum(copies)")


def _merge_sides(pairs: DataFrame, prefer_known: bool) -> DataFrame:
    merge_columns = [
        column for column in _MERGE_EXPRESSIONS if f"right_{column}" in pairs.columns
    ]
    pairs = with_columns(
        pairs,
        **{f"left_{column}": _MERGE_EXPRESSIONS[column] for column in merge_columns},
    )
    return linking.coalesce_by_priority(
        pairs.drop(*(f"right_{c}" for c in merge_columns)), prefer_known
    )


def _distinct_match_profiles(df: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the distinct values of the rule's columns. Rows sharing them have the same matches."""
    return df.select(*rule.columns).distinct()


def _find_unmatched_rows(
    df: DataFrame, side: Side, other_df: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``other_df``, comparing only match profiles."""
    keys = with_match_keys(_distinct_match_profiles(df, rule), rule, side)
    other_keys = with_match_keys(
        _distinct_match_profiles(other_df, rule),
        rule,
        "right" if side == "left" else "left",
    )
    matched = lookup_join(
        keys, other_keys.select("match_key").distinct(), ["match_key"], "left_semi"
    )
    return prefix_columns(
        lookup_join(df, matched, rule.columns, "left_anti", null_safe=True), side
    )


def _build_weighted_pairs(
    left: DataFrame,
    right: DataFrame,
    rule: MatchRule,
    keep: Sequence[str],
    prefer_known: bool,
    thin: PruneFunction | None,
) -> DataFrame:
    """Build pairs whose signed ``copies`` sum to the number of matching pairs per merged row."""
    overlapping_columns = [
        column
        for column in _get_present_columns(left, _get_present_columns(right, keep))
        if column not in _MERGE_EXPRESSIONS
    ]
    overwrite_flags = (
        f"{(is_known if prefer_known else present)(c)} AS {c}"
        for c in overlapping_columns
    )
    left = with_columns(
        signed_match_keys(left, rule, "left"),
        claim=f"struct(match_key, struct({comma_join(overwrite_flags) or 'TRUE'}) AS wins)",
        copies="sign * copies",
    )
    join_keys = left.select("match_key", "claim").distinct()
    matched_profiles = lookup_join(
        signed_match_keys(_distinct_match_profiles(right, rule), rule, "right"),
        join_keys,
        ["match_key"],
        "inner",
    )
    right = with_columns(
        lookup_join(
            right,
            matched_profiles.select(*rule.columns, "claim"),
            rule.columns,
            "inner",
            null_safe=True,
        ),
        **{
            column: f"IF(claim.wins.{column}, NULL, {column})"
            for column in overlapping_columns
        },
    )
    left, right = (_sum_copies(df, ["claim", *keep]) for df in (left, right))
    right = materialize(thin(right) if thin else right, "claimed")
    left, right = prefix_columns(left, "left", shared="claim"), prefix_columns(
        right, "right", shared="claim"
    )
    pairs = skew_join(
        left, right, "claim", comma_join(left.columns), comma_join(right.columns)
    )
    return pairs.drop("claim")


def _link_weighted_sources(
    sources: Feeds,
    rule: MatchRule,
    keep: Sequence[str],
    prefer_known: bool = False,
    thin: PruneFunction | None = None,
) -> DataFrame:
    """Link sources weighted by ``copies`` and aggregate the result by the ``keep`` columns."""
    required_columns = [*keep, *rule.columns]
    *remaining, linked = sources.values()
    while remaining:
        left, right = (
            materialize(_sum_copies(df, required_columns), "folded")
            for df in (remaining.pop(), linked)
        )
        pairs = _build_weighted_pairs(
            left,
            right,
            rule,
            required_columns if remaining else keep,
            prefer_known,
            thin,
        )
        unmatched = _find_unmatched_rows(
            left, "left", right, rule
        ), _find_unmatched_rows(right, "right", left, rule)
        linked = _merge_sides(union_all([pairs, *unmatched]), prefer_known)
    return _sum_copies(linked, keep)


def link_with_counts(
    sources: Feeds,
    rule: MatchRule,
    skewed_blocks: DataFrame | None,
    keep: Sequence[str],
    prefer_known: bool = False,
    thin: PruneFunction | None = None,
) -> DataFrame:
    """Return the ``keep`` columns of the final ``link_steps`` result, weighted by ``copies``.

    ``created_at`` and ``updated_at`` become the earliest and the latest date of the linked
    records. ``copies`` is a decimal; see ``cast_count``.

    Args:
        thin: Prunes rows that the caller does not need from the lower-priority side of a skewed
            join. ``claim.wins`` flags the columns that the other side will overwrite.
    """
    projected = {
        name: df[_get_present_columns(df, [*keep, *rule.columns])]
        for name, df in sources.items()
    }
    regular, skewed = linking.split_sources_by_skew(projected, rule, skewed_blocks)
    *higher_priority, linked = regular.values()
    for df in reversed(higher_priority):
        linked = _merge_sides(
            linking.outer_join_on_blocks(df, linked, rule), prefer_known
        )
    results = [linked.selectExpr(*keep, f"{_DECIMAL_ONE} AS copies")]
    if skewed:
        weighted = {
            name: with_columns(df, copies=_DECIMAL_ONE) for name, df in skewed.items()
        }
        results.append(_link_weighted_sources(weighted, rule, keep, prefer_known, thin))
    return union_all(results)


def _assign_pools(df: DataFrame, step: int) -> DataFrame:
    """Assign each ``member`` a ``pool`` id from a 128-bit hash of its input rows for this step."""
    row_json = f"to_json(struct({comma_join(c for c in df.columns if c != 'member')}))"
    serialized = df.filter("member IS NOT NULL").selectExpr(
        "member", f"{row_json} AS row"
    )
    hash_exprs = comma_join(
        f"STRING(bit_xor(xxhash64({seed}, row)))" for seed in range(2)
    )
    return aggregate_by(
        serialized, ["member"], pool=f"concat_ws(' ', '{step}', {hash_exprs})"
    )


def _link_skewed_members(
    sources: Feeds, rule: MatchRule, keep: Sequence[str], name: str
) -> DataFrame:
    """Compute ``link_members`` for one source's records in skewed blocks.

    Members with identical input rows for a step, after nulling the values that will be
    overwritten, are deduplicated into one pool. Only the result is expanded back to its records.
    """
    pool_mappings = []

    def deduplicate_members(df: DataFrame) -> DataFrame:
        if "member" not in df.columns:
            return df
        df = materialize(df, "unpooled")
        pool_mappings.append(
            materialize(_assign_pools(df, len(pool_mappings)), "pools")
        )
        return (
            with_columns(lookup_join(df, pool_mappings[-1], ["member"]), member="pool")
            .drop("pool")
            .distinct()
        )

    profile_columns = _get_present_columns(sources[name], [*keep, *rule.columns])
    profiles = aggregate_by(
        sources[name], profile_columns, member="STRING(min(record_id))"
    )
    profiles = materialize(profiles, "profiles")
    weighted = {
        feed: with_columns(df, copies=_DECIMAL_ONE)
        for feed, df in (sources | {name: profiles}).items()
    }
    linked = _link_weighted_sources(
        weighted, rule, [*keep, "member"], thin=deduplicate_members
    )
    linked = materialize(linked.filter("member IS NOT NULL"), "member-links")

    records = lookup_join(sources[name], profiles, profile_columns, null_safe=True)
    records = records.selectExpr(f"{literal(name)} AS feed", "record_id", "member")
    for pool_mapping in pool_mappings:
        records = lookup_join(records, pool_mapping, ["member"]).selectExpr(
            "feed", "record_id", "explode(array_compact(array(member, pool))) AS member"
        )
    records = materialize(records, "members")
    return skew_join(
        records, linked, "member", "record_id", comma_join(linked.columns)
    ).drop("member")


def link_members(
    sources: Feeds,
    rule: MatchRule,
    skewed_blocks: DataFrame | None,
    keep: Sequence[str],
) -> DataFrame:
    """Return the linked ``keep`` values and their ``copies`` per ``feed`` and ``record_id``.

    A skewed block is linked once per source, tracking only that source's records individually.
    """
    regular, skewed = linking.split_sources_by_skew(sources, rule, skewed_blocks)
    prefixed = {
        name: linking.prefix_source_columns(df, name) for name, df in regular.items()
    }
    stack_args = comma_join(f"{literal(name)}, {name}_id" for name in sources)
    members = linking.link_steps(prefixed, rule, None)[-1].selectExpr(
        *keep,
        f"stack({len(sources)}, {stack_args}) AS (feed, record_id)",
        f"{_DECIMAL_ONE} AS copies",
    )
    link_skewed_source = partial(_link_skewed_members, skewed, rule, keep)
    skewed_members = run_concurrently(
        members.sparkSession, link_skewed_source, skewed
    ).values()
    members = union_all([members.filter("record_id IS NOT NULL"), *skewed_members])
    return _sum_copies(members, ["feed", "record_id", *keep])
