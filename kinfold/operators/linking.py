"""Link sources into one merged row per matching pair, plus all unmatched rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinfold.functions.cells import known
from kinfold.functions.sql import comma_join, present
from kinfold.model import CONTACT_COLUMNS, Feeds
from kinfold.operators import matching
from kinfold.operators.frames import with_columns, union_all
from kinfold.operators.matching import prefix_columns
from kinfold.operators.skew import lookup_join
from kinfold.rules import MatchRule
from kinfold.sources.scratch import materialize


def prefix_source_columns(staged: DataFrame, feed: str) -> DataFrame:
    """Prefix the id and date columns with the feed name so that linking does not merge them."""
    return staged.withColumnsRenamed(
        {
            "record_id": f"{feed}_id",
            "created_at": f"{feed}_created",
            "updated_at": f"{feed}_updated",
        }
    )


def coalesce_by_priority(pairs: DataFrame, prefer_known: bool = False) -> DataFrame:
    """Coalesce ``left_`` and ``right_`` columns, taking the left value unless it is null.

    With ``prefer_known``, a known value on the right also overrides ``N/A`` on the left. Columns
    that only one side has pass through.
    """
    columns = pairs.columns
    merge_exprs = []
    for name in dict.fromkeys(column.split("_", 1)[1] for column in columns):
        candidates = [
            column for column in (f"left_{name}", f"right_{name}") if column in columns
        ]
        if prefer_known and len(candidates) > 1:
            candidates = [*map(known, candidates), *candidates]
        merge_exprs.append(f"coalesce({comma_join(candidates)}) AS {name}")
    return pairs.selectExpr(*merge_exprs)


def outer_join_on_blocks(
    left: DataFrame, right: DataFrame, rule: MatchRule
) -> DataFrame:
    """Match rows with a single full outer join. Intended for blocks that are not skewed."""
    # Rows with a null blocking key never match. Salt them so they do not all land in one task.
    blocking_keys = matching.blocking_key_exprs(rule)
    salted_key = f"IF({present(*blocking_keys)}, xxhash64({comma_join(blocking_keys)}), spark_partition_id())"
    condition = f"left_scatter = right_scatter AND {matching.match_condition(rule)}"
    joined = prefix_columns(with_columns(left, scatter=salted_key), "left").join(
        prefix_columns(with_columns(right, scatter=salted_key), "right"),
        expr(condition),
        "full",
    )
    return joined.drop("left_scatter", "right_scatter")


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize the rows of skewed blocks with a unique row id in ``slot``."""
    return materialize(
        with_columns(df, slot="monotonically_increasing_id()"), "crowded-rows"
    )


def find_unmatched_by_side(
    left: DataFrame, right: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return unmatched rows, prefixed by side. Rows sharing a ``slot`` must have the same matches."""
    left_keys = matching.with_match_keys(left, rule, "left")
    right_keys = matching.with_match_keys(right, rule, "right")

    def find_unmatched(
        df: DataFrame, keys: DataFrame, other_keys: DataFrame
    ) -> DataFrame:
        # Both tables grow with the input, so use sort-merge joins to avoid a driver broadcast.
        distinct_other_keys = other_keys.select("match_key").distinct().hint("merge")
        matched = lookup_join(
            keys, distinct_other_keys, ["match_key"], "left_semi"
        ).hint("merge")
        return df.join(matched, "slot", "left_anti")

    return union_all(
        [
            prefix_columns(find_unmatched(left, left_keys, right_keys), "left"),
            prefix_columns(find_unmatched(right, right_keys, left_keys), "right"),
        ]
    )


def _outer_join_on_match_keys(
    left: DataFrame, right: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the same rows as ``outer_join_on_blocks``, scaling to blocks of any size."""
    left = materialize_with_row_ids(left)
    right = materialize_with_row_ids(right)
    pairs = matching.join_on_match_keys(left, right, rule, "slot")
    return union_all([pairs, find_unmatched_by_side(left, right, rule)]).drop(
        "left_slot", "right_slot"
    )


def split_sources_by_skew(
    sources: Feeds, rule: MatchRule, skewed_blocks: DataFrame | None
) -> tuple[Feeds, Feeds]:
    """Split sources into regular and skewed rows. The second dict is empty if there is no skew."""
    if skewed_blocks is None:
        return sources, {}
    regular, skewed = {}, {}
    for name, df in sources.items():
        regular[name], skewed[name] = matching.split_skewed_blocks(
            df, rule, skewed_blocks
        )
    return regular, skewed


def _chain_outer_joins(
    sources: Feeds, outer_join: Callable, rule: MatchRule, prefer_known: bool
) -> list[DataFrame]:
    *higher_priority, lowest_priority = sources.values()
    steps = [lowest_priority]
    for df in reversed(higher_priority):
        steps.append(
            coalesce_by_priority(outer_join(df, steps[-1], rule), prefer_known)
        )
    return steps[1:]


def link_steps(
    sources: Feeds,
    rule: MatchRule,
    skewed_blocks: DataFrame | None,
    *,
    prefer_known: bool = False,
) -> list[DataFrame]:
    """Link the two lowest-priority sources, then link each remaining source to the result.

    Returns the result of each step. The rule is applied to already merged values, so the order
    of the sources affects the result.

    Args:
        sources: Two or more DataFrames, highest priority first. Columns with the same name are
            merged; use ``prefix_source_columns`` to keep ids and dates separate.
        skewed_blocks: The result of ``find_skewed_blocks`` for the sources or their supersets.
        prefer_known: See ``coalesce_by_priority``.
    """
    if len(sources) < 2:
        raise ValueError(f"linking needs at least two sources, got {list(sources)}")
    regular, skewed = split_sources_by_skew(sources, rule, skewed_blocks)
    branches = [_chain_outer_joins(regular, outer_join_on_blocks, rule, prefer_known)]
    if skewed:
        branches.append(
            _chain_outer_joins(skewed, _outer_join_on_match_keys, rule, prefer_known)
        )
    return [union_all(step_dfs) for step_dfs in zip(*branches, strict=True)]


def link_lazily(sources: Feeds, rule: MatchRule, prefer_known: bool) -> DataFrame:
    """Build the final ``link_steps`` result for a view. Handles skewed blocks and runs no jobs."""

    def outer_join(left: DataFrame, right: DataFrame, rule: MatchRule) -> DataFrame:
        pairs = matching.join_on_match_keys(left, right, rule, row_id=None)
        keyed_sides = (
            with_columns(df, slot=f"struct({comma_join(rule.columns)})")
            for df in (left, right)
        )
        return union_all([pairs, find_unmatched_by_side(*keyed_sides, rule)]).drop(
            "left_slot", "right_slot"
        )

    return _chain_outer_joins(sources, outer_join, rule, prefer_known)[-1]


def merge_source_dates(linked: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Add the earliest creation and the latest update date of the sources, skipping nulls."""
    return with_columns(
        linked,
        created_at=f"least({comma_join(f'{source}_created' for source in sources)})",
        updated_at=f"greatest({comma_join(f'{source}_updated' for source in sources)})",
    )


def project_contacts(linked: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the contact columns in their published order, followed by ``extra_exprs``."""
    return linked.selectExpr(*CONTACT_COLUMNS, *extra_exprs)
