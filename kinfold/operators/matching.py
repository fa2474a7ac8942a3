"""Find the record pairs that satisfy a match rule, at a cost proportional to the output size.

Most blocks, such as the records of one email address, are tiny. For these, the cheapest plan is
to join on the blocking key and apply the rest of the rule as a filter. A *skewed* block, such as
a placeholder address, would make that join quadratic. Its records are joined on *match keys*
instead, which two records share only if they satisfy the whole rule.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, product
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinfold.functions.sql import all_of, any_of, comma_join, literal, present
from kinfold.model import UNKNOWN
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.operators.skew import lookup_join, skew_join
from kinfold.rules import MatchRule
from kinfold.sources.scratch import materialize

Side = Literal["left", "right"]

# A block is skewed if it has more rows than this,
CROWD_ROWS = 2_000
# or if joining it across the sources could produce more than this many rows per input row.
CROWD_GROWTH = 50

# Mutually exclusive cases of an `equal_or_unknown` clause: how each side must compare with N/A.
_WILDCARD_CASES = {
    "equal": {"left": "<>", "right": "<>"},
    "left unknown": {"left": "="},
    "right unknown": {"left": "IS DISTINCT FROM", "right": "="},
}


def fold_case(text: str) -> str:
    """Return SQL that lowercases and right-trims text, like a case-insensitive collation."""
    return f"lower(rtrim({text}))"


def _unknown_literal(rule: MatchRule) -> str:
    return literal(UNKNOWN.lower() if rule.ignore_case else UNKNOWN)


def _value(rule: MatchRule, column: str, prefix: str = "") -> str:
    """Return SQL that normalizes a column for comparison under the rule."""
    value = fold_case(prefix + column) if rule.ignore_case else prefix + column
    if rule.unknown_is_null and column not in rule.equal_or_unknown:
        return f"IF({value} = {_unknown_literal(rule)}, NULL, {value})"
    return value


def blocking_key_exprs(rule: MatchRule, prefix: str = "") -> list[str]:
    """Return the blocking key expressions. A record never matches if any of them is null."""
    return [_value(rule, column, prefix) for column in rule.equal]


def with_block_hash(rows: DataFrame, rule: MatchRule) -> DataFrame:
    """Add a ``block`` column with the hash of the blocking key."""
    return with_columns(rows, block=f"xxhash64({comma_join(blocking_key_exprs(rule))})")


def prefix_columns(rows: DataFrame, side: Side, shared: str | None = None) -> DataFrame:
    """Prefix every column with ``left_`` or ``right_``, except the ``shared`` join key."""
    return rows.toDF(*(c if c == shared else f"{side}_{c}" for c in rows.columns))


def match_condition(rule: MatchRule, left: str = "left_", right: str = "right_") -> str:
    """Build the rule's SQL join condition, using ``left`` and ``right`` as column prefixes."""

    def is_equal(column: str) -> str:
        return f"{_value(rule, column, left)} = {_value(rule, column, right)}"

    def is_equal_or_unknown(column: str) -> str:
        unknown_checks = (
            f"{_value(rule, column, prefix)} = {_unknown_literal(rule)}"
            for prefix in (left, right)
        )
        return any_of([is_equal(column), *unknown_checks])

    clauses = [
        *map(is_equal, rule.equal),
        *map(is_equal_or_unknown, rule.equal_or_unknown),
    ]
    if rule.any_equal:
        clauses.append(any_of(map(is_equal, rule.any_equal)))
    return all_of(clauses)


def subsets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    """Return all subsets of the columns in order of size, starting with the empty set."""
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def with_match_keys(
    rows: DataFrame,
    rule: MatchRule,
    side: Side,
    alternatives: Sequence[tuple[str, ...]] | None = None,
) -> DataFrame:
    """Explode each row into one row per ``match_key`` on which it can join the other side.

    A key is a struct of the values that must be equal, with null for unconstrained columns.
    An ``equal_or_unknown`` column matches in one of three mutually exclusive cases, identified
    by the key's ``variant``: both values are known and equal, the left is unknown, or only the
    right is unknown.

    Args:
        alternatives: Additional column sets, one of which must match in full. Defaults to each
            ``any_equal`` column on its own. A pair shares one key per matching set.
    """
    alternatives = alternatives or [(column,) for column in rule.any_equal] or [()]
    fields = dict.fromkeys(
        [*rule.columns, *(c for columns in alternatives for c in columns)]
    )
    key_exprs = []
    for variant, cases in enumerate(
        product(_WILDCARD_CASES, repeat=len(rule.equal_or_unknown))
    ):
        case_by_column = dict(zip(rule.equal_or_unknown, cases, strict=True))
        case_conditions = [
            f"{_value(rule, column)} {_WILDCARD_CASES[case][side]} {_unknown_literal(rule)}"
            for column, case in case_by_column.items()
            if side in _WILDCARD_CASES[case]
        ]
        for columns in alternatives:
            key_columns = [
                *rule.equal,
                *columns,
                *(c for c, case in case_by_column.items() if case == "equal"),
            ]
            values = {column: _value(rule, column) for column in key_columns}
            field_exprs = comma_join(
                f"{values.get(c, 'CAST(NULL AS STRING)')} AS {c}" for c in fields
            )
            is_valid_key = all_of([*case_conditions, present(*values.values())])
            key_exprs.append(
                f"IF({is_valid_key}, struct({variant} AS variant, {field_exprs}), NULL)"
            )
    exploded = rows.selectExpr(
        "*", f"explode(array({comma_join(key_exprs)})) AS match_key"
    )
    return exploded.filter("match_key IS NOT NULL")


def find_skewed_blocks(
    sources: Iterable[DataFrame], rule: MatchRule, max_rows: int | None = None
) -> DataFrame | None:
    """Return the hashes of the skewed blocks, or ``None``. ``max_rows`` overrides ``CROWD_ROWS``.

    A hash collision only causes a small block to be treated as skewed, with the same results.
    """
    hashed_sources = [
        with_block_hash(df.filter(present(*blocking_key_exprs(rule))), rule).selectExpr(
            "block", f"{index} AS n"
        )
        for index, df in enumerate(sources)
    ]
    max_join_rows = " * ".join(
        f"greatest(count_if(n = {index}), 1D)" for index in range(len(hashed_sources))
    )
    is_skewed = f"count(*) > {max_rows or CROWD_ROWS} OR {max_join_rows} > {CROWD_GROWTH} * count(*)"
    blocks = aggregate_by(union_all(hashed_sources), ["block"], is_crowded=is_skewed)
    skewed_blocks = materialize(blocks.filter("is_crowded").select("block"), "crowded")
    return None if skewed_blocks.isEmpty() else skewed_blocks


def split_skewed_blocks(
    rows: DataFrame, rule: MatchRule, crowded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into regular and skewed DataFrames using the result of ``find_skewed_blocks``."""
    hashed = with_block_hash(rows, rule)
    regular = lookup_join(hashed, crowded, ["block"], "left_anti")
    skewed = lookup_join(hashed, crowded, ["block"], "left_semi")
    return regular.drop("block"), skewed.drop("block")


def join_on_match_keys(
    left: DataFrame, right: DataFrame, rule: MatchRule, row_id: str | None
) -> DataFrame:
    """Return each matching pair once, without comparing non-matching records.

    With a ``row_id``, hot keys are counted eagerly and their pairs are distributed across tasks.
    """
    left = prefix_columns(
        with_match_keys(left, rule, "left"), "left", shared="match_key"
    )
    right = prefix_columns(
        with_match_keys(right, rule, "right"), "right", shared="match_key"
    )
    if row_id:
        pairs = skew_join(left, right, "match_key", f"left_{row_id}", f"right_{row_id}")
    else:
        pairs = left.join(right, "match_key")
    if len(rule.any_equal) > 1:
        first_match_cases = " ".join(
            f"WHEN {_value(rule, c, 'left_')} = {_value(rule, c, 'right_')} THEN match_key.{c}"
            for c in rule.any_equal
        )
        pairs = pairs.filter(f"CASE {first_match_cases} END IS NOT NULL")
    return pairs.drop("match_key")


def match_pairs(
    left: DataFrame,
    right: DataFrame,
    rule: MatchRule,
    crowded: DataFrame | None,
    row_id: str = "record_id",
) -> DataFrame:
    """Return each matching pair once, with columns prefixed ``left_`` and ``right_``.

    ``crowded`` is the result of ``find_skewed_blocks`` and can be reused across calls.
    """
    if crowded is None:
        return prefix_columns(left, "left").join(
            prefix_columns(right, "right"), expr(match_condition(rule))
        )
    left_regular, left_skewed = split_skewed_blocks(left, rule, crowded)
    right_regular, right_skewed = split_skewed_blocks(right, rule, crowded)
    return match_pairs(left_regular, right_regular, rule, None).unionByName(
        join_on_match_keys(left_skewed, right_skewed, rule, row_id)
    )
