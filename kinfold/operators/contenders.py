"""Prune rows that can be neither a merge survivor nor a donor before they are joined.

The rows linked to one record may differ only in their dates and feed-specific columns. Such rows
belong to the same contact and company, and which one becomes the survivor or the donor depends
only on the linked record's two dates. For any values of those dates, the selected row is among a
small set of candidates found in one pass over the update dates.
"""

from pyspark.sql import DataFrame

from kinfold.functions.cells import format_date, is_known
from kinfold.functions.sql import all_of, comma_join
from kinfold.model import CONTACT_KEY, DATE_COLUMNS
from kinfold.operators.cleaning import coalesce_default
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.rules import Preset

# Columns that only break ties between the rows of a contact, in contact sort order.
TIE_BREAKERS = ("favorite_color", "intent_signals", "do_not_call")


def _select_survivor_candidates(rows: DataFrame, preset: Preset) -> DataFrame:
    tie_breakers = [column for column in TIE_BREAKERS if column in rows.columns]
    key_columns = [
        column
        for column in rows.columns
        if column not in (*tie_breakers, *DATE_COLUMNS, "copies")
    ]
    ranked = with_columns(
        rows,
        # A null creation date falls back to the linked record's, so it may rank high or low.
        undated="created_at IS NULL",
        rank=f"struct({comma_join(['0', *(coalesce_default(c, preset) for c in tie_breakers)])})",
    )
    group_keys = [*key_columns, "undated"]
    row_struct = f"struct({comma_join(['rank', 'created_at', *tie_breakers])})"
    daily_candidates = aggregate_by(
        ranked,
        [*group_keys, "updated_at"],
        last=f"max({row_struct})",
        first=f"min({row_struct})",
        oldest=f"min(struct(created_at, {row_struct} AS row)).row",
        copies="sum(copies)",
    )

    def over_clause(order_by: str, frame: str = "") -> str:
        return (
            f"OVER (PARTITION BY {comma_join(group_keys)} ORDER BY {order_by} {frame})"
        )

    recency_expr = (
        format_date("updated_at") if preset.month_first_recency else "updated_at"
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    flagged = with_columns(
        daily_candidates,
        # Rows updated on or before the linked record take its date. Later rows keep their own.
        survives=f"(last > max(last) {over_clause('updated_at', preceding_frame)}) IS NOT FALSE"
        f" OR {recency_expr} = max({recency_expr}) {over_clause('updated_at DESC')}",
        donates=f"row_number() {over_clause('first.rank, first.created_at, updated_at')} = 1"
        f" OR row_number() {over_clause('first.rank, updated_at')} = 1",
        is_oldest=f"row_number() {over_clause('oldest.created_at, updated_at')} = 1",
        total=f"sum(copies) OVER (PARTITION BY {comma_join(group_keys)})",
    )
    stack_args = (
        "survives, last, 0 * total, donates, first, 0 * total, is_oldest, oldest, total"
    )
    candidates = flagged.selectExpr(
        *key_columns, "updated_at", f"stack(3, {stack_args}) AS (wins, row, copies)"
    )
    return (
        candidates.filter("wins")
        .select(*key_columns, "updated_at", "row.*", "copies")
        .drop("rank")
    )


def keep_contenders(rows: DataFrame, preset: Preset) -> DataFrame:
    """Prune the less trusted side of a pre-aggregated link step; see ``folding.link_with_counts``.

    Among rows that differ only in their dates and ``TIE_BREAKERS``, this preserves the sum of
    ``copies``, the earliest and latest dates, and every possible survivor or donor. Rows that
    bypass the merge because their name or phone is unknown are all kept.
    """
    if preset.unknown_is_value:
        return _select_survivor_candidates(rows, preset)
    is_mergeable = all_of(
        f"claim.wins.{column} OR {is_known(column)}" for column in CONTACT_KEY
    )
    return _select_survivor_candidates(rows.filter(is_mergeable), preset).unionByName(
        rows.filter(f"NOT {is_mergeable}")
    )
