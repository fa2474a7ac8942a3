"""Sort globally and assign consecutive ids without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from kinfold.functions.sql import comma_join
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.skew import expand_runs, lookup_join, split_runs
from kinfold.sources.scratch import materialize

# monotonically_increasing_id() stores the row's position in its partition in the lower 33 bits.
_POSITION_BITS = 33


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls first. A large group of tied rows may span several partitions."""
    with_tiebreaker = with_columns(df, _origin="spark_partition_id()")
    return with_tiebreaker.orderBy(*order_by, "_origin").drop("_origin")


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_column: str = "contact_id",
    start: int = 0,
) -> DataFrame:
    """Prepend a column of consecutive ids in the given sort order, beginning at ``start``."""
    return _assign_sorted_ids(sort_rows(df, order_by), id_column, start)


def assign_ids_to_copies(
    df: DataFrame, order_by: Sequence[str], id_column: str = "contact_id"
) -> DataFrame:
    """Like ``assign_ids``, but repeat each row ``copies`` times and give every copy an id."""
    runs = sort_rows(split_runs(df), [*order_by, "_run"])
    return _assign_sorted_ids(expand_runs(runs), id_column, 0)


def assign_ids_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: str, id_column: str
) -> DataFrame:
    """Add a zero-based row number within each group. Scales to groups of any size."""
    numbered = assign_ids(df, [*group_by, order_by], "_position")
    group_offsets = aggregate_by(numbered, group_by, _start="min(_position)")
    joined = lookup_join(numbered, group_offsets, group_by)
    return joined.selectExpr(*df.columns, f"_position - _start AS {id_column}")


def _assign_sorted_ids(df: DataFrame, id_column: str, start: int) -> DataFrame:
    """Assign ids from each row's position in its partition plus the size of all prior partitions.

    The rows are materialized first because a sort resamples its partition bounds on every run.
    Only one count per partition is collected to the driver.
    """
    materialized = materialize(
        with_columns(df, _slot="monotonically_increasing_id()"), "sorted"
    )
    partition_expr = f"CAST(shiftright(_slot, {_POSITION_BITS}) AS INT)"
    position_expr = f"(_slot & {2**_POSITION_BITS - 1})"
    partition_sizes = dict(
        materialized.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    preceding_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = comma_join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    id_expr = f"array({offsets})[{partition_expr}] + {position_expr}"
    return materialized.selectExpr(f"{id_expr} AS {id_column}", *df.columns)
