"""Joins and row expansions that keep partitions balanced under key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.sql import all_of, comma_join
from kinfold.operators.frames import with_columns, aggregate_by, union_all
from kinfold.sources.scratch import materialize

# Keys producing over TILE_ROWS squared pairs are salted into buckets of about this size per side.
TILE_ROWS = 1_000
# Maximum number of copies of a row generated in a single run.
RUN_COPIES = 100_000
# Groups of up to roughly this many rows are not split. Partitions target twice this size.
GROUP_ROWS = 50_000
# Group sizes are estimated by sampling one in this many rows.
SAMPLE_STEP = 1_000

# Adds the named group aggregates to every row, using null-safe key equality.
AddTotalsFn = Callable[..., DataFrame]


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per key.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions
    across tasks. Splitting requires both sides to come directly from a shuffle, which is not
    the case for a table just grouped by ``keys``. Adding a hash of the keys to the join
    condition forces that shuffle and lets the sort compare numbers before strings.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    hash_expr = f"xxhash64({comma_join(keys)})"
    eq_operator = "<=>" if null_safe else "="
    key_conditions = (f"{key} {eq_operator} {alias}" for key, alias in aliases.items())
    condition = F.expr(all_of([f"{hash_expr} = _hash", *key_conditions]))
    table = table.selectExpr("*", f"{hash_expr} AS _hash").withColumnsRenamed(aliases)
    if how == "inner":
        # An inner join could broadcast the left side, as Spark underestimates exploded rows.
        joined = rows.join(table, condition, "left").filter(f"{hash_expr} <=> _hash")
    else:
        joined = rows.join(table, condition, how)
    return joined.drop("_hash", *aliases.values())


def repartition_and_split_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small groups, repartitioned by ``keys``, and hot groups (or ``None``).

    Aggregates and windows over the keys, or a superset of them, need no further shuffle of the
    first result. Hot keys are detected by sampling; each group lands entirely in one result.
    """
    hash_expr = f"xxhash64({comma_join(keys)})"
    sample = rows.sample(1 / SAMPLE_STEP, seed=0).selectExpr(f"{hash_expr} AS _hash")
    group_sizes = aggregate_by(sample, ["_hash"], size=f"count(*) * {SAMPLE_STEP}")
    hot_hashes_expr = f"collect_list(IF(size > {GROUP_ROWS}, _hash, NULL))"
    estimated_rows, hot_hashes = group_sizes.selectExpr(
        "coalesce(sum(size), 0)", hot_hashes_expr
    ).first()
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // (2 * GROUP_ROWS),
    )
    if not hot_hashes:
        return rows.repartition(num_partitions, *keys), None
    is_hot = f"{hash_expr} IN ({comma_join(f'{value}L' for value in hot_hashes)})"
    return rows.filter(f"NOT {is_hot}").repartition(num_partitions, *keys), rows.filter(
        is_hot
    )


def _totals_by_window(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    window = f"OVER (PARTITION BY {comma_join(keys)})"
    return with_columns(
        rows, **{name: f"{expr} {window}" for name, expr in aggregates.items()}
    )


def _totals_by_join(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    rows = materialize(rows, "hot-rows")
    return lookup_join(
        rows, aggregate_by(rows, keys, **aggregates), keys, null_safe=True
    )


def transform_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform_fn: Callable[[DataFrame, AddTotalsFn], DataFrame],
) -> DataFrame:
    """Apply ``transform_fn``, which may add group or subgroup aggregates to rows, in one shuffle.

    Small groups use window functions. Hot groups would overload a single window task, so they
    compute the same values with partial aggregation and joins.
    """
    small_groups, hot_groups = repartition_and_split_hot_groups(rows, keys)
    strategies = [(small_groups, _totals_by_window), (hot_groups, _totals_by_join)]
    return union_all(
        transform_fn(df, add_totals) for df, add_totals in strategies if df is not None
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many inner join on a non-null key, salting hot keys to balance the tasks.

    Adaptive query execution sees only a join's input size, so it misses keys whose few rows
    produce very many pairs. Such keys are found by counting first. Each side is salted by row ID
    and replicated for the other side's salts, so every salt combination joins separately. Both
    inputs are read twice, so materialize them if they are expensive to compute.
    """
    num_partitions = shuffle_partitions(left)
    key_hashes = left.selectExpr(f"xxhash64({key}) AS _hot", "TRUE AS on_left").union(
        right.selectExpr(f"xxhash64({key})", "FALSE")
    )
    key_counts = aggregate_by(
        key_hashes, ["_hot"], m="count_if(on_left)", n="count_if(NOT on_left)"
    )
    hot_keys = key_counts.filter(f"CAST(m AS DOUBLE) * n > {TILE_ROWS**2}").selectExpr(
        "_hot",
        f"least(ceil(m / {TILE_ROWS}), {4 * num_partitions}) AS _left_stripes",
        f"least(ceil(n / {TILE_ROWS}), {4 * num_partitions}) AS _right_stripes",
    )
    hot_keys = materialize(hot_keys, "hot-keys")
    if hot_keys.isEmpty():
        # Spark underestimates exploded rows, and would broadcast them through the driver.
        return left.join(right.hint("merge"), key)

    salted_keys = [key, "_left", "_right"]

    def add_salt(
        rows: DataFrame, row_id: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        with_salt_counts = lookup_join(
            with_columns(rows, _hot=f"xxhash64({key})"), hot_keys, ["_hot"]
        )
        return with_salt_counts.selectExpr(
            *rows.columns,
            f"pmod(xxhash64({row_id}), coalesce({salt_col}_stripes, 1)) AS {salt_col}",
            f"explode(sequence(0L, coalesce({other_salt_col}_stripes, 1) - 1)) AS {other_salt_col}",
        ).repartition(num_partitions, *salted_keys)

    left_salted = add_salt(left, left_id, "_left", "_right")
    right_salted = add_salt(right, right_id, "_right", "_left")
    return left_salted.join(right_salted.hint("merge"), salted_keys).drop(
        "_left", "_right"
    )


def split_runs(rows: DataFrame) -> DataFrame:
    """Split rows with a large ``copies`` count into bounded runs, identified by ``_run``."""
    runs = rows.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {RUN_COPIES}L)) AS _run"
    )
    return with_columns(runs, copies=f"least(copies - _run, {RUN_COPIES})")


def expand_runs(runs: DataFrame) -> DataFrame:
    """Explode the runs from ``split_runs`` into one row per copy, preserving order."""
    repeated = runs.selectExpr("*", "explode(sequence(1L, copies)) AS _copy")
    return repeated.drop("copies", "_run", "_copy")


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return expand_runs(split_runs(rows).repartition(shuffle_partitions(rows)))
