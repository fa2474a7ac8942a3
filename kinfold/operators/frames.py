"""Helpers for applying SQL expressions to DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinfold.functions.sql import comma_join, literal
from kinfold.model import Feeds


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate_by(rows: DataFrame, by: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by the given columns and compute the named aggregates."""
    agg_exprs = [F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]
    return rows.groupBy(*by).agg(*agg_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(feeds: Feeds) -> DataFrame:
    """Union the feeds into one DataFrame with a leading ``feed`` column."""
    return union_all(
        df.selectExpr(f"{literal(feed)} AS feed", "*") for feed, df in feeds.items()
    )


def melt(
    rows: DataFrame,
    id_columns: Iterable[str],
    columns: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``columns``, with column names in ``var_name`` and string values in ``value_name``."""
    stack_args = comma_join(
        f"{literal(column)}, CAST({column} AS STRING)" for column in columns
    )
    return rows.selectExpr(
        *id_columns,
        f"stack({len(columns)}, {stack_args}) AS ({var_name}, {value_name})",
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
