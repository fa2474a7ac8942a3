"""Helpers for Parquet tables and temporary views."""

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinfold.functions.sql import literal
from kinfold.sources import files

_VIEW_LOCK = threading.Lock()


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a DataFrame as a Parquet table and read it back."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_table(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at ``path`` and read it back.

    Existing data is preserved if the write fails.
    """
    with files.replacing(df.sparkSession, path) as temp_path:
        df.write.parquet(temp_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_table_complete(spark: SparkSession, path: str) -> bool:
    """Recover any interrupted replace, then check for the table's ``_SUCCESS`` marker."""
    files.recover_interrupted_replace(spark, path)
    return files.exists(spark, f"{path}/_SUCCESS")


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register the Parquet data at ``path`` as a persistent external table in the catalog."""
    location = f"LOCATION {literal(files.absolute(spark, path))}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {location}"
    )
    spark.sql(f"ALTER TABLE {name} SET {location}")
    spark.catalog.refreshTable(name)


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame."""
    # Another job in the same session may replace this view concurrently.
    with _VIEW_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


def report_metrics(metrics: DataFrame, path: str) -> None:
    """Write a single-row metrics table and log its values."""
    metrics_row = refresh_table(metrics, path).first()
    logging.getLogger("kinfold").info("%s: %s", path, metrics_row.asDict())
