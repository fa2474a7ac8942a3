"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or that must be stable across reads, are materialized here as Parquet.
This truncates lineage, tolerates executor loss, enables column pruning downstream and gives the
planner accurate size statistics for choosing join strategies.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kinfold.sources import files
from kinfold.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def _run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"file:{tempfile.gettempdir()}"
    return f"{checkpoint_dir.rstrip('/')}/kinfold-{files.RUN_ID}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch space."""
    return f"{_temporary_folder.get() or _run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit."""
    temp_dir = new_folder(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        files.remove_folder(spark, temp_dir)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path for the job's output."""
    return out_dir or new_folder(spark, "output")


def materialize(df: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    ``compact`` enables zstd compression. This also lowers the planner's size estimate, so use it
    only for tables that are not candidates for a broadcast join.
    """
    return write_table(
        df, new_folder(df.sparkSession, label), "zstd" if compact else None
    )


def cleanup(spark: SparkSession) -> None:
    """Delete this run's scratch space. DataFrames returned by jobs become unreadable."""
    files.remove_folder(spark, _run_folder(spark))
