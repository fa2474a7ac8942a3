"""Helpers for reading tables as streams and running a handler on each micro-batch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinfold.operators.cleaning import stage
from kinfold.sources import scratch
from kinfold.sources.dataset import SCHEMAS, table_path

POLL_SECONDS = 45
# Spark skips files this much older than the latest one. The limit is effectively disabled because
# copied files may retain arbitrarily old modification times.
MAX_FILE_AGE = "10000000d"

# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory, but a glob can also match a file.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def staged_stream(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed as a stream, then clean and cast its columns."""
    table = f"{feed}_feed"
    return stage(read_stream(spark, table_path(data_dir, table), table), feed)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Start an update-mode query that calls ``handle_batch`` on each micro-batch.

    The query resumes from ``checkpoint_dir`` and may replay the last batch after a restart, so
    handlers must be idempotent. Their scratch tables are deleted after each batch. With
    ``poll_seconds=None`` the query processes all available data and then stops.
    """

    def handle_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch.temporary(batch.sparkSession):
            handle_batch(batch, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(handle_batch_with_cleanup)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with _temporary_conf_defaults(df.sparkSession, STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint_dir)
