"""Utilities that bound group sizes, broadcast sizes and disk usage on large or skewed inputs."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from kinfold.operators.frames import aggregate_by, union_all
from kinfold.operators.skew import lookup_join, shuffle_partitions
from kinfold.sources.scratch import materialize, new_folder

# Approximate limit on the data collected to the driver and broadcast at one time.
BLOCK_BYTES = 16 * 2**20

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
}


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches and eager shuffle file cleanup for writes in this context."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_CONF}
    try:
        for key, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a memory- or disk-intensive DataFrame using the low-resource settings."""
    with frugal(rows.sparkSession):
        return materialize(rows, label)


def materialize_texts(rows: DataFrame, label: str) -> DataFrame:
    """Like ``materialize_large``, but with zstd, as text benefits from stronger compression."""
    spark = rows.sparkSession
    folder = new_folder(spark, label)
    with frugal(spark):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort within partitions by ``key``, for ``batches.rebatch_by_group``."""
    return rows.repartition(shuffle_partitions(rows), key).sortWithinPartitions(key)


def split_crowds(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    split: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Split groups of more than ``limit`` materialized rows into smaller ones, without approximation.

    ``split`` receives the rows of all oversized groups and the 1-based pass number, and returns
    rekeyed rows. Passes repeat until no group exceeds the limit, so ``split`` must make progress.
    """
    completed = []
    while True:
        sizes = aggregate_by(rows, keys, _size="count(*)")
        hot_keys = materialize(sizes.filter(f"_size > {limit}").drop("_size"), "crowds")
        if hot_keys.isEmpty():
            return union_all([*completed, rows])
        completed.append(lookup_join(rows, hot_keys, keys, "anti"))
        rows = materialize_large(
            split(lookup_join(rows, hot_keys, keys, "semi"), len(completed)),
            "split-crowds",
        )


def search_in_blocks(
    probes: DataFrame,
    row_bytes_expr: str,
    search: Callable[[Broadcast[pa.Table]], DataFrame],
) -> DataFrame:
    """Run ``search`` on each broadcast block of distinct probes, and materialize the results.

    Probes are sized by the SQL expression ``row_bytes_expr`` and hash-partitioned into enough
    blocks to keep each near ``BLOCK_BYTES``. An empty input produces one empty block.
    """
    spark = probes.sparkSession
    probes = materialize(probes.distinct(), "probes")
    total_bytes = probes.selectExpr(f"sum({row_bytes_expr})").first()[0] or 1
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    folder = new_folder(spark, "found")
    for block_id in range(num_blocks):
        table = probes.filter(f"pmod(xxhash64(*), {num_blocks}) = {block_id}").toArrow()
        block = spark.sparkContext.broadcast(table)
        results = search(block)
        with frugal(spark):
            results.write.parquet(folder, "append")
        block.destroy()
    return spark.read.schema(results.schema).parquet(folder)
