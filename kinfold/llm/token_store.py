"""Storage for a tokenized corpus as a directory of wavelet matrix shards.

Each shard is a single-row, Zstandard-compressed Parquet file, so it can be written to any file
system through Spark's commit protocol and read by a training job with ``Shard.open``.

========================  ==========================================================
``part``, ``offset``      Range partition id, and the shard's token offset within it
``size``                  Number of tokens
``doc_ids``, ``lengths``  Ordered document ids and their token counts
``alphabet``              Sorted distinct token ids, as 32-bit integers
``planes``                Bit planes, each padded to whole 512-bit blocks
``directory``             Count of set bits before each block, per plane, as 32-bit integers
========================  ==========================================================
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from kinfold.llm.arrays import lengths_to_offsets, find_sequence_indices
from kinfold.llm.batches import Batches, to_binary_array, rebatch_by_size
from kinfold.llm.corpus import KEY_COLUMNS, select_keyed_texts
from kinfold.llm.scaling import frugal
from kinfold.llm.tokenizing import TextEncoder, WordEncoder, supports_word_encoding
from kinfold.llm.wavelet import WaveletMatrix
from kinfold.operators.frames import with_columns, aggregate_by

_MATRIX_COLUMNS = ("alphabet", "planes", "directory")
_SCHEMA = (
    "part INT, offset BIGINT, size BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
    "alphabet BINARY, planes BINARY, directory BINARY"
)
_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}
_SHARDS_PER_TASK = 32


@dataclass(frozen=True)
class Shard:
    """The document ids, document offsets and tokens stored in one file."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def from_row(cls, row: pa.RecordBatch | pa.Table) -> "Shard":
        """Deserialize a shard from a single-row table or record batch."""
        fields = (row[column][0].as_py() for column in ("size", *_MATRIX_COLUMNS))
        lengths = row["lengths"][0].values.to_numpy()
        return cls(
            row["doc_ids"][0].values,
            lengths_to_offsets(lengths),
            WaveletMatrix.load(*fields),
        )

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Read a shard from a Parquet file without Spark."""
        return cls.from_row(pq.read_table(path))


class TokenStore:
    """Reads and queries a directory of shards written by ``write_tokens``.

    Token positions are global to the store. Only per-partition totals are collected to the driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(_SCHEMA).parquet(path)
        sizes = dict(
            sorted(aggregate_by(self._shards, ["part"], size="sum(size)").collect())
        )
        self._part_starts = dict(
            zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
        )
        self._part_sizes = sizes

    def _map(
        self,
        read_shard: Callable[[Shard, int], dict],
        schema: str,
        shards: DataFrame | None = None,
    ) -> DataFrame:
        """Build a DataFrame by calling ``read_shard`` with each shard and its start position."""
        part_starts = self._part_starts

        def read_batches(batches: Batches) -> Batches:
            for batch in batches:
                for row in (batch[i : i + 1] for i in range(len(batch))):
                    shard_start = (
                        part_starts[row["part"][0].as_py()] + row["offset"][0].as_py()
                    )
                    yield pa.record_batch(read_shard(Shard.from_row(row), shard_start))

        return (self._shards if shards is None else shards).mapInArrow(
            read_batches, schema
        )

    def documents(self) -> DataFrame:
        """Return all documents: ``doc_id``, ``start``, ``n_tokens``, little-endian uint32 ``ids``."""

        def read_documents(shard: Shard, shard_start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary_array(shard.tokens.decode(), shard.offsets),
            }

        return self._map(
            read_documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in a range, skipping partitions outside it."""

        def read_tokens(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start, shard_start), min(stop, shard_start + shard.tokens.size)
            )
            ids = shard.tokens.access(positions - shard_start)
            return {"position": positions, "token_id": ids.astype(np.int64)}

        overlapping_parts = [
            part
            for part, part_start in self._part_starts.items()
            if start - self._part_sizes[part] < part_start < stop
        ]
        shards = self._shards.filter(self._shards["part"].isin(overlapping_parts))
        return self._map(read_tokens, "position BIGINT, token_id BIGINT", shards)

    def counts(self, token_ids: Iterable[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each given ``token_id``."""
        unique_ids = np.unique(np.fromiter(token_ids, np.int64))

        def count_tokens(shard: Shard, _: int) -> dict:
            token_counts = np.fromiter(map(shard.tokens.count, unique_ids), np.int64)
            return {"token_id": unique_ids, "found": token_counts}

        shard_counts = self._map(count_tokens, "token_id BIGINT, found BIGINT")
        return aggregate_by(shard_counts, ["token_id"], occurrences="sum(found)")

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.tokens.occurrences(token_id)
            rows = find_sequence_indices(shard.offsets, positions)
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(rows),
                "offset": positions - shard.offsets[rows],
            }

        return self._map(
            find_occurrences, "position BIGINT, doc_id BIGINT, offset BIGINT"
        )


def _to_single_list_array(values: Sequence) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _encode_shards(
    batches: Batches,
    encoder_type: type[TextEncoder],
    tokenizer: Broadcast[Tokenizer],
    end_id: int,
    shard_bytes: int,
) -> Batches:
    encoder, offset = encoder_type(tokenizer.value), 0
    for batch in rebatch_by_size(batches, shard_bytes):
        ids, offsets = encoder.encode(batch["text"])
        matrix = WaveletMatrix.build(np.insert(ids, offsets[1:], end_id))
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "offset": [offset],
                "size": [matrix.size],
                "doc_ids": _to_single_list_array(batch["doc_id"]),
                "lengths": _to_single_list_array(np.diff(offsets) + 1),
                **{name: [getattr(matrix, name).tobytes()] for name in _MATRIX_COLUMNS},
            }
        )
        offset += matrix.size


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 4 * 2**20,
) -> TokenStore:
    """Tokenize all texts, append ``end_id`` to each, and write them in id order to a new directory.

    ``tokenizer_file`` is a local JSON file in the ``tokenizers`` format, needed only on the driver.
    Shards contain whole documents and roll over once they reach ``shard_bytes`` of text.

    Every row is written, including duplicates. A null or empty text is encoded as just ``end_id``.
    Null ids sort first, and different texts with the same id are ordered by hash.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encode = partial(
        _encode_shards,
        encoder_type=WordEncoder if supports_word_encoding(tokenizer) else TextEncoder,
        # Broadcast so a worker reuses one tokenizer across tasks; each new one would leak a cache.
        tokenizer=spark.sparkContext.broadcast(tokenizer),
        end_id=end_id,
        shard_bytes=shard_bytes,
    )
    texts = with_columns(select_keyed_texts(documents), origin="spark_partition_id()")
    # Large tasks get more word cache hits; ``origin`` spreads heavily duplicated rows across tasks.
    total_bytes = texts.selectExpr("sum(length(text))").first()[0] or 0
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * max(
        round(total_bytes / (num_cores * shard_bytes * _SHARDS_PER_TASK)), 1
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, *KEY_COLUMNS, "origin"
    ).sortWithinPartitions(*KEY_COLUMNS)
    partitioned_texts = sorted_texts.selectExpr(
        "spark_partition_id() AS part", "doc_id", "text"
    )
    with frugal(spark):
        partitioned_texts.mapInArrow(encode, _SCHEMA).write.options(
            **_WRITE_OPTIONS
        ).parquet(path)
    return TokenStore(spark, path)
