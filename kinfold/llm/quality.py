"""Document quality scoring with a byte-level convolutional network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, xxhash64

from kinfold.llm import byte_cnn
from kinfold.llm.arrays import lengths_to_offsets
from kinfold.llm.batches import Batches, to_binary_array, rebatch_by_size, byte_view
from kinfold.llm.byte_cnn import ByteCnn
from kinfold.llm.corpus import TEXT_BYTES_EXPR, select_keyed_texts
from kinfold.operators.frames import create_local_df, aggregate_by
from kinfold.operators.skew import lookup_join

QUALITY_THRESHOLD = 0.7


def _sample_chunks(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, 2**18):
        data, offsets = byte_view(batch["text"])
        text_indices, starts, stops = byte_cnn.compute_chunk_bounds(offsets)
        symbols = byte_cnn.encode_chunks(data, starts, stops).ravel()
        chunks = to_binary_array(
            symbols,
            lengths_to_offsets(np.bincount(text_indices)) * byte_cnn.CHUNK_BYTES,
        )
        yield batch.select(["doc_id", "label"]).append_column("chunks", chunks)


def _limit_sample_bytes(sample: DataFrame, byte_budget: int) -> DataFrame:
    """Greedily select documents that fit the byte budget, ordered by sampling hash (``lot``)."""
    selected = []
    for row in sample.orderBy("lot", "doc_id").collect():
        if row.size <= byte_budget:
            selected.append((row.doc_id, row.label))
            byte_budget -= row.size
    return create_local_df(sample.sparkSession, selected, "doc_id BIGINT, label INT")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 16 * 2**20,
    steps: int = 300,
    seed: int = 0,
) -> ByteCnn:
    """Train a text-only classifier on ``labels``, which gives a 0 or 1 ``quality`` per ``doc_id``.

    The network is fitted on a random sample of at most ``sample_rows`` labelled documents
    totalling at most ``sample_bytes``. Sampled documents are never truncated.

    Null labels and labels without a document are ignored. Duplicate labels are resolved by
    majority vote, with ties counting as 1, and duplicate ids use the maximum text. If no label is
    0 the model scores every text 1, and if all labels are 0 it scores every text 0.
    """
    votes = labels.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(quality AS INT) AS vote"
    )
    votes = aggregate_by(votes.dropna(), ["doc_id"], label="IF(avg(vote) < 0.5, 0, 1)")
    texts = select_keyed_texts(documents)
    matched_labels = lookup_join(
        votes, texts.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    sample = matched_labels.withColumn("lot", xxhash64(lit(seed), "doc_id"))
    sample = texts.join(broadcast(sample.orderBy("lot").limit(sample_rows)), "doc_id")
    sizes = aggregate_by(sample, ["doc_id", "label", "lot"], size="max(length(text))")
    labelled = texts.join(broadcast(_limit_sample_bytes(sizes, sample_bytes)), "doc_id")
    examples = aggregate_by(labelled, ["doc_id", "label"], text="max(text)").mapInArrow(
        _sample_chunks, "doc_id BIGINT, label INT, chunks BINARY"
    )
    examples = examples.toArrow().sort_by("doc_id")
    chunks = [
        np.frombuffer(symbols, np.int16).reshape(-1, byte_cnn.CHUNK_BYTES)
        for symbols in examples["chunks"].to_pylist()
    ]
    return byte_cnn.train(chunks, examples["label"].to_numpy(), steps, seed)


def quality_score(model: ByteCnn) -> Column:
    """Return the probability that the full ``text`` is high quality, treating null as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(*byte_view(texts)))

    return score(expr(TEXT_BYTES_EXPR))


def score_quality(
    documents: DataFrame, model: ByteCnn, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (0 or 1) for every row, including duplicates."""
    scored = documents.select("doc_id", quality_score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def remove_low_quality(
    documents: DataFrame, model: ByteCnn, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without deduplication."""
    return documents.filter(quality_score(model) >= threshold)
