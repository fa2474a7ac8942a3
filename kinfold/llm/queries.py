"""Queries that run the corpus operators with production settings on a data directory's tables.

Reports use digests for large results; the operators themselves return the texts, spans and files.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from kinfold.llm import (
    decontamination,
    extraction,
    mixing,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from kinfold.llm.byte_cnn import ByteCnn
from kinfold.llm.corpus import read_corpus_table
from kinfold.llm.neighbours import PermutationIndex
from kinfold.llm.token_store import write_tokens
from kinfold.sources.scratch import output_folder

# Hold out the labels of a quarter of the documents to evaluate the quality classifier.
HOLDOUT_CONDITION = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, FALSE)"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_TOTAL_SPAN_LENGTH_EXPR = (
    "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
)


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteCnn:
    """Train the quality classifier on the documents in ``data_dir``, excluding the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    return quality.fit_quality_model(
        documents, labels.filter(f"NOT {HOLDOUT_CONDITION}")
    )


def plan_source_mix(documents: DataFrame) -> DataFrame:
    """Plan the weighted mix of document sources, preferring plain prose within each source."""
    weights = mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        documents, weights, MIX_BUDGET, MAX_EPOCHS, mixing.prose_quality()
    )


def written_tokens(
    documents: DataFrame, out_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write tokenized documents to ``tokens``, and read back each one's offset and checksum.

    The tokenizer defaults to ``TOKENIZER_NAME`` in the directory set by ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    path = f"{output_folder(documents.sparkSession, out_dir)}/tokens"
    tokenized = write_tokens(documents, path, tokenizer_file, EOS_TOKEN_ID).documents()
    return tokenized.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and flag whether its label was held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = quality.score_quality(documents, train_quality_model(spark, data_dir))
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every repeated 400-byte substring."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return suffix_dedup.remove_repeated_bytes(documents, min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_TOTAL_SPAN_LENGTH_EXPR} AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating 20-word windows, keeping first occurrences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_words(documents, window=20).selectExpr(
        "doc_id",
        "n_words",
        f"{_TOTAL_SPAN_LENGTH_EXPR} AS n_removed",
        "sha2(text, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 13-word windows that match the benchmark."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        documents, benchmark, window=13
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 largest inner products for every embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of 3-word shingles are within Hamming distance 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(
        documents, shingle_words=3, max_distance=3
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, and return each document's offset and checksum."""
    return written_tokens(read_corpus_table(spark, data_dir, "documents"), out_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the source mix."""
    plan = plan_source_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )
