"""Read corpus tables and identify documents even when ids are null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators.skew import lookup_join
from kinfold.sources.dataset import table_path

TEXT_BYTES_EXPR = "CAST(coalesce(text, '') AS BINARY)"
CHECKSUM_EXPR = f"xxhash64({TEXT_BYTES_EXPR})"
# Composite join key for per-document results, so null or reused ids never match the wrong text.
KEY_COLUMNS = ("doc_id", "checksum")
KEY_SCHEMA = "doc_id BIGINT, checksum BIGINT"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select each row's ``KEY_COLUMNS`` and its ``text`` as UTF-8 bytes."""
    return documents_df.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{CHECKSUM_EXPR} AS checksum",
        f"{TEXT_BYTES_EXPR} AS text",
    )


def join_on_document_key(
    texts_df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join keyed texts to a lookup table that has at most one row per key."""
    return lookup_join(texts_df, lookup_df, KEY_COLUMNS, how, null_safe=True)


def replicate_documents(
    documents_df: DataFrame, counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Replicate each document by its ``copies`` value in ``counts_df``, preserving all columns.

    ``counts_df`` must be unique on ``KEY_COLUMNS`` plus ``by``. Documents are deduplicated on
    these columns, keeping an arbitrary row. Documents missing from ``counts_df`` are dropped.
    """
    # A string key has the same type on both sides, so the join reuses the preceding shuffle.
    key_template = (
        "to_json(struct(CAST(doc_id AS BIGINT) AS id, {} AS checksum{})) AS key"
    )
    extra_keys = "".join(f", {column}" for column in by)
    keyed_df = documents_df.selectExpr(
        key_template.format(CHECKSUM_EXPR, extra_keys), "struct(*) AS row"
    )
    copies_df = counts_df.selectExpr(
        key_template.format("checksum", extra_keys), "copies"
    )
    joined_df = keyed_df.dropDuplicates(["key"]).join(copies_df, "key")
    return joined_df.selectExpr("inline(array_repeat(row, CAST(copies AS INT)))")
