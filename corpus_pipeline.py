"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the session, the previous stage's output and the data directory, which also
contains ``labels`` and ``benchmark``. All stages but the last return unmodified input rows with
all columns preserved, regardless of name. Null text is treated as empty, other nulls are treated
as ordinary values, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kinfold.llm import decontamination, mixing, quality, queries, simhash
from kinfold.llm.corpus import read_corpus_table
from kinfold.sources.scratch import output_folder
from kinfold.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Keep all if there are no negative examples.

    The classifier is trained on the labeled documents in ``sf_dir``, independently of ``docs``.
    """
    return quality.remove_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with benchmark passages."""
    return decontamination.remove_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source mix.

    Duplicate rows count as one document, and texts with no words are excluded.
    """
    return mixing.apply_mix(docs, queries.plan_source_mix(docs))


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards; return locations and checksums."""
    return queries.written_tokens(docs, out_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage to a new directory in ``out_dir``."""
    out_dir = output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    *selection_stages, (_, encode) = STAGES
    for name, stage in selection_stages:
        docs = write_table(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return write_table(encode(spark, docs, sf_dir, out_dir), f"{out_dir}/token_index")
