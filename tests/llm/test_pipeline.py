"""Test report parity with reference SQL, operator physical plans and pipeline stages."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from kinfold import statements
from kinfold.llm import queries
from kinfold.llm.licenses import scan_licenses
from kinfold.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    random_prose,
    collect_sorted_rows,
)
from tests.support import to_multiset

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def make_data_dir(data_dir, sample_dir, documents_df):
    """Write the documents to ``data_dir`` and symlink the sample labels and benchmark tables."""
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    for filename in ("labels.parquet", "benchmark.parquet"):
        (data_dir / filename).symlink_to(Path(sample_dir) / filename)
    return str(data_dir)


@pytest.mark.parametrize("report", [queries.repeated_words, queries.benchmark_overlap])
def test_reports_match_reference_sql(spark, medium_dir, report):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
        )
    expected = pa.table(connection.sql(statements.load(report.__name__)))
    result_df = report(spark, medium_dir)
    assert result_df.columns == expected.schema.names
    assert to_multiset(result_df) == to_multiset(expected)


def test_mixing_and_license_scans_avoid_python_execution_and_cross_joins(
    spark, small_dir, monkeypatch
):
    plans = []
    documents_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    original_write = type(documents_df).write.fget

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    monkeypatch.setattr(type(documents_df), "write", property(record_plan))
    materialize(corpus_pipeline.mix_sources(spark, documents_df, small_dir), "mixed")
    materialize(
        scan_licenses(documents_df.withColumnRenamed("source", "path")), "licences"
    )
    for operator in ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop"):
        assert not any(operator in plan for plan in plans), operator


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, tmp_path, out_dir
):
    sample_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    sample_rows = collect_sorted_rows(sample_df, "doc_id", "source", "text")
    benchmark_text = spark.read.parquet(f"{medium_dir}/benchmark.parquet").first().text
    clean_text = random_prose(1, 900)
    injected_docs = {
        -1: clean_text.replace(" ", "$$$ "),
        -2: clean_text.replace(" ", "\n", 3),
        -3: clean_text,
        -4: benchmark_text,
    }
    rows = [
        *sample_rows,
        *((doc_id, "src0", text) for doc_id, text in injected_docs.items()),
    ]
    rows += [
        *((None, None, text) for text in EDGE_CASE_TEXTS),
        *sample_rows[:5],
        (-5, None, random_prose(2, 50_000)),
    ]
    documents_df = make_df(spark, rows, SCHEMA)
    index_df = corpus_pipeline.run(
        spark, make_data_dir(tmp_path, medium_dir, documents_df), out_dir
    )

    stage_dfs = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    filtered, deduplicated, decontaminated, mixed = (
        Counter(collect_sorted_rows(df, "doc_id", "source", "text")) for df in stage_dfs
    )
    assert Counter(rows) > filtered > deduplicated > decontaminated
    retained_ids = [
        {row[0] for row in stage_rows} & set(injected_docs)
        for stage_rows in (filtered, deduplicated, decontaminated)
    ]
    assert retained_ids == [{-2, -3, -4}, {-3, -4}, {-3}]
    assert len(decontaminated) > 0.7 * len(sample_rows)
    assert set(deduplicated.values()) == {1}
    assert set(mixed) < set(decontaminated)
    assert set(mixed.values()) == {1, 2}
    assert Counter(collect_sorted_rows(index_df, "doc_id")) == Counter(
        row[:1] for row in mixed.elements()
    )


def test_quality_stage_does_not_reuse_labels_on_doc_id_collision(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet").where(
        f"NOT {queries.HOLDOUT_CONDITION}"
    )
    doc_id_by_label = dict(labels_df.groupBy("quality").min("doc_id").collect())
    # Each synthetic text reuses the ID of a document with the opposite label.
    clean_text = random_prose(1, 900)
    rows = [
        (doc_id_by_label[0], "src0", clean_text),
        (doc_id_by_label[1], "src0", clean_text.replace(" ", "$$$ ")),
    ]
    filtered_df = corpus_pipeline.filter_quality(
        spark, make_df(spark, rows, SCHEMA), medium_dir
    )
    assert collect_sorted_rows(filtered_df, "text") == [(clean_text,)]


def test_handles_empty_corpus(spark, small_dir, tmp_path):
    data_dir = make_data_dir(tmp_path, small_dir, make_df(spark, [], SCHEMA))
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
