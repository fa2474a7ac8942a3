"""Test the quality classifier's gradients, text coverage and held-out accuracy."""

from dataclasses import fields

import numpy as np
import pytest

from kinfold.llm import byte_cnn, quality, queries
from kinfold.llm.byte_cnn import ByteCnn
from kinfold.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    collect_sorted_rows,
)


def corrupted_text(seed, num_words):
    """Generate random text with noise characters inserted between words."""
    return random_prose(seed, num_words).replace(" ", "### ")


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{random_prose(n, 60)} {'' if n % 2 else corrupted_text(n, 30)}")
        for n in range(40)
    ]
    label_rows = [(n, n % 2) for n in range(40)]
    label_rows += [(1, 1), (1, 0), (2, None), (None, 0), (777, 0), (50, 1)]
    corpus_df = documents(spark, [*rows, rows[0], (None, "x"), (50, None)])
    return quality.fit_quality_model(corpus_df, labels(spark, label_rows), steps=60)


def test_held_out_accuracy(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir)
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label, min_accuracy in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_accuracy
        )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    corpus_df = documents(spark, [(n, random_prose(n, 9)) for n in range(40)])
    corpus_df.selectExpr(
        "doc_id", f"INT(NOT {queries.HOLDOUT_CONDITION}) AS quality"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    model = queries.train_quality_model(spark, str(tmp_path))
    assert set(
        collect_sorted_rows(quality.score_quality(corpus_df, model), "score")
    ) == {(1.0,)}


def test_corrupted_suffix_lowers_score_of_long_text(spark, model):
    long_text = random_prose(99, 100_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} {corrupted_text(1, 30)}"),
        (3, corrupted_text(2, 90)),
    ]
    scores = dict(
        collect_sorted_rows(
            quality.score_quality(documents(spark, rows), model), "doc_id", "score"
        )
    )
    assert scores[1] > max(scores[2], 0.7) > scores[3]


@pytest.mark.parametrize(("options", "taken"), [({}, 6), ({"sample_bytes": 70_000}, 3)])
def test_sampled_training_documents_are_not_truncated(
    spark, monkeypatch, options, taken
):
    monkeypatch.setattr(byte_cnn, "train", lambda texts, *_: texts)
    texts = [
        random_prose(n, 5_000).encode("ascii", "ignore")[:20_000] for n in range(6)
    ]
    corpus_df = documents(spark, enumerate(text.decode() for text in texts))
    labels_df = labels(spark, [(n, n % 2) for n in range(6)])

    def decode_chunks(chunks):
        symbols = np.append(chunks[0], chunks[1:, byte_cnn.OVERLAP_BYTES :])
        return symbols[:20_000].astype(np.uint8).tobytes()

    training_texts = set(
        map(decode_chunks, quality.fit_quality_model(corpus_df, labels_df, **options))
    )
    assert len(training_texts) == taken and training_texts <= set(texts)


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (9, corrupted_text(1, 50)),
    ]
    corpus_df = documents(spark, rows)
    scored_rows = quality.score_quality(corpus_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    assert (scores[0], scores[None]) == (scores[1], scores[3])
    filtered_df = quality.remove_low_quality(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert filtered_df.count() == sum(row.predicted for row in scored_rows) < len(rows)


@pytest.mark.parametrize(
    ("votes", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_missing_label_class_gives_constant_score(spark, votes, score):
    corpus_df = documents(spark, [(1, "some text")])
    model = quality.fit_quality_model(corpus_df, labels(spark, votes))
    assert collect_sorted_rows(quality.score_quality(corpus_df, model), "score") == [
        (score,)
    ]
    assert quality.score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("length", [0, 1, 256, 257, 488, 489, 5_000])
def test_chunks_overlap_and_cover_full_text(length):
    _, starts, stops = byte_cnn.compute_chunk_bounds(np.array([0, length]))
    assert (starts[0], stops[-1]) == (0, length)
    assert (stops[:-1] - starts[1:] == byte_cnn.OVERLAP_BYTES).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn.untrained(rng)
    network.weights[:] = rng.normal(0, 0.5, network.weights.shape)
    data = np.frombuffer(f"{random_prose(1, 80)} {'echo ' * 9}".encode(), np.uint8)
    offsets = np.array([0, 300, len(data)])
    targets = np.array([1, 0])
    text_indices, starts, stops = byte_cnn.compute_chunk_bounds(offsets)
    symbols = byte_cnn.encode_chunks(data, starts, stops)
    gradients = network.gradients(
        [symbols[text_indices == 0], symbols[text_indices == 1]], targets
    )

    def compute_loss():
        return -np.log(abs(1 - targets - network.score(data, offsets))).mean()

    for field, gradient in zip(fields(network), gradients, strict=True):
        params = getattr(network, field.name)
        step = 2e-4 * gradient / np.linalg.norm(gradient)
        baseline_loss = compute_loss()
        params += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=0.05
        ), field.name
        params -= step
