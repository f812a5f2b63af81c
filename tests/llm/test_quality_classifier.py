import random
import statistics

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.logistic import FtrlConfig
from ledgerloom.llm.quality_classifier import (
    score_quality,
    train_quality_classifier,
    extract_word_features,
)
from ledgerloom.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows_of, sample_dir


def _labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, label int")


def _make_word_order_texts(count: int) -> list[str]:
    """Generate texts where only the order of two words distinguishes odd indices from even ones."""
    rng = random.Random(0)
    return [
        f"{random_text(rng, 4)} {'red wine' if i % 2 else 'wine red'}"
        for i in range(count)
    ]


def test_features_have_unit_norm_and_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batched = extract_word_features(pa.array(texts))
    for text, features in zip(texts, np.split(batched.features, batched.offsets[1:-1])):
        unbatched = extract_word_features(pa.array([text]))
        assert unbatched.features.tolist() == features.tolist()
        assert (unbatched.values**2).sum() == pytest.approx(
            1 if len(features) else 0, rel=1e-5
        )


def test_classifier_learns_word_order_across_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.logistic.SHARD_EXAMPLES", 50)
    documents_df = make_corpus(spark, _make_word_order_texts(300))
    weights = train_quality_classifier(
        documents_df, _labels(spark, [(doc_id, doc_id % 2) for doc_id in range(200)])
    )
    scores = rows_of(score_quality(documents_df, weights))
    assert all(round(score) == doc_id % 2 for doc_id, score in scores[200:])


def test_weights_are_unaffected_by_invalid_labels_and_partitioning(spark):
    texts = _make_word_order_texts(40)
    labels = [(doc_id, doc_id % 2) for doc_id in range(30)]
    invalid_labels = [(None, 1), (31, None), (32, 7), (999, 0), (0, 0), (2, 1)]
    config = FtrlConfig(epochs=1)
    expected = train_quality_classifier(
        make_corpus(spark, texts, 1), _labels(spark, labels), 20, config
    )
    documents_df = with_conflicting_columns(make_corpus(spark, texts, 5))
    actual = train_quality_classifier(
        documents_df, _labels(spark, invalid_labels + labels), 20, config
    )
    assert expected.any() and np.array_equal(expected, actual)


def test_all_scores_are_one_half_without_training_labels(spark):
    rows = [*EDGE_CASE_TEXTS, {"doc_id": None}, {"doc_id": 0}, "long " * 500_000]
    weights = train_quality_classifier(make_corpus(spark, []), _labels(spark, []))
    assert rows_of(score_quality(make_corpus(spark, rows), weights), "score") == [
        (0.5,)
    ] * len(rows)
    assert score_quality(make_corpus(spark, []), weights).isEmpty()


def test_classifier_predicts_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = quality_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert statistics.mean(row.predicted == label for row in class_rows) > 0.9
