import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import log_bilinear
from ledgerloom.llm.lm_scoring import (
    MAX_HEAD_WORD_BYTES,
    HOT_KEY_THRESHOLD,
    score_documents,
    train_language_model,
)
from ledgerloom.llm.log_bilinear import (
    NUM_SYMBOLS,
    LogBilinear,
    build_contexts,
    initial_state,
)
from ledgerloom.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    ascii_lower,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of, sample_dir


def _tokenize(text: str | None) -> list[str]:
    return [*words_of(ascii_lower(text)), ""]


def _reference_unigram_scores(train_texts: list, texts: list) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in _tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                )
            ),
        )
        for tokens in map(_tokenize, texts)
    ]


def _reference_scatter_add(
    table: np.ndarray, rows: np.ndarray, vectors: np.ndarray
) -> None:
    np.add.at(table, rows.ravel(), vectors.reshape(rows.size, -1))


def test_network_learns_cyclic_sequence_and_stays_normalized():
    cycle = np.array([0, 1, 200, 3, 201, 5000])
    symbols = np.tile(cycle, 5000)
    network = LogBilinear(initial_state(0), np.bincount(symbols, minlength=NUM_SYMBOLS))
    contexts = build_contexts(symbols, np.array([0, len(symbols)]))
    assert np.exp(network.log_probabilities(contexts, symbols)) == pytest.approx(
        1 / 6, rel=1e-4
    )

    network.train(contexts, symbols, np.random.default_rng(0))
    assert np.exp(network.log_probabilities(contexts, symbols).mean()) > 0.9
    log_probs = network.log_probabilities(
        np.tile(contexts[7], (NUM_SYMBOLS, 1)), np.arange(NUM_SYMBOLS)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, rel=1e-4)


def test_trained_weights_match_reference_scatter_add(monkeypatch):
    symbols = np.random.default_rng(0).zipf(1.2, 5000) % NUM_SYMBOLS
    contexts = build_contexts(symbols, np.array([0, len(symbols)]))

    def train_weights() -> np.ndarray:
        network = LogBilinear(
            initial_state(0), np.bincount(symbols, minlength=NUM_SYMBOLS)
        )
        network.train(contexts, symbols, np.random.default_rng(0))
        return network.state

    actual = train_weights()
    monkeypatch.setattr(log_bilinear, "_add_rows", _reference_scatter_add)
    assert np.array_equal(actual, train_weights())


@pytest.mark.parametrize("spread", [0.3, 3])
def test_probabilities_sum_to_one_even_when_scores_overflow(spread):
    state = (
        np.random.default_rng(0)
        .normal(0, spread, len(initial_state(0)))
        .astype(np.float32)
    )
    network = LogBilinear(state, np.arange(NUM_SYMBOLS))
    log_probs = network.log_probabilities(
        np.tile([1, 2, 3], (NUM_SYMBOLS, 1)), np.arange(NUM_SYMBOLS)
    )
    assert np.isfinite(log_probs).all() and np.exp(log_probs).sum() == pytest.approx(
        1, rel=1e-3
    )


def test_contexts_do_not_cross_document_boundaries():
    contexts = build_contexts(np.array([7, 8, 9]), np.array([0, 2, 3]))
    assert contexts[:, :2].tolist() == [
        [NUM_SYMBOLS, NUM_SYMBOLS],
        [7, NUM_SYMBOLS],
        [NUM_SYMBOLS, NUM_SYMBOLS],
    ]


@pytest.mark.parametrize("head_words", [0, 2, 1000])
def test_counts_are_exact_for_any_broadcast_vocabulary_size(spark, head_words):
    texts = [*EDGE_CASE_TEXTS, "never seen words a", "A long text " * 30_000]
    model = train_language_model(make_corpus(spark, EDGE_CASE_TEXTS), head_words)
    scores_df = score_documents(
        with_conflicting_columns(make_corpus(spark, texts)), model
    )
    rows = rows_of(scores_df)
    assert [row[1:4] for row in rows] == _reference_unigram_scores(
        EDGE_CASE_TEXTS, texts
    )
    assert all(-math.inf < row[4] < 0 for row in rows)


def test_counts_are_exact_for_hot_keys_outside_broadcast_vocabulary(spark):
    oversized_word = "x" * (MAX_HEAD_WORD_BYTES + 1)
    train_texts = [f"often often often seldom {oversized_word} {oversized_word}"]
    skewed_texts = [
        f"{oversized_word} seldom unseen often " * HOT_KEY_THRESHOLD + f"word{i}"
        for i in range(300)
    ]
    unskewed_rows = [
        {"doc_id": len(skewed_texts), "text": f"{oversized_word} seldom unseen"}
    ]
    model = train_language_model(make_corpus(spark, train_texts), head_words=1)
    scores_df = score_documents(
        make_corpus(spark, skewed_texts).union(make_corpus(spark, unskewed_rows)), model
    )
    expected = _reference_unigram_scores(
        train_texts, [*skewed_texts, unskewed_rows[0]["text"]]
    )
    assert [row[1:4] for row in rows_of(scores_df)] == expected


def test_duplicate_rows_and_null_ids_are_each_scored(spark):
    documents_df = make_corpus(
        spark, [{"doc_id": doc_id, "text": "rare words"} for doc_id in (1, 1, None)]
    )
    rows = rows_of(
        score_documents(documents_df, train_language_model(documents_df, head_words=0))
    )
    assert [row[:3] for row in rows] == [(None, 3, 3), (1, 3, 3), (1, 3, 3)]


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    model = train_language_model(make_corpus(spark, []))
    assert score_documents(make_corpus(spark, []), model).isEmpty()
    assert rows_of(score_documents(make_corpus(spark, ["a b"]), model))[0][:4] == (
        0,
        3,
        0,
        0.0,
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts_by_id = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    train_texts = [
        text
        for doc_id, text in texts_by_id.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    rows = (
        language_model_scores(spark, sample_dir("sf0.01")).orderBy("doc_id").collect()
    )
    expected = _reference_unigram_scores(
        train_texts, [texts_by_id[doc_id] for doc_id in sorted(texts_by_id)]
    )
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == expected
    assert {row.train_tokens for row in rows} == {
        sum(len(_tokenize(text)) for text in train_texts)
    }

    held_out = [row for row in rows if row.held_out]
    assert len(held_out) == len(texts_by_id) - len(train_texts)
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2
