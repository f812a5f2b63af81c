import random
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import robust_distance
from ledgerloom.llm.quality_rules import evaluate_quality, filter_by_quality
from ledgerloom.llm.queries import quality_verdicts
from ledgerloom.llm.robust_distance import chi_square_cdf, chi_square_quantile
from ledgerloom.operators.salting import salt
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of, sample_dir

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _reference_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        repeated_words,
        len(words) < 50 or 100 * repeated_words > 50 * len(words),
    )


def _reference_mcd_distances(points: np.ndarray, min_std: float) -> np.ndarray:
    support_fraction = robust_distance.SUPPORT_FRACTION
    n_features = points.shape[1]
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )
    distances = ((points - np.median(points, axis=0)) ** 2).sum(axis=1)
    for fraction in [0.5] + [support_fraction] * 30:
        inliers = points[np.argsort(distances)[: int(fraction * len(points))]]
        covariance = consistency_factor * np.cov(
            inliers.T, bias=True
        ) + min_std**2 * np.eye(n_features)
        centred = points - inliers.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
    return distances


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_metrics_are_exact_despite_hash_collisions(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#A \n\r", k=rng.randrange(60))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        " ".join(map(str, range(250_000))),
    ]
    evaluated_df = evaluate_quality(with_conflicting_columns(make_corpus(spark, texts)))
    expected = [(n, *_reference_metrics(text)) for n, text in enumerate(texts)]
    assert rows_of(evaluated_df, "doc_id", *METRIC_COLUMNS) == expected


def test_distances_match_numpy_and_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(1600, 3)) @ [[1, 1, 0], [0, 0.3, 0.5], [0, 0, 1]]
    points = np.vstack([inliers, rng.normal([2, -2, 0], 0.1, (400, 3))])
    rows = [(n, 0, *point) for n, point in enumerate(points.tolist())]
    df = spark.createDataFrame(
        rows, "content long, cohort int, x double, y double, z double"
    )
    min_stds = dict.fromkeys("xyz", 0.01)
    distances_df = robust_distance.with_robust_distance(
        df.select("*", salt("content")), min_stds
    )
    actual = np.sqrt(
        [squared for _, squared in rows_of(distances_df, "content", "squared_distance")]
    )
    assert actual == pytest.approx(
        np.sqrt(_reference_mcd_distances(points, 0.01)), rel=0.05, abs=0.05
    )
    assert actual[1600:].min() > 2 * actual[:1600].max()


def test_detects_outliers_per_source_with_corpus_fallback_for_small_sources(spark):
    rng = random.Random(0)

    def make_markup_text() -> str:
        return random_text(rng, 100).replace(" ", "# ")

    inliers = [random_text(rng, 100) for _ in range(1000)]
    markup = [{"text": make_markup_text(), "source": "markup"} for _ in range(250)]
    small_cohort_docs = [
        {"text": inliers[0], "lang": None, "source": None},
        {"text": inliers[1], "lang": "x"},
    ]
    # The duplicates outnumber the other documents in their source and must not skew its baseline.
    outliers = [
        *[make_markup_text()] * 1500,
        random_text(rng, 100).upper(),
        {"text": make_markup_text(), "source": None},
    ]
    filtered_df = filter_by_quality(
        make_corpus(spark, [*inliers, *markup, *small_cohort_docs, *outliers])
    )
    assert rows_of(filtered_df, "doc_id") == [(n,) for n in range(1252)]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    text = random_text(random.Random(0), 60)
    rows = [{"doc_id": n, "text": text} for n in (7, 7, None)]
    documents_df = with_conflicting_columns(
        make_corpus(spark, [*rows, *EDGE_CASE_TEXTS])
    )
    filtered_df = filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert rows_of(filtered_df, "doc_id", "kept") == [
        (None, "mine"),
        (7, "mine"),
        (7, "mine"),
    ]


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_handles_corpus_with_no_documents_to_fit(spark, texts):
    assert rows_of(evaluate_quality(make_corpus(spark, texts)), "kept") == [
        (False,)
    ] * len(texts)


def test_sample_verdicts_match_reference_metrics_and_labels(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    rows = quality_verdicts(spark, sample_dir("sf0.01")).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        n: _reference_metrics(text) for n, text in texts.items()
    }
    labelled_rows = [
        row for row in rows if not row.base_failed and row.doc_id in labels
    ]
    assert {(labels[row.doc_id], row.kept) for row in labelled_rows} == {
        (0, False),
        (1, True),
    }
