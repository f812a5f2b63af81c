"""Tests for URL filtering. All sites and labels are synthetic."""

import random

import pytest

from ledgerloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_classifier,
)
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import rows_of

RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "com", "/de/"),
]


def _generate_labelled_urls(seed: int) -> list[tuple[str, str]]:
    words = iter(random_text(random.Random(seed), 600).split())
    templates = {
        "https://{}.example.net/{}": ALLOW,
        "http://{}-casino.example.net/{}": BLOCK,
        "https://{}.example.net/free-pills/{}": BLOCK,
    }
    return [
        (template.format(next(words), next(words)), verdict)
        for _ in range(100)
        for template, verdict in templates.items()
    ]


def _make_pages_df(spark, urls: list):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        *_generate_labelled_urls(0),
        (None, ALLOW),
        ("http://x", None),
        ("http://x", "maybe"),
    ]
    return train_url_classifier(
        spark.createDataFrame(rows, "url string, verdict string")
    )


def test_classifier_generalizes_to_unseen_hosts_and_paths(spark, weights):
    urls, verdicts = zip(*_generate_labelled_urls(1))
    predictions = rows_of(
        classify_urls(_make_pages_df(spark, urls), weights), "page_id", "verdict"
    )
    assert predictions == list(enumerate(verdicts))


def test_parses_urls_and_applies_longest_matching_rule(spark, weights):
    cases = {
        None: ("", "", None),
        "example.org/es/": ("", "", None),
        "://": ("", "", None),
        "http://Example.ORG": ("example.org", "", None),
        "http://org/": ("org", "/", "org/"),
        "http://a.example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/"),
        "http://a.example.org/ES/1": ("a.example.org", "/ES/1", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://borg/": ("borg", "/", None),
        "x://É.com:80/de/": ("É.com:80", "/de/", None),
        "x://a.com?/de/": ("a.com", "", None),
        "a\n://b.com/de/\nc://d#e": ("b.com", "/de/\nc://d", "com/de/"),
        "x://h/" + "😀" * 200_000: ("h", "/" + "😀" * 200_000, None),
    }
    classified_df = classify_urls(
        with_conflicting_columns(_make_pages_df(spark, cases)), weights, RULES
    )
    assert [row[1:4] for row in rows_of(classified_df)] == list(cases.values())


def test_rule_overrides_classifier(spark, weights):
    urls = ["http://ab-casino.example.org/free-pills/", "https://ab.example.com/de/"]
    rows = rows_of(
        classify_urls(_make_pages_df(spark, urls), weights, RULES),
        "page_id",
        "verdict",
        "score",
    )
    assert [(verdict, score > 0.5) for _, verdict, score in rows] == [
        (ALLOW, True),
        (BLOCK, False),
    ]


def test_handles_empty_inputs_and_duplicate_rows(spark):
    untrained_weights = train_url_classifier(
        spark.createDataFrame([], "url string, verdict string")
    )
    assert classify_urls(_make_pages_df(spark, []), untrained_weights).isEmpty()
    pages_df = spark.createDataFrame([(None, "x://a")] * 2, "page_id long, url string")
    assert (
        rows_of(classify_urls(pages_df, untrained_weights))
        == [(None, "a", "", None, ALLOW, 0.5)] * 2
    )
