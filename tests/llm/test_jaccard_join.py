import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import jaccard_join, signature_tree
from ledgerloom.llm.jaccard_join import (
    JaccardRules,
    find_similar_groups,
    find_similar_pairs,
    drop_near_duplicates,
)
from ledgerloom.llm.queries import near_duplicate_groups
from ledgerloom.llm.shingles import ShingleSets
from ledgerloom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    ascii_lower,
    random_text,
    run_sql,
    with_conflicting_columns,
    words_of,
)
from tests.support import diff_tables, rows_of, sample_dir


def _shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def _similar_pairs(
    shingle_sets: list[set], threshold: Fraction
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def _components(shingle_sets: list[set], threshold: Fraction) -> list[int]:
    labels = list(range(len(shingle_sets)))
    for left, right in _similar_pairs(shingle_sets, threshold):
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def _generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by slightly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [random_text(rng, num_words) for num_words in (3, 9, 25, 60, 120)]
    while len(texts) < count:
        words = rng.choice(texts).split()
        start = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[start : start + rng.randrange(4)] = random_text(
            rng, rng.randrange(4)
        ).split()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", list(map(Fraction, ["1/3", "4/5", "9/10", "1"])))
def test_similar_sets_share_a_prefix_key(threshold):
    texts = _generate_near_duplicates(0, 300)
    key_lists = ShingleSets.of_texts(pa.array(texts), 2).keys(threshold)
    prefix_keys = [set() for _ in texts]
    for text_index, prefix_length, keys in zip(
        key_lists.owners,
        key_lists.needed,
        np.split(key_lists.values, key_lists.offsets[1:-1]),
    ):
        prefix_keys[text_index] |= set(np.sort(keys)[:prefix_length].tolist())
    pairs = _similar_pairs([_shingles(text, 2) for text in texts], threshold)
    assert pairs and all(
        prefix_keys[left] & prefix_keys[right] for left, right in pairs
    )


@pytest.mark.parametrize("bits_per_token", [0.1, 8])
def test_signature_tree_matches_brute_force_at_any_bitmap_width(
    monkeypatch, bits_per_token
):
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", bits_per_token)
    texts = [text for text in _generate_near_duplicates(1, 300) if text]
    shingle_sets = ShingleSets.of_texts(pa.array(texts), 3)
    tokens = np.split(shingle_sets.hashes, shingle_sets.offsets[1:-1])
    threshold = Fraction(9, 10)
    labels = signature_tree.find_connected_components(
        tokens, np.arange(len(texts)), threshold
    )
    assert labels.tolist() == _components(
        [_shingles(text, 3) for text in texts], threshold
    )


def test_signature_tree_compares_near_duplicates_once_and_prunes_dissimilar_sets(
    monkeypatch,
):
    comparisons = []
    monkeypatch.setattr(
        signature_tree, "_overlap", lambda *pair: comparisons.append(pair) or 100
    )
    token_sets = [
        np.append(np.arange(100) + 100 * (i % 2), 1000 + i) for i in range(2000)
    ]
    labels = signature_tree.find_connected_components(
        token_sets, np.arange(2000), Fraction(9, 10)
    )
    assert labels.tolist() == [0, 1] * 1000
    assert len(comparisons) == 1998


@pytest.mark.parametrize(
    "rules",
    [
        JaccardRules(),
        JaccardRules(3, 0.9, block_shingles=200, block_sets=4),
        JaccardRules(1, 0.85, block_shingles=1000, block_sets=8, common_keys=0),
    ],
    ids=["usual", "tiny blocks", "nothing broadcast"],
)
def test_groups_match_brute_force(spark, rules):
    texts = [*_generate_near_duplicates(2, 300), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    shingle_sets = [_shingles(text, rules.words) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            _components(shingle_sets, rules.threshold),
        )
    )
    assert rows_of(find_similar_groups(make_corpus(spark, texts), rules)) == expected


def test_near_duplicates_in_unbridged_blocks_form_one_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BRIDGE_EVERY", 1 << 40)
    body = random_text(random.Random(4), 100)
    texts = [f"{body} {i // 2}" for i in range(80)]
    rows = [*texts, {"doc_id": None, "text": texts[0]}]
    groups_df = find_similar_groups(
        make_corpus(spark, rows), JaccardRules(block_shingles=500)
    )
    assert rows_of(groups_df, "doc_id", "component_id") == [
        (None, None),
        *((doc_id, 0) for doc_id in range(80)),
    ]


def test_pairs_include_all_similar_distinct_sets_and_one_pair_per_exact_duplicate(
    spark,
):
    texts = [*_generate_near_duplicates(3, 150), *EDGE_CASE_TEXTS]
    rules = JaccardRules(block_shingles=1000)
    shingle_sets = [_shingles(text, rules.words) for text in texts]
    expected = [
        (
            right,
            left,
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in _similar_pairs(shingle_sets, rules.threshold)
        if shingle_sets.index(shingle_sets[left]) == left
        and shingle_sets.index(shingle_sets[right]) in (left, right)
    ]
    assert rows_of(find_similar_pairs(make_corpus(spark, texts), rules)) == sorted(
        expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_range_text(start: int, end: int) -> str:
        return " ".join(map(str, range(start, end)))

    texts = [
        make_range_text(0, 300_000),
        make_range_text(0, 270_000),
        make_range_text(30_001, 300_000),
    ]
    groups_df = find_similar_groups(make_corpus(spark, texts), JaccardRules(1, 0.9))
    assert rows_of(groups_df) == [(0, 300_000, 0), (1, 270_000, 0), (2, 269_999, 2)]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (4, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (5, None),
        (6, None),
        (4, "c"),
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (2, "A  b"),
        (5, None),
        (6, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    expected = run_sql(NEAR_DUPLICATE_GROUPS_SQL, sample_dir("sf0.01"))
    assert expected["component_id"] != expected["doc_id"]
    assert (
        diff_tables(
            near_duplicate_groups(spark, sample_dir("sf0.01")).toArrow(), expected
        )
        == ""
    )
