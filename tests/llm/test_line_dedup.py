import random
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.bloom import build_duplicate_filter
from ledgerloom.llm.line_dedup import LineRules, deduplicate_lines, drop_shared_lines
from ledgerloom.llm.queries import shared_line_removal
from ledgerloom.llm.statements import SHARED_LINE_REMOVAL_SQL
from ledgerloom.llm.words import mix_bits
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    ascii_lower,
    run_sql,
    with_conflicting_columns,
)
from tests.support import diff_tables, rows_of, sample_dir


def _dedup_key(line: str) -> str:
    return ascii_lower(line).strip(" \t\n\x0b\x0c\r")


def _brute_force_dedup(texts: list, rules: LineRules) -> list[tuple]:
    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_frequency = Counter(
        key for lines in lines_by_doc for key in set(map(_dedup_key, lines)) if key
    )
    seen_keys, rows = set(), []
    for doc_id, lines in enumerate(lines_by_doc):
        retained_lines = []
        for line in lines:
            key = _dedup_key(line)
            if doc_frequency[key] < rules.min_documents or (
                rules.keep_first and key not in seen_keys
            ):
                retained_lines.append(line)
            seen_keys.add(key)
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("max_bytes", "false_share"), [(1 << 20, 0.01), (1 << 13, 0.1)]
)
def test_bloom_filter_flags_all_duplicates_with_few_false_positives(
    spark, max_bytes, false_share
):
    df = (
        spark.range(0, 50_000, 1, 4)
        .union(spark.range(1000))
        .union(spark.range(0, 2, 1, 1))
    )
    duplicate_filter = build_duplicate_filter(
        df, lambda batch: mix_bits(batch["id"].to_numpy()), 51_000, max_bytes
    )
    is_candidate = duplicate_filter.may_hold(mix_bits(np.arange(50_000)))
    assert len(duplicate_filter.bits) <= max_bytes
    assert is_candidate[:1000].all() and is_candidate[1000:].mean() < false_share


@pytest.mark.parametrize(
    "rules",
    [
        LineRules(),
        LineRules(2, keep_first=True),
        LineRules(3, max_filter_bytes=1, max_broadcast_keys=0),
    ],
    ids=["usual", "keep first", "nothing fits a broadcast"],
)
def test_line_dedup_matches_brute_force(spark, rules):
    rng = random.Random(0)

    def generate_line() -> str:
        body = rng.choice(
            ["Menu", "MENU", "É", "é", "", f"line {int(rng.paretovariate(0.4))}"]
        )
        return rng.choice(["", " ", "\t", "\u00a0"]) + body + rng.choice(["", "", "\r"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(8))) for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, "only here\n" * 20, "menu\nmine\n" * 100_000]
    deduplicated_df = deduplicate_lines(
        with_conflicting_columns(make_corpus(spark, texts)), rules
    )
    assert rows_of(deduplicated_df) == _brute_force_dedup(texts, rules)


@pytest.mark.parametrize("keys", [0, 9], ids=["joined", "looked up"])
def test_line_dedup_preserves_columns_and_drops_emptied_documents(spark, keys):
    rows = [
        (3, "own\nad"),
        (3, "ad\nother"),
        (4, "ad\n "),
        (5, None),
        *[(None, "x\nad\nad")] * 2,
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    deduplicated_df = drop_shared_lines(
        documents_df, LineRules(5, keep_first=True, max_broadcast_keys=keys)
    )
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        *[(None, "x\nad")] * 2,
        (3, "other"),
        (3, "own"),
        (5, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    expected = run_sql(SHARED_LINE_REMOVAL_SQL, sample_dir("sf0.01"))
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert (
        diff_tables(
            shared_line_removal(spark, sample_dir("sf0.01")).toArrow(), expected
        )
        == ""
    )
