import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import create_map

from ledgerloom.llm.mixing import (
    compute_damped_weights,
    mix_sources,
    build_mixing_schedule,
    to_integer_shares,
)
from ledgerloom.llm.pfair import Shares, build_pfair_schedule
from ledgerloom.sources.parquet import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import configured, rows_of


def _make_source_rows(row_counts: dict) -> list[dict]:
    return [
        {"source": source} for source, count in row_counts.items() for _ in range(count)
    ]


def _max_share_deviation(schedule: list, weights: dict) -> Fraction:
    """Return the maximum deviation of any source from its target slot count over all prefixes."""
    total_weight = sum(weights.values())
    allocated = Counter()
    max_lag = Fraction(0)
    for num_slots, source in enumerate(schedule, start=1):
        allocated[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(allocated[s] - Fraction(w * num_slots, total_weight))
                for s, w in weights.items()
            ),
        )
    return max_lag


def _schedule_sequentially(shares: list[int], num_slots: int) -> list[int]:
    """Build a reference earliest-deadline-first schedule in a single sequential pass."""
    weights = {
        i: Fraction(share, sum(shares)) for i, share in enumerate(shares) if share
    }
    allocated, schedule = Counter(), []
    for slot in range(num_slots):
        released = [i for i in weights if math.floor(allocated[i] / weights[i]) <= slot]
        schedule.append(
            min(released, key=lambda i: math.ceil((allocated[i] + 1) / weights[i]))
        )
        allocated[schedule[-1]] += 1
    return schedule


def _schedule_in_chunks(
    spark, shares: list[int], num_slots: int, stretch: int
) -> list[int]:
    schedule_df = build_pfair_schedule(spark, Shares(shares), num_slots, stretch)
    return [source_index for _, source_index in rows_of(schedule_df, "slot", "number")]


@pytest.mark.parametrize("seed", range(20))
def test_share_deviation_stays_below_one_block(spark, seed):
    rng = random.Random(seed)
    shares = [rng.choice([0, 1, 1, 2, 7, 50]) for _ in range(rng.randint(1, 12))]
    schedule = _schedule_in_chunks(spark, shares, 2 * sum(shares), stretch=seed + 1)
    assert schedule == _schedule_sequentially(shares, 2 * sum(shares))
    assert _max_share_deviation(schedule, dict(enumerate(shares))) < 1


def test_pending_blocks_carry_across_chunks_in_non_repeating_schedule(spark):
    shares = to_integer_shares(
        [1 / 3, math.pi / 10, 0.21, 0.0173, 0.004, 0.0007, 1e-9, 1e-30]
    )
    schedule = _schedule_in_chunks(spark, shares, 4000, stretch=23)
    assert schedule == _schedule_sequentially(shares, 4000)
    assert _max_share_deviation(schedule, dict(enumerate(shares))) < 1


def test_source_with_one_in_a_million_share_is_scheduled(spark):
    shares = [700_001, 299_998, 1]
    schedule_df = build_pfair_schedule(spark, Shares(shares), sum(shares))
    in_window_df = schedule_df.filter("release <= slot AND slot < deadline")
    assert rows_of(in_window_df.groupBy("number").count()) == list(enumerate(shares))


def test_weights_reduce_to_smallest_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_shares([]) == []
    assert to_integer_shares([10**9, 10**9, 1]) == [10**9, 10**9, 1]
    with pytest.raises(ValueError):
        to_integer_shares([1, -1])


def test_blocks_are_scheduled_within_windows_until_a_source_is_exhausted(spark):
    weights = {"web": 5, "books": 3, None: 2}
    documents_df = make_corpus(
        spark, _make_source_rows({"web": 400, "books": 90, None: 100, "unwanted": 5})
    )
    rows = build_mixing_schedule(
        documents_df, weights | {"absent": 9}, block_rows=3
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(595))
    assert all((row.weight is None) == (row.source == "unwanted") for row in rows)
    assert all(
        (row.slot is not None) == (row.position is not None) == row.selected
        for row in rows
    )

    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected_rows] == list(range(303))
    assert Counter(row.source for row in selected_rows) == {
        "web": 153,
        "books": 90,
        None: 60,
    }
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    assert _max_share_deviation([row.source for row in selected_rows[::3]], weights) < 1


def test_small_source_is_repeated_once_per_epoch(spark):
    documents_df = make_corpus(spark, _make_source_rows({"large": 100, "small": 10}))
    mixed_rows = mix_sources(
        documents_df, {"large": 1, "small": 1}, block_rows=1, epochs=3
    ).collect()
    assert [row.source for row in mixed_rows] == ["large", "small"] * 30 + ["large"]
    assert Counter(Counter(row.doc_id for row in mixed_rows).values()) == {1: 31, 3: 10}


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    def collect_schedule(num_partitions: int, seed: int) -> list[tuple]:
        documents_df = make_corpus(
            spark, _make_source_rows({"a": 40, "b": 30}), num_partitions
        )
        return rows_of(build_mixing_schedule(documents_df, {"a": 1, "b": 1}, seed=seed))

    assert (
        collect_schedule(1, seed=0)
        == collect_schedule(7, seed=0)
        != collect_schedule(1, seed=1)
    )


def test_damping_downsamples_only_the_large_source(spark):
    documents_df = make_corpus(
        spark, _make_source_rows({"hot": 400, "a": 40, "b": 39, "tiny": 1})
    )
    weights = compute_damped_weights(documents_df)
    source_counts = Counter(
        row.source for row in mix_sources(documents_df, weights).collect()
    )
    assert (source_counts["a"], source_counts["b"], source_counts["tiny"]) == (
        40,
        39,
        1,
    )
    assert 210 <= source_counts["hot"] <= 235


def test_mixing_preserves_edge_case_rows_and_columns(spark):
    rows = [
        {"doc_id": doc_id, "text": text}
        for text in EDGE_CASE_TEXTS
        for doc_id in (1, 1, None)
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    mixed_df = mix_sources(documents_df, {"web": 1})
    assert mixed_df.columns == documents_df.columns
    assert rows_of(mixed_df) == rows_of(documents_df)


def test_mixing_preserves_rows_differing_only_in_metadata_columns(spark):
    documents_df = make_corpus(
        spark, [{"doc_id": 1, "text": "same", "lang": lang} for lang in ("de", "en")]
    )
    mixed_df = mix_sources(
        documents_df.withColumn("tags", create_map("lang", "text")), {"web": 1}
    )
    assert rows_of(mixed_df, "lang") == [("de",), ("en",)]


def test_texts_are_shuffled_once_for_join_and_once_for_sort(spark, capsys):
    documents_df = materialize(make_corpus(spark, ["a", "b"]))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mix_sources(documents_df, {"web": 1}).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange hash"), plan.count("Exchange range")) == (2, 1)


def test_empty_input_or_weights_select_no_rows(spark):
    empty_df = make_corpus(spark, [])
    assert build_mixing_schedule(empty_df, compute_damped_weights(empty_df)).isEmpty()
    assert mix_sources(make_corpus(spark, ["a"]), {}).isEmpty()
