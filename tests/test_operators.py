"""Test the distributed operators against brute-force Python reference implementations."""

import random
import statistics
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerloom.operators.components import with_connected_component
from ledgerloom.operators.keys import (
    anti_join,
    first_per_key,
    with_group_aggregates,
    with_min_matching_id,
)
from ledgerloom.operators.numbering import (
    BLOCK_ROWS,
    with_group_row_number,
    with_global_exclusive_cumsum,
)
from ledgerloom.operators.outline import with_ancestors
from ledgerloom.operators.ranking import with_rank_and_median
from ledgerloom.operators.similarity import (
    find_candidate_pairs,
    find_similar_text_pairs,
    find_pairs_within_one_edit,
)
from tests.support import configured, rows_of


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would merge small inputs into one partition and hide bugs."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rng():
    return random.Random(5)


def test_first_per_key_preserves_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, None), (None, 4, "x"), (None, 3, "y")],
        ["k", "n", "v"],
    )
    assert rows_of(first_per_key(df, ["k"], ["n"])) == [(None, 3, "y"), ("a", 1, None)]


def test_joins_are_null_safe_and_duplicate_keys_do_not_fan_out(spark):
    lookup_df = spark.createDataFrame(
        [(7, "a"), (3, "a"), (5, None)], "id long, name string"
    )
    df = spark.createDataFrame([("a",), ("b",), (None,)], "name string")
    joined_df = with_min_matching_id(df, "found", lookup_df, name="name")
    assert rows_of(joined_df) == [(None, 5), ("a", 3), ("b", None)]
    assert rows_of(anti_join(df, lookup_df, ["name"])) == [("b",)]


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    df = spark.range(60_000, numPartitions=6).withColumn(
        "key", expr("if(id % 3 = 0, -1, id)")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, skew_join_conf):
        joined_df = with_group_aggregates(df, ["key"], lowest=F.min("id"))
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("at_most", [None, 500])
def test_global_exclusive_cumsum(spark, rng, at_most):
    rows = [
        (key, rng.randrange(9)) for key in rng.sample(range(-(10**12), 10**12), 500)
    ]
    df = spark.createDataFrame(rows, "key long, weight long")
    totals_df = with_global_exclusive_cumsum(
        df, "before", col("weight"), ["key"], at_most
    )
    prefix_sums = accumulate((weight for _, weight in sorted(rows)), initial=0)
    assert rows_of(totals_df) == [
        (*row, total) for row, total in zip(sorted(rows), prefix_sums)
    ]


def test_row_numbers_are_consecutive_across_blocks_and_gaps(spark, rng):
    positions = sorted(rng.sample(range(-3 * BLOCK_ROWS, 9 * BLOCK_ROWS), 200))
    df = spark.createDataFrame(
        [(group, pos) for pos in positions for group in "ab"], ["g", "at"]
    )
    expected = [
        (group, pos, n) for group in "ab" for n, pos in enumerate(positions, start=1)
    ]
    assert rows_of(with_group_row_number(df, "n", "g", "at")) == expected


def test_ranks_and_medians_with_ties(spark, rng):
    groups = {
        n: [float(rng.randrange(n)) for _ in range(n)] for n in (1, 2, 3, 4, 6, 300)
    }
    df = spark.createDataFrame(
        [(g, v) for g in groups for v in groups[g]], "g int, v double"
    )
    ranked_df = with_rank_and_median(df, ["g"], "v")
    assert rows_of(ranked_df, "g", "v", "group_size", "rows_below", "median") == sorted(
        (
            g,
            v,
            len(values),
            sum(other < v for other in values),
            statistics.median(values),
        )
        for g, values in groups.items()
        for v in values
    )


@pytest.mark.parametrize("gap", [1, BLOCK_ROWS // 7, 2 * BLOCK_ROWS])
def test_ancestors_of_interleaved_and_deep_outlines(spark, rng, gap):
    line_specs = [(rng.choice("ab"), rng.randrange(6)) for _ in range(300)]
    line_specs += [("deep", indent) for indent in [*range(70), 35, 36, 0]]
    lines = [
        (1, (n - 20) * gap, outline, indent)
        for n, (outline, indent) in enumerate(line_specs)
    ]

    def get_ancestors(index: int) -> list[int]:
        _, _, outline, indent = lines[index]
        candidates = [
            i for i in range(index) if lines[i][2] == outline and lines[i][3] < indent
        ]
        return (
            [*get_ancestors(candidates[-1]), lines[candidates[-1]][1]]
            if candidates
            else []
        )

    df = spark.createDataFrame(
        lines, "file_seq long, row_no long, outline string, indent int"
    )
    actual = rows_of(with_ancestors(df), "row_no", "ancestors.row_no")
    assert actual == [
        (line[1], get_ancestors(index)) for index, line in enumerate(lines)
    ]


def test_connected_components_of_long_chain_and_star_graphs(spark, rng):
    nodes = rng.sample(range(1000), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    isolated = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        (chain[0], chain[1]),
    ]
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node int")
    result_df = with_connected_component(
        nodes_df, "root", "node", spark.createDataFrame(edges, "a int, b int")
    )
    components = [chain, star, *([node] for node in isolated)]
    assert rows_of(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize("anchors", [40, 15])
def test_skewed_signature_is_tiled_without_losing_pairs(spark, anchors):
    rows = [(member, 1, member < anchors) for member in range(40)]
    rows += [(0, 2, True), (1, 2, True), (99, 3, True)]
    signatures_df = spark.createDataFrame(rows, ["member", "signature", "is_anchor"])
    expected = [pair for pair in combinations(range(40), 2) if min(pair) < anchors]
    assert rows_of(find_candidate_pairs(signatures_df, tile_side=6)) == expected


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_finds_all_pairs_within_one_edit(spark, rng):
    texts = sorted(
        {"".join(rng.choices("a가😀", k=rng.randrange(7))) for _ in range(150)}
    )
    pairs_df = find_pairs_within_one_edit(
        spark.createDataFrame([(t,) for t in texts], "text string"), "text"
    )
    expected = [pair for pair in combinations(texts, 2) if _edit_distance(*pair) <= 1]
    assert rows_of(pairs_df, "a.text", "b.text") == expected


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, rng, threshold):
    alphabet = [chr(code) for code in range(0xAC00, 0xAC20)] + ["😀"]
    texts = {"a", "aa", "aaa", "aba", "bab", "abab"}
    for length in [*range(2, 30), 47, 49, 95, 110, 200, 400]:
        variant = rng.choices(alphabet, k=length)
        for _ in range(12):
            pos = rng.randrange(len(variant) + 1)
            max_span = 1 + length // 15
            variant[pos : pos + rng.randint(0, max_span)] = rng.choices(
                alphabet, k=rng.randint(0, max_span)
            )
            texts.add("".join(variant))
    bigrams = {t: set(zip(t, t[1:])) for t in sorted(texts) if len(t) > 1}
    scored_pairs = [
        (a, b, len(bigrams[a] & bigrams[b]) / len(bigrams[a] | bigrams[b]))
        for a, b in combinations(bigrams, 2)
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    pairs_df = find_similar_text_pairs(df, "text", threshold)
    assert len(expected) > 150
    assert rows_of(pairs_df, "a.text", "b.text", "similarity") == expected


def test_rejects_threshold_that_could_miss_pairs(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_text_pairs(
            spark.createDataFrame([("a",)], "text string"), "text", 0.5
        )
