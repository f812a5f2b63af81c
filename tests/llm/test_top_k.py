import math

import numpy as np
import pytest

from ledgerloom.llm.queries import nearest_vectors
from ledgerloom.llm.statements import NEAREST_VECTORS_SQL
from ledgerloom.llm.top_k import (
    BLOCK_COMPONENTS,
    assign_to_grid,
    grid_shape,
    top_k_by_inner_product,
)
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import diff_tables, rows_of, sample_dir


def _make_vectors_df(spark, rows: list[tuple], element_type: str = "long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def _brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-math.sumprod(query, vector), n)
            for n, vector in candidates
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "scales",
    [[100] * 70, [1] * 3, [1000 * 0.8**n for n in range(64)], [10**8] * 20],
    ids=["even", "mostly ties", "pruned early", "beyond doubles"],
)
def test_top_k_matches_brute_force(spark, scales):
    values = np.random.default_rng(0).normal(size=(900, len(scales))) * scales
    rows = list(enumerate(values.astype(int).tolist()))
    queries_df = _make_vectors_df(spark, rows[::6])
    candidates_df = _make_vectors_df(spark, rows[::-1])
    top_k_df = top_k_by_inner_product(
        queries_df, candidates_df, 5, query_block=140, candidate_block=400
    )
    assert rows_of(top_k_df) == _brute_force_top_k(rows[::6], rows, 5)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (5, [1e30]),
    ]
    rows = [
        (0, [1.0, 2.0]),
        *invalid_rows,
        (None, [9.0]),
        (6, []),
        (7, [-0.5]),
        *[(8, [0.0, 1.0, 4.0])] * 2,
    ]
    vectors_df = with_conflicting_columns(_make_vectors_df(spark, rows, "float"))
    queries_df = _make_vectors_df(spark, [rows[0], rows[0], *invalid_rows], "float")
    assert rows_of(
        top_k_by_inner_product(queries_df, vectors_df, 9, candidate_block=2)
    ) == [
        (0, 1, 8, 2.0),
        (0, 2, 8, 2.0),
        (0, 3, 6, 0.0),
        (0, 4, 7, -0.5),
    ]
    assert rows_of(
        top_k_by_inner_product(queries_df, vectors_df, 1, skip_own=False)
    ) == [(0, 1, 0, 5.0)]


def test_duplicate_candidates_are_ranked_separately(spark):
    rows = [(1, [9]), *[(2, [5])] * 500, *((3, [n]) for n in range(-200, 7))]
    queries = [(0, [1]), (2, [1]), (4, [-1])]
    top_k_df = top_k_by_inner_product(
        _make_vectors_df(spark, queries), _make_vectors_df(spark, rows), 5
    )
    assert rows_of(top_k_df) == _brute_force_top_k(queries, rows, 5)


def test_duplicate_rows_ids_and_vectors_do_not_skew_blocks(spark):
    rows = [row for n in range(1000) for row in [(0, [0]), (1, [n]), (n + 2, [1])]]
    block_counts_df = (
        assign_to_grid(_make_vectors_df(spark, rows), 5, ("column", 10), ("row", 1))
        .groupBy("column")
        .count()
    )
    sizes = [size for _, size in rows_of(block_counts_df)]
    assert sum(sizes) == 2005 and max(sizes) < 260


def test_block_count_grows_with_vector_dimension(spark):
    def get_grid_shape(dimension: int) -> tuple[int, int]:
        embedding_expr = f"array_repeat(1L, if(id = 0, {dimension}, 1)) AS embedding"
        vectors_df = spark.range(10_000).selectExpr("id AS vec_id", embedding_expr)
        return grid_shape(vectors_df.filter("vec_id < 100"), vectors_df)

    assert get_grid_shape(64) == (1, spark.sparkContext.defaultParallelism)
    assert get_grid_shape(BLOCK_COMPONENTS // 10) == (10, 1000)


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = _make_vectors_df(spark, [(0, [1])])
    empty_df = _make_vectors_df(spark, [])
    assert top_k_by_inner_product(vectors_df, empty_df, 5).isEmpty()
    assert top_k_by_inner_product(empty_df, vectors_df, 5).isEmpty()


def test_nearest_vectors_matches_reference_sql(spark):
    expected = run_sql(NEAREST_VECTORS_SQL, sample_dir("sf0.1"), "embeddings")
    assert (
        diff_tables(nearest_vectors(spark, sample_dir("sf0.1")).toArrow(), expected)
        == ""
    )
