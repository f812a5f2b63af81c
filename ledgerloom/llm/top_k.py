"""Exact top-k maximum inner product search, using branch-and-bound over dimension blocks.

See de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Scores are
accumulated one block of dimensions at a time. The remaining contribution is bounded by the product
of the two residual norms, so pairs that cannot beat a query's k-th best score are pruned early.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count_if,
    desc,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgerloom.llm import tasks

DIMENSION_BLOCK = 16

# Approximate number of components per block of vectors, regardless of dimensionality.
BLOCK_COMPONENTS = 1 << 21

_QUERIES_PER_BATCH = 128
_MAX_TILE_WIDTH = 2048

# With at most this fraction of a tile's pairs left, sparse scoring is faster than a matrix product.
_SPARSE_THRESHOLD = 1 / 32

# Bounds are widened by this fraction of the vector norms, well above any rounding error.
_ROUNDING_MARGIN = 1e-6


def is_finite_vector(vector: Column) -> Column:
    """Return true if the vector is non-null and all of its components are finite."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    query_block: int | None = None,
    candidate_block: int | None = None,
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact longs
    if both embeddings are integral, and doubles otherwise. Ties go to the smaller id. ``skip_own``
    excludes candidates with the query's id. Shorter vectors are zero-padded. A row is dropped if
    its id or vector is null, a component is null or non-finite, or its squared norm exceeds 2^62,
    where scores could overflow. Duplicate candidates are ranked separately; queries with the same
    id share one ranking.

    Both sides are hash-partitioned into blocks, and each pair of blocks is one unit of work, so
    neither side is broadcast or has to fit in memory. ``query_block`` and ``candidate_block`` set
    the approximate maximum rows per block, and default to what ``BLOCK_COMPONENTS`` allows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, candidates = _select_valid_vectors(
        queries, score_type
    ), _select_valid_vectors(candidates, score_type)
    num_rows, num_columns = grid_shape(
        queries, candidates, query_block, candidate_block
    )
    queries = assign_to_grid(queries, 1, ("row", num_rows), ("column", num_columns))
    # Duplicate rows tie on score, so at most k copies can reach the top k.
    candidates = assign_to_grid(
        candidates, k, ("column", num_columns), ("row", num_rows)
    )

    tasks.ship_library(queries.sparkSession)
    cells = queries.groupBy("row", "column").cogroup(
        candidates.groupBy("row", "column")
    )
    matches = cells.applyInArrow(
        lambda query_table, candidate_table: _search_cell(
            query_table, candidate_table, k, skip_own
        ),
        f"query_id long, vec_id long, score {score_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _select_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    vector = col("embedding")
    squared_norm = aggregate(
        vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm <= 2.0**62)
    )
    return valid_vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        vector.cast(f"array<{element_type}>").alias("embedding"),
    )


def grid_shape(
    queries: DataFrame,
    candidates: DataFrame,
    query_block: int | None = None,
    candidate_block: int | None = None,
) -> tuple[int, int]:
    """Return the number of query blocks and the number of candidate blocks.

    Each side is shuffled once per block of the other, so blocks are as large as a task can hold.
    Candidates are only split further to give every core a pair of blocks.
    """
    combined = queries.withColumn("asks", lit(True)).unionByName(
        candidates.withColumn("asks", lit(False))
    )
    max_width = greatest(F.max(size("embedding")), lit(DIMENSION_BLOCK))
    num_queries, num_candidates, width = combined.agg(
        count_if("asks"), count_if(~combined.asks), max_width
    ).first()
    default_block = max(1, BLOCK_COMPONENTS // width)
    num_rows = max(1, math.ceil(num_queries / (query_block or default_block)))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    return num_rows, max(
        math.ceil(num_candidates / (candidate_block or default_block)),
        math.ceil(cores / num_rows),
    )


def assign_to_grid(
    vectors: DataFrame,
    max_copies: int,
    hash_axis: tuple[str, int],
    replica_axis: tuple[str, int],
) -> DataFrame:
    """Hash-partition vectors along one grid axis and replicate them along the other.

    Duplicate rows are capped at ``max_copies``, and the hash covers both the id and the vector, so
    repeated rows, ids or vectors cannot skew a block.
    """
    counts = vectors.groupBy("vec_id", "embedding").count()
    ids = array_repeat("vec_id", least("count", lit(max_copies)).cast("int"))
    block = pmod(xxhash64("vec_id", "embedding"), lit(hash_axis[1])).cast("int")
    vectors = counts.withColumn(hash_axis[0], block)
    vectors = vectors.select(explode(ids).alias("vec_id"), "embedding", hash_axis[0])
    return vectors.withColumn(
        replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
    )


class _ColumnarVectors:
    """Vectors in dimension-major layout, with their residual norms after each dimension block."""

    def __init__(self, vectors: np.ndarray):
        self.blocks = np.ascontiguousarray(vectors.T).reshape(
            -1, DIMENSION_BLOCK, len(vectors)
        )
        squared_norms = np.square(self.blocks, dtype=np.float64).sum(axis=1)
        norms = np.sqrt(
            np.cumulative_sum(squared_norms[::-1], axis=0, include_initial=True)
        )[::-1]
        self.remaining = norms[1:] + _ROUNDING_MARGIN * norms[0]


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    score_type = candidates.schema.field("embedding").type.value_type
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    indices = np.full((len(query_ids), k), -1)
    scores = np.zeros((len(query_ids), k))
    if len(query_ids) and len(candidate_ids):
        query_vectors, candidate_vectors = _to_columnar(
            queries["embedding"], candidates["embedding"]
        )
        scores = scores.astype(candidate_vectors.blocks.dtype)
        scores[:] = -np.iinfo(np.int64).max
        for start in range(0, len(query_ids), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            for tile in _iter_tiles(len(candidate_ids)):
                row, index, score = _find_pairs_above_threshold(
                    query_vectors, batch, candidate_vectors, tile, scores[batch, -1]
                )
                eligible = (query_ids[batch][row] != candidate_ids[index]) | (
                    not skip_own
                )
                _merge_top_k(
                    indices[batch],
                    scores[batch],
                    row[eligible],
                    index[eligible],
                    score[eligible],
                )
    row, rank = np.nonzero(indices >= 0)
    score = pa.array(scores[row, rank]).cast(score_type)
    return pa.table(
        {
            "query_id": query_ids[row],
            "vec_id": candidate_ids[indices[row, rank]],
            "score": score,
        }
    )


def _to_columnar(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[_ColumnarVectors]:
    """Convert both sides, highest-magnitude dimensions first, using doubles where lossless."""
    arrays = [array.combine_chunks() for array in (queries, candidates)]
    max_length = max(
        array.value_lengths().to_numpy().max(initial=1) for array in arrays
    )
    width = math.ceil(max_length / DIMENSION_BLOCK) * DIMENSION_BLOCK
    matrices = [_to_padded_matrix(array, width) for array in arrays]
    squares = [np.square(matrix, dtype=np.float64) for matrix in matrices]
    order = np.argsort(-squares[0].sum(axis=0) * squares[1].sum(axis=0))
    if squares[0].sum(axis=1).max() * squares[1].sum(axis=1).max() < 2.0**104:
        matrices = [matrix.astype(np.float64) for matrix in matrices]
    return [_ColumnarVectors(matrix[:, order]) for matrix in matrices]


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _iter_tiles(num_candidates: int) -> Iterator[np.ndarray]:
    """Yield candidate index ranges. Early tiles are small, as they seed the pruning threshold."""
    start = 0
    while start < num_candidates:
        end = min(num_candidates, start + min(max(start, 32), _MAX_TILE_WIDTH))
        yield np.arange(start, end)
        start = end


def _find_pairs_above_threshold(
    queries: _ColumnarVectors,
    batch: slice,
    candidates: _ColumnarVectors,
    active_indices: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query row, candidate index and score of each pair above its query's threshold.

    Candidates are processed in id order, so one that only equals the threshold loses the tie-break.
    """
    blocks = queries.blocks[:, :, batch]
    residual_norms = queries.remaining[:, batch]
    scores = np.zeros((len(thresholds), len(active_indices)), thresholds.dtype)
    for dense_block in range(len(blocks)):
        scores += (
            blocks[dense_block].T @ candidates.blocks[dense_block][:, active_indices]
        )
        max_gains = np.outer(
            residual_norms[dense_block],
            candidates.remaining[dense_block, active_indices],
        )
        viable = scores + max_gains >= thresholds[:, None]
        active_mask = viable.any(axis=0)
        if not active_mask.all():
            active_indices = active_indices[active_mask]
            scores = scores[:, active_mask]
            viable = viable[:, active_mask]
        if np.count_nonzero(viable) <= _SPARSE_THRESHOLD * viable.size:
            break
    row, column = np.nonzero(viable)
    index = active_indices[column]
    score = scores[row, column]
    for block in range(dense_block + 1, len(blocks)):
        score += np.einsum(
            "dp,dp->p", blocks[block][:, row], candidates.blocks[block][:, index]
        )
        viable = (
            score + residual_norms[block, row] * candidates.remaining[block, index]
            >= thresholds[row]
        )
        row = row[viable]
        index = index[viable]
        score = score[viable]
    above_threshold = score > thresholds[row]
    return row[above_threshold], index[above_threshold], score[above_threshold]


def _merge_top_k(
    top_indices: np.ndarray,
    top_scores: np.ndarray,
    row: np.ndarray,
    index: np.ndarray,
    score: np.ndarray,
) -> None:
    """Merge new pairs into each query's top k, in place."""
    num_queries, k = top_scores.shape
    row = np.concatenate([np.repeat(np.arange(num_queries), k), row])
    index = np.append(top_indices, index)
    score = np.append(top_scores, score)
    order = np.lexsort((index, -score, row))
    top_k = order[
        np.searchsorted(row[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    top_indices[:], top_scores[:] = index[top_k], score[top_k]
