"""Derive a parent-child hierarchy from the indentation of ordered lines.

A line's parent is the nearest preceding line in its outline with a smaller indent. This needs an
unbounded lookback that no window function expresses, so it is computed with NumPy on blocks of
bounded size. An outline of any length is split into blocks, and each block receives context lines:
the few preceding lines that can still be ancestors.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    explode,
    lead,
    lit,
    sequence,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from ledgerloom.operators.keys import join_on, last_per_key
from ledgerloom.operators.numbering import BLOCK_ROWS, block_of
from ledgerloom.sources.parquet import materialize

# Pickle the NumPy helpers below by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTLINE_KEY = ("file_seq", "outline")


def with_ancestors(
    lines_df: DataFrame, extra_cols: Sequence[str] = (), parent_only: bool = False
) -> DataFrame:
    """Add ``ancestors``, an array of each ancestor's ``row_no`` and ``extra_cols``, root first.

    The input needs ``file_seq`` and ``row_no``, which identify and order the lines, a string
    ``outline`` that identifies each outline within a file, and ``indent``. The last two are dropped.
    With ``parent_only``, only the immediate parent is included.
    """
    output_cols = [
        name for name in lines_df.columns if name not in ("outline", "indent")
    ]
    ancestor_cols = ["row_no", *extra_cols]
    ancestors_field = StructField(
        "ancestors", ArrayType(lines_df.select(*ancestor_cols).schema.toNullable())
    )
    schema = StructType(
        [*lines_df.select(*output_cols).schema.toNullable(), ancestors_field]
    )

    def resolve_ancestors(block: pa.Table) -> pa.Table:
        return _resolve_block_ancestors(block, output_cols, ancestor_cols, parent_only)

    blocked_df = lines_df.withColumns(
        {"block": block_of("row_no"), "is_context": lit(False)}
    )
    if not blocked_df.filter(~col("row_no").between(0, BLOCK_ROWS - 1)).isEmpty():
        blocked_df = blocked_df.unionByName(
            _context_lines(_filter_multi_block_outlines(blocked_df))
        )
    return blocked_df.groupBy("file_seq", "block").applyInArrow(
        resolve_ancestors, schema
    )


def _filter_multi_block_outlines(blocked_df: DataFrame) -> DataFrame:
    """Return the lines of outlines that span multiple blocks (usually one outline per boundary)."""
    outlines_df = blocked_df.groupBy(*_OUTLINE_KEY).agg(
        (F.min("block") < F.max("block")).alias("is_cut")
    )
    return join_on(
        blocked_df, materialize(outlines_df.filter("is_cut")), _OUTLINE_KEY, "left_semi"
    )


def _context_lines(blocked_df: DataFrame) -> DataFrame:
    """For each block of an outline, return a copy of the last preceding line at every indent.

    An ancestor from an earlier block must be the last line at its indent, because a later line
    with that indent would have ended its scope. The windows process one row per block and indent.
    """
    outline_window = Window.partitionBy(*_OUTLINE_KEY)
    last_lines_df = (
        last_per_key(blocked_df, [*_OUTLINE_KEY, "block", "indent"], ["row_no"])
        .withColumn("step", dense_rank().over(outline_window.orderBy("block")))
        .withColumn("steps", F.max("step").over(outline_window))
    )
    last_lines_df = materialize(last_lines_df)
    indent_window = Window.partitionBy(*_OUTLINE_KEY, "indent").orderBy("step")
    context_df = (
        last_lines_df.withColumn(
            "until", coalesce(lead("step").over(indent_window), "steps")
        )
        .filter(col("step") < col("until"))
        .withColumn("step", explode(sequence(col("step") + 1, "until")))
        .withColumn("is_context", lit(True))
        .drop("block")
    )
    block_lookup_df = last_lines_df.select(*_OUTLINE_KEY, "step", "block").distinct()
    return join_on(context_df, block_lookup_df, [*_OUTLINE_KEY, "step"]).select(
        *blocked_df.columns
    )


def _resolve_block_ancestors(
    block: pa.Table, output_cols: list[str], ancestor_cols: list[str], parent_only: bool
) -> pa.Table:
    outline_ids = (
        block["outline"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    sort_indices = np.lexsort((block["row_no"].to_numpy(), outline_ids))
    block = block.take(sort_indices)
    parents = _find_parent_indices(
        outline_ids[sort_indices], block["indent"].to_numpy()
    )

    output_indices = np.flatnonzero(~block["is_context"].to_numpy())
    offsets, ancestor_indices = _build_ancestor_paths(
        parents, output_indices, parent_only
    )
    line_structs = block.select(ancestor_cols).to_struct_array().combine_chunks()
    ancestors = pa.ListArray.from_arrays(offsets, line_structs.take(ancestor_indices))
    return (
        block.select(output_cols)
        .take(output_indices)
        .append_column("ancestors", ancestors)
    )


def _find_parent_indices(outline_ids: np.ndarray, indents: np.ndarray) -> np.ndarray:
    """Return each line's parent index, or -1. Lines must be sorted by outline and position."""
    positions = np.arange(len(indents))
    parents = np.full(len(indents), -1)
    for indent in np.unique(indents)[1:]:
        last_shallower = np.maximum.accumulate(
            np.where(indents < indent, positions, -1)
        )
        parents = np.where(indents == indent, last_shallower, parents)
    return np.where(outline_ids[parents] == outline_ids, parents, -1)


def _build_ancestor_paths(
    parents: np.ndarray, line_indices: np.ndarray, parent_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given lines' ancestors, root first, as list offsets and a flat index array."""
    levels = []
    depths = np.zeros(len(line_indices), dtype=np.int64)
    path_ids = np.arange(len(line_indices))
    ancestors = parents[line_indices]
    while (has_ancestor := ancestors >= 0).any():
        path_ids = path_ids[has_ancestor]
        ancestors = ancestors[has_ancestor]
        levels.append((path_ids, ancestors))
        depths[path_ids] += 1
        if parent_only:
            break
        ancestors = parents[ancestors]

    offsets = np.concatenate([[0], np.cumsum(depths)])
    ancestor_indices = np.empty(offsets[-1], dtype=np.int64)
    for distance, (path_ids, ancestors) in enumerate(levels, start=1):
        ancestor_indices[offsets[path_ids + 1] - distance] = ancestors
    return offsets, ancestor_indices
