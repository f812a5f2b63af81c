"""Gapless row numbers and cumulative sums that avoid sorting a large table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from ledgerloom.sources.parquet import materialize

BLOCK_BITS = 16
BLOCK_ROWS = 1 << BLOCK_BITS

# Up to this many rows, computing range partition bounds costs more than sorting in a single task.
ONE_TASK_ROWS = BLOCK_ROWS


def block_of(position_col: str) -> Column:
    """Return the block index of an integer position, with ``BLOCK_ROWS`` positions per block."""
    return shiftright(position_col, BLOCK_BITS)


def exclusive_cumsum(
    weight: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``weight`` over the preceding rows of each group. Use only for small groups."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))


def with_global_exclusive_cumsum(
    rows: DataFrame,
    name: str,
    weight: Column,
    order_by: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add column ``name``, the sum of an integer ``weight`` over all preceding rows.

    Rows are range-partitioned by ``order_by``, which must be unique. Each partition is summed
    independently and offset by the totals of earlier partitions. ``max_rows`` is a guaranteed upper
    bound on the row count: if the rows fit in one block, the range sampling job is skipped.
    """
    if max_rows is not None and max_rows <= ONE_TASK_ROWS:
        partitioned_df = rows.repartition(1).withColumn("_range", spark_partition_id())
        partitioned_df = partitioned_df.withColumn("_start", lit(0))
    else:
        # Range bounds come from a sample, so materialize before anything depends on them.
        partitioned_df = rows.repartitionByRange(*order_by).withColumn(
            "_range", spark_partition_id()
        )
        partitioned_df = materialize(partitioned_df)
        partitioned_df = partitioned_df.join(
            broadcast(_range_offsets(partitioned_df, weight)), "_range"
        )
    cumsum = col("_start") + exclusive_cumsum(weight, ["_range"], order_by)
    return partitioned_df.withColumn(name, cumsum).drop("_range", "_start")


def _range_offsets(partitioned_df: DataFrame, weight: Column) -> DataFrame:
    """Return the total weight preceding each range, with at most one row per shuffle partition."""
    totals = sorted(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = [0, *accumulate(total for _, total in totals)]
    offsets_table = pa.table(
        {
            "_range": pa.array([range_id for range_id, _ in totals], pa.int32()),
            "_start": pa.array(offsets[:-1], pa.int64()),
        }
    )
    return partitioned_df.sparkSession.createDataFrame(offsets_table)


def with_global_row_number(
    rows: DataFrame, name: str, order_by: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Add column ``name``, a 1-based global row number. ``order_by`` must be unique."""
    indexed_df = with_global_exclusive_cumsum(rows, name, lit(1), order_by, max_rows)
    return indexed_df.withColumn(name, col(name) + 1)


def with_storage_row_index(rows: DataFrame, name: str) -> DataFrame:
    """Add column ``name``, the 0-based row index of a Parquet table in file order.

    Spark may read a sorted table back in any order; this recovers the order without shuffling it.
    Input that isn't file-backed is materialized first, and a filter on the table leaves gaps. One
    count per file is collected and broadcast, which is smaller than Spark's own file listing.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        rows = materialize(rows)
        metadata = rows.metadataColumn("_metadata")
    indexed_df = rows.select(struct("*"), metadata["file_path"], metadata["row_index"])
    indexed_df = indexed_df.toDF("row", "file", "index")
    row_counts = sorted(indexed_df.groupBy("file").agg(F.max("index") + 1).collect())
    offsets = [0, *accumulate(count for _, count in row_counts)]
    offsets_table = pa.table(
        {
            "file": pa.array([file for file, _ in row_counts], pa.string()),
            "start": pa.array(offsets[:-1], pa.int64()),
        }
    )
    indexed_df = indexed_df.join(
        broadcast(rows.sparkSession.createDataFrame(offsets_table)), "file"
    )
    indexed_row = col("row").withField(name, col("start") + col("index"))
    return indexed_df.select(indexed_row.alias("row")).select("row.*")


def with_row_number_from_offsets(
    rows: DataFrame, name: str, group_col: str, position_col: str, offsets_df: DataFrame
) -> DataFrame:
    """Add column ``name``, the row number within each group and block plus the block's offset.

    ``offsets_df`` has the group column, ``block`` and ``offset``. Positions must be unique within
    a group, so that no block has more than ``BLOCK_ROWS`` rows.
    """
    block_key = [group_col, "block"]
    blocked_df = rows.withColumn("block", block_of(position_col))
    blocked_df = blocked_df.join(offsets_df.select(*block_key, "offset"), block_key)
    row_number = col("offset") + F.row_number().over(
        Window.partitionBy(*block_key).orderBy(position_col)
    )
    return blocked_df.withColumn(name, row_number).drop("block", "offset")


def with_group_row_number(
    rows: DataFrame, name: str, group_col: str, position_col: str
) -> DataFrame:
    """Add column ``name``, a 1-based row number per group, ordered by a unique integer position."""
    block_sizes_df = rows.groupBy(
        group_col, block_of(position_col).alias("block")
    ).count()
    offsets_df = block_sizes_df.withColumn(
        "offset", exclusive_cumsum("count", [group_col], ["block"])
    )
    return with_row_number_from_offsets(rows, name, group_col, position_col, offsets_df)
