"""Repartitioning by row count to keep per-task memory bounded.

Spark sizes tasks by compressed bytes. Statement lines are highly repetitive, so they expand to
many times that size when a task sorts or groups them.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from ledgerloom.operators.keys import join_on

# Added to repartitioned rows. Aggregations and windows keyed on it need no further shuffle.
PARTITION_ID_COL = "_task"

ROWS_PER_TASK = 500_000

# Fewer rows don't justify the overhead of a separate task or output file.
_MIN_ROWS_PER_TASK = 1 << 15


def choose_num_partitions(spark: SparkSession, rows: int) -> int:
    """Choose enough partitions to keep cores busy and roughly cap each at ``ROWS_PER_TASK``."""
    num_cores = spark.sparkContext.defaultParallelism
    # Use at least two partitions: Spark would reshuffle a single partition before joining it.
    return max(
        2,
        math.ceil(rows / ROWS_PER_TASK),
        min(num_cores, 1 + rows // _MIN_ROWS_PER_TASK),
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition by ``key``, so that a key maps to the same partition in any table."""
    return _repartition_by_id(
        rows, pmod(xxhash64(*key), lit(num_partitions)), num_partitions
    )


def join_copartitioned(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_on``, for two tables co-partitioned on a subset of the join key.

    Neither side is reshuffled or sorted: each task holds its partition of ``lookup_df`` in memory.
    """
    aliases = {name: f"_other_{name}" for name in (PARTITION_ID_COL, *key)}
    condition = [col(PARTITION_ID_COL) == col(aliases[PARTITION_ID_COL])]
    condition += [col(name).eqNullSafe(col(aliases[name])) for name in key]
    lookup_df = lookup_df.withColumnsRenamed(aliases).hint("shuffle_hash")
    return rows.join(lookup_df, condition, how).drop(*aliases.values())


def repartition_for_write(rows: DataFrame, part: str, key: Sequence[str]) -> DataFrame:
    """Repartition evenly, sending each ``part`` value to few tasks and each ``key`` in it to one.

    A single shuffle then supports both grouping by key and writing few files per ``part`` value.
    The input is scanned twice, and one count per ``part`` value is collected and broadcast.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy(part).agg(count("*").alias("_size")).toArrow()
    *offsets, total_rows = accumulate(sizes["_size"].to_pylist(), initial=0)
    offsets_df = spark.createDataFrame(
        sizes.append_column("_start", pa.array(offsets, pa.int64()))
    )
    num_partitions = choose_num_partitions(spark, total_rows)
    position = col("_start") + pmod(xxhash64(*key), "_size")
    joined_df = join_on(rows, broadcast(offsets_df), [part])
    return _repartition_by_id(
        joined_df, position * num_partitions / max(total_rows, 1), num_partitions
    ).drop("_start", "_size")


def _repartition_by_id(
    rows: DataFrame, partition_id: Column, num_partitions: int
) -> DataFrame:
    return rows.withColumn(PARTITION_ID_COL, partition_id.cast("int")).repartitionById(
        num_partitions, PARTITION_ID_COL
    )
