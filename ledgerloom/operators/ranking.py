"""Exact ranks and medians in groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from ledgerloom.operators.keys import join_on, with_group_aggregates
from ledgerloom.operators.numbering import with_global_exclusive_cumsum
from ledgerloom.sources.parquet import materialize


def with_rank_and_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``group_size``, ``median`` and ``rows_below`` (the count of lower values) per group.

    Distinct values are sorted globally across groups, so a large group spans many tasks and a
    frequent value is reduced to one row. Values must not be null. The input is scanned twice.
    """
    key = [*group_cols, value_col]
    tie_count = col("count")
    global_offset = col("before")
    counts_df = with_global_exclusive_cumsum(
        df.groupBy(*key).count(), "before", tie_count, key
    )
    ranked_df = with_group_aggregates(
        counts_df, group_cols, start=F.min(global_offset), group_size=F.sum(tie_count)
    )
    ranked_df = materialize(
        ranked_df.withColumn("rows_below", global_offset - col("start"))
    )

    rows_below = col("rows_below")
    group_size = col("group_size")
    is_middle_value = (2 * rows_below <= group_size) & (
        2 * (rows_below + tie_count) >= group_size
    )
    medians_df = (
        ranked_df.filter(is_middle_value)
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )
    stats_df = join_on(
        ranked_df.select(*key, "group_size", "rows_below"), medians_df, group_cols
    )
    return join_on(df, stats_df, key)
