"""Bounded-size summaries for key membership and the most frequent keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ledgerloom.operators import presence
from ledgerloom.operators.presence import FILTER_WORDS


def split_by_presence(
    df: DataFrame, lookup_df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches, without shuffling either."""
    return presence.split_by_bloom_filter(df, lookup_df, key_columns, FILTER_WORDS)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows by descending ``count``, dropping ties that straddle the limit.

    The threshold comes from a histogram of the counts, so no surplus rows are sent to the driver.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows"))
    threshold, cumulative_rows = 0, 0
    for count, num_rows in histogram.orderBy(desc("count")).limit(limit + 1).collect():
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            threshold = count
            break
    tie_breakers = [(name, "ascending") for name in counts.columns if name != "count"]
    return (
        counts.filter(col("count") > threshold)
        .toArrow()
        .sort_by([("count", "descending"), *tie_breakers])
    )
