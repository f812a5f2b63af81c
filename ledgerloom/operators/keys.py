"""Deduplication, joins and lookups by key. All key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, min_by, struct

# Lookup table row limits: in total for a broadcast join, and per partition for a shuffle hash join.
BROADCAST_ROWS = 1 << 15
HASHED_ROWS = 1 << 20


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Uses an aggregate instead of a window, reducing a hot key to one row per task before the shuffle.
    """
    return _select_row_per_key(min_by, rows, key, order_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _select_row_per_key(max_by, rows, key, order_by)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in key))
    deduplicated_df = rows.groupBy(*key).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*key, "_row.*")


def join_on(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on same-named columns, keeping the key columns from ``rows``.

    Use this when a skewed join key is also grouped on, before or after the join. A plain equi-join
    would share its partitioning with that aggregate, and adaptive query execution only splits a
    skewed partition if the join has its own shuffles, as a null-safe join does.
    """
    aliases = {name: f"_other_{name}" for name in key}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(other_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_hash_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a table of at most ``max_rows`` rows as the in-memory build side of a hash join.

    The larger side is then streamed instead of sorted. The table must have no hot keys. If it is
    too large for the session's shuffle partitions, no hint is added, leaving a join that can spill.
    """
    if max_rows <= BROADCAST_ROWS:
        return broadcast(df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("shuffle_hash") if max_rows <= num_partitions * HASHED_ROWS else df


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this doesn't force a group into one task."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return join_on(rows, rows.groupBy(*key).agg(*agg_exprs), key)


def anti_join(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``stored``."""
    return join_on(rows, stored.select(*key).distinct(), key, "left_anti")


def semi_join(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``stored``."""
    return join_on(rows, stored.select(*key).distinct(), key, "left_semi")


def with_min_matching_id(
    rows: DataFrame, output_col: str, lookup_df: DataFrame, /, **match: str
) -> DataFrame:
    """Add ``output_col``, the minimum matching id in ``lookup_df``, or null if there is no match.

    ``match`` maps lookup columns to columns of ``rows``, as in ``name="corp_name"``.
    Duplicates in the lookup table never cause join fan-out.
    """
    key = [col(lookup_col).alias(input_col) for lookup_col, input_col in match.items()]
    min_ids_df = lookup_df.groupBy(*key).agg(F.min("id").alias("_lowest_id"))
    joined_df = join_on(rows, min_ids_df, list(match.values()), "left")
    return joined_df.withColumn(output_col, col("_lowest_id")).drop("_lowest_id")


def select_for_join(
    df: DataFrame, foreign_key: str, /, *kept: str | Column, **renames: str
) -> DataFrame:
    """Select columns for a join, aliasing ``id`` to the ``foreign_key`` that references it.

    For example, ``items.join(select_for_join(reports, "report", "year", closed="date"), "report")``.
    """
    aliases = [col(source_col).alias(name) for name, source_col in renames.items()]
    return df.select(col("id").alias(foreign_key), *kept, *aliases)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df)
    return result_df
