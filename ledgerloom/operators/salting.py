"""Salted joins that attach group aggregates to rows when the group key is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

NUM_SALT_BUCKETS = 256


def salt(*salt_by: str | Column) -> Column:
    """Return a ``salt`` column that spreads a group over up to ``NUM_SALT_BUCKETS`` tasks."""
    return pmod(xxhash64(*salt_by), lit(NUM_SALT_BUCKETS)).cast("int").alias("salt")


def collect_salts() -> Column:
    """Collect a group's distinct ``salts``, so that only large groups are heavily replicated."""
    return collect_set("salt").alias("salts")


def join_salted(
    df: DataFrame, groups_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` and ``salt``. ``groups_df`` has one row per group, with a ``salts`` array."""
    replicated_df = groups_df.withColumn("salt", explode("salts")).drop("salts")
    return df.join(replicated_df, [*key, "salt"], how)


def filter_groups(
    df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    having: Column,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Add group ``aggregates`` to each row, keeping only the groups that satisfy ``having``."""
    df = df.select("*", salt(salt_by))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups_df = df.groupBy(*key).agg(*agg_exprs, collect_salts()).filter(having)
    return join_salted(df, groups_df, key).drop("salt")
