"""Bloom filtering to find rows that may have a match in another table, without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, expr, lit

# Maximum filter size for ``split_by_bloom_filter``, in 64-bit words. Fits about ten million keys.
FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    max_words: int = FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches in ``lookup_df`` by key.

    Neither result is shuffled. Only possible matches need an exact join, so most rows avoid a
    shuffle when there are few lookup keys. The broadcast Bloom filter is bounded in size; more keys
    only increase the false positive rate.
    """
    hash_sql = f"xxhash64({', '.join(key)})"
    word_index = expr(f"pmod({hash_sql}, {max_words})").alias("word")
    bitmask = expr(
        " | ".join(f"(1L << int({hash_sql} >> {shift} & 63))" for shift in (40, 46, 52))
    )
    filter_df = lookup_df.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    probed_df = df.select("*", word_index).join(broadcast(filter_df), "word", "left")
    might_match = coalesce("bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return probed_df.filter(~might_match).select(*df.columns), probed_df.filter(
        might_match
    ).select(*df.columns)
