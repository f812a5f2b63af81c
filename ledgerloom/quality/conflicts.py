"""Detect data that a load would merge or discard because of how it identifies companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from ledgerloom.feed.cleaning import get_accepted_headers
from ledgerloom.jobs import job
from ledgerloom.operators.keys import with_group_aggregates
from ledgerloom.schemas import LOAD_ORDER, STATEMENT_KEY
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import read_filing_rows

# Attributes for which a load keeps only the first value, mapped to their deduplication key.
FIRST_VALUE_KEYS = {
    "sector_name": "sector_code",
    "market": "stock_code",
    "corp_name": "stock_code",
}


def find_multi_ticker_statements(raw: DataFrame) -> DataFrame:
    """Return the statements whose rows contain more than one ticker."""
    statements = get_accepted_headers(raw).groupBy(*STATEMENT_KEY)
    summary = statements.agg(
        sort_array(collect_set("stock_code")).alias("tickers"),
        count_distinct("sector_code").alias("sectors"),
        F.sum("row_count").alias("row_count"),
    )
    return summary.filter(size("tickers") > 1).withColumn(
        "tickers", array_join("tickers", ",")
    )


def find_discarded_values(raw: DataFrame) -> DataFrame:
    """Return each value that conflicts with the first one filed for its key, with its row count."""
    attribute_structs = [
        struct(
            lit(attribute).alias("attribute"),
            col(key_col).cast("string").alias("key_value"),
            col(attribute).alias("other_value"),
        )
        for attribute, key_col in FIRST_VALUE_KEYS.items()
    ]
    group_cols = ["attribute", "key_value"]
    value_counts = (
        get_accepted_headers(raw)
        .select(inline(array(*attribute_structs)), *LOAD_ORDER, "row_count")
        .groupBy(*group_cols, "other_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(struct(*LOAD_ORDER)).alias("first"),
        )
    )
    first_value = min_by("other_value", "first")
    with_kept_value = with_group_aggregates(
        materialize(value_counts), group_cols, kept_value=first_value
    )
    return with_kept_value.filter(col("other_value") != col("kept_value")).select(
        *group_cols,
        "other_value",
        "kept_value",
        "row_count",
        col("first.file_seq").alias("first_file_seq"),
    )


@job
def shared_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements filed under one name by several tickers, which a load would merge."""
    return find_multi_ticker_statements(read_filing_rows(spark, data_dir))


@job
def first_wins_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sector names, markets and company names a load drops by keeping the first value."""
    return find_discarded_values(read_filing_rows(spark, data_dir))
