"""Data profiling for filings: value frequencies, cardinalities, quantiles and frequent labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
    year,
)

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.functions.accounts import is_shared_code
from ledgerloom.jobs import job
from ledgerloom.schemas import CELL_COLUMNS
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import read_filing_rows

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (1, 25, 50, 75, 99)


def value_frequencies(
    df: DataFrame, columns: Sequence[str] = CELL_COLUMNS
) -> DataFrame:
    """Count the rows for each distinct value of each text column, including null."""
    cells = df.unpivot([], list(columns), "column_name", "value")
    return cells.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def estimate_cardinalities(raw_df: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per column, by year received and for ``all``.

    The rows are scanned once; the overall estimate comes from merging the yearly sketches.
    """
    agg_exprs = []
    for name in CELL_COLUMNS:
        # Hash the values first, because HLL sketches ignore empty strings.
        value_hash = when(col(name).isNotNull(), xxhash64(name))
        agg_exprs += [
            count(name).alias(f"{name}_rows"),
            hll_sketch_agg(value_hash, SKETCH_BITS).alias(name),
        ]
    period = year("received_at").cast("string").alias("period")
    yearly_df = materialize(raw_df.groupBy(period).agg(*agg_exprs))
    overall_df = yearly_df.agg(
        lit("all").alias("period"),
        *(
            coalesce(F.sum(f"{name}_rows"), lit(0)).alias(f"{name}_rows")
            for name in CELL_COLUMNS
        ),
        *(hll_union_agg(name).alias(name) for name in CELL_COLUMNS),
    )

    def build_column_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            "period",
            col(f"{name}_rows").alias("non_null_rows"),
            hll_sketch_estimate(name).alias("distinct_estimate"),
        )

    return yearly_df.unionByName(overall_df).select(
        inline(array(*map(build_column_stats, CELL_COLUMNS)))
    )


def estimate_quantiles(
    raw_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate amount percentiles for each shared account and currency."""
    shared_df = accepted_rows(raw_df).filter(is_shared_code(col("account_code")))
    amounts = shared_df.select("account_code", "currency", col("amount").cast("double"))
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = amounts.groupBy("account_code", "currency").agg(
        count("amount").alias("amounts"),
        percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias("estimates"),
    )
    exploded_df = quantiles.select(
        "*", posexplode("estimates").alias("position", "estimate")
    )
    percentile = lit(list(percentiles))[col("position")].alias("percentile")
    return exploded_df.select(
        "account_code", "currency", percentile, "amounts", "estimate"
    )


def find_frequent_custom_labels(
    raw_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return labels that occur in at least ``min_share`` of labelled rows without a shared code.

    The counts are exact: labels repeat often enough that map-side aggregation keeps the shuffle
    small.
    """
    custom_df = accepted_rows(raw_df).filter(~is_shared_code(col("account_code")))
    counts = custom_df.groupBy("account_name").agg(
        count("account_name").alias("estimated_rows")
    )
    counts = materialize(counts.filter(col("estimated_rows") > 0))
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return counts_with_total.filter(
        col("estimated_rows") / col("total_rows") >= min_share
    )


@job
def column_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct raw value of every filing column with its frequency."""
    return value_frequencies(read_filing_rows(spark, data_dir))


@job
def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each filing column's cardinality, as a cheaper alternative to a full profile."""
    return estimate_cardinalities(read_filing_rows(spark, data_dir))


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles for each shared account, as expected ranges for new filings."""
    return estimate_quantiles(read_filing_rows(spark, data_dir))


@job
def frequent_custom_labels(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the labels most often filed without a shared code, as candidates for standardization."""
    return find_frequent_custom_labels(read_filing_rows(spark, data_dir), min_share)
