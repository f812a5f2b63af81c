"""Near-duplicate detection for account labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.functions.text import remove_white_space
from ledgerloom.jobs import job
from ledgerloom.operators.similarity import find_similar_text_pairs
from ledgerloom.sources.tables import read_filing_rows


def find_similar_labels(filing_rows: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all label pairs with a similarity of at least ``threshold``, ignoring whitespace."""
    labels = (
        accepted_rows(filing_rows).select(col("account_name").alias("label")).distinct()
    )
    normalized = labels.withColumn("text", remove_white_space(col("label")))
    return find_similar_text_pairs(normalized, "text", threshold).select(
        col("a.label").alias("label_a"), col("b.label").alias("label_b"), "similarity"
    )


@job
def similar_account_labels(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of near-duplicate account labels, to standardize them across companies."""
    return find_similar_labels(read_filing_rows(spark, data_dir), threshold)
