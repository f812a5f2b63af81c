"""Lineage of filing rows: source folders, files, fiscal years and load order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ledgerloom.feed.cleaning import get_all_headers
from ledgerloom.functions.periods import to_closing_date, year_of_file
from ledgerloom.jobs import job
from ledgerloom.operators.numbering import (
    block_of,
    with_row_number_from_offsets,
    with_global_exclusive_cumsum,
)
from ledgerloom.schemas import LOAD_ORDER, UNCLOSED_QUOTE
from ledgerloom.sources.archive import open_archive, top_folder
from ledgerloom.sources.tables import read_filing_rows


def append_feed(base_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union two feeds, offsetting ``file_seq`` so that ``new_df`` loads after ``base_df``."""
    max_base_seq = base_df.agg(coalesce(F.max("file_seq"), lit(0))).scalar()
    min_new_seq = new_df.agg(F.min("file_seq")).scalar()
    new_df = new_df.withColumn(
        "file_seq", col("file_seq") - min_new_seq + max_base_seq + 1
    )
    return base_df.unionByName(new_df, allowMissingColumns=True)


def with_load_position(df: DataFrame) -> DataFrame:
    """Add ``position``, a 1-based global row number in load order."""
    block_counts = df.groupBy("file_seq", block_of("row_no").alias("block")).count()
    offsets = with_global_exclusive_cumsum(
        block_counts, "offset", col("count"), ["file_seq", "block"]
    )
    return with_row_number_from_offsets(df, "position", "file_seq", "row_no", offsets)


@job
def statement_folder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, bytes and records loaded from each top-level folder of an archive."""
    archive = open_archive(spark, data_dir)
    record_counts = (
        archive.reader().records("source_file").groupBy("source_file").count()
    )
    files = archive.in_load_order(archive.files).join(
        record_counts, "source_file", "left"
    )
    files = files.fillna(0, "count")
    return files.groupBy(top_folder(col("source_file")).alias("folder")).agg(
        F.min("file_seq").alias("first_file_seq"),
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.sum("count").alias("records"),
    )


@job
def combined_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive rows to the filing rows, producing a single feed for downstream jobs."""
    archive_df = open_archive(spark, data_dir).read()
    combined_df = append_feed(read_filing_rows(spark, data_dir), archive_df)
    return combined_df.drop("received_at", UNCLOSED_QUOTE)


@job
def rows_in_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all filing rows in load order, which determines value precedence."""
    return with_load_position(
        read_filing_rows(spark, data_dir).select(*LOAD_ORDER, "source_file")
    )


@job
def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each file, for reconciliation with the sender's reported counts."""
    by_file = read_filing_rows(spark, data_dir).groupBy("source_file")
    year = year_of_file(col("source_file"))
    return by_file.agg(year.alias("year"), count("*").alias("row_count"))


@job
def file_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the year in each file name, which the loader relies on, with its closing dates."""
    closing_date = to_closing_date(col("period_end"))
    mismatch_count = when(
        F.year(closing_date) != col("year").cast("int"), col("row_count")
    ).otherwise(0)
    by_file = get_all_headers(read_filing_rows(spark, data_dir)).groupBy(
        "source_file", "year"
    )
    return by_file.agg(
        F.min(closing_date).alias("first_closing_date"),
        F.max(closing_date).alias("last_closing_date"),
        F.sum(mismatch_count).alias("rows_in_other_years"),
    )
