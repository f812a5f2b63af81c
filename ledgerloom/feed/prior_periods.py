"""Extract prior-period amounts from the extra fields after the 13 loaded columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    split,
    transform,
    when,
)

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.functions.numbers import to_amount
from ledgerloom.functions.text import clean_text
from ledgerloom.jobs import job
from ledgerloom.schemas import CELL_COLUMNS
from ledgerloom.sources.archive import Archive, header_text, open_archive, with_cells
from ledgerloom.sources.parquet import materialize, write_parquet

_RECORD_COLUMNS = (
    "corp_name",
    "statement_type",
    "year",
    "report_kind",
    "currency",
    "account_code",
)


def extract_prior_period_amounts(archive: Archive) -> DataFrame:
    """Unpivot to one row per accepted record and extra field, labelled from its file's header.

    Fields whose value or heading is null after cleaning are dropped. Files with no extra
    headings are not read past the header.
    """
    headings = transform(
        _extra_fields(split(header_text(col("line_text")), "\t")), clean_text
    )
    files = (
        archive.reader().headers().withColumn("headings", headings).drop("line_text")
    )
    files = materialize(files.filter(exists("headings", isnotnull)))
    records = accepted_rows(
        with_cells(archive.reader(files).records("source_file", "headings"))
    )

    exploded_df = records.select(
        "*", posexplode(_extra_fields(col("fields"))).alias("place", "field")
    )
    long_df = exploded_df.select(
        "source_file",
        "row_no",
        (col("place") + len(CELL_COLUMNS) + 1).alias("field_no"),
        get("headings", col("place")).alias("heading"),
        *_RECORD_COLUMNS,
        col("amount").alias("current_amount"),
        clean_text(col("field")).alias("text"),
    )
    long_df = long_df.dropna(subset=["heading", "text"]).withColumn(
        "amount", to_amount(col("text"))
    )
    return long_df.withColumn("amount_raw", when(isnull("amount"), col("text"))).drop(
        "text"
    )


def _extra_fields(fields: Column) -> Column:
    return F.slice(fields, len(CELL_COLUMNS) + 1, size(fields))


@job
def prior_period_amounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the amounts after the 13 loaded columns of each archive file to a long-format table."""
    return write_parquet(
        extract_prior_period_amounts(open_archive(spark, data_dir)), target
    )
