"""Audit the effect of each cleaning rule on filings. Review before onboarding a new source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, try_sum, when

from ledgerloom.feed.cleaning import clean_rows
from ledgerloom.functions.numbers import to_integer_code
from ledgerloom.functions.text import NULL_MARKERS, clean_text, strip, unwrap
from ledgerloom.jobs import job
from ledgerloom.schemas import CELL_COLUMNS, LOAD_ORDER
from ledgerloom.sources.tables import read_filing_rows

_THOUSANDS_GROUPING_PATTERN = r"\A[+-]?[0-9]{1,3}(?:,[0-9]{3})++(?![0-9,])"


def _unpivot_cells(raw: DataFrame) -> DataFrame:
    return raw.unpivot([], list(CELL_COLUMNS), "column_name", "value")


def _count_rows_by(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    return df.groupBy(*group_cols).agg(count("*").alias("row_count"))


@job
def padded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values with leading or trailing whitespace, alongside their trimmed values."""
    cells = _unpivot_cells(read_filing_rows(spark, data_dir)).withColumn(
        "stripped", strip(col("value"))
    )
    return _count_rows_by(cells.filter(col("stripped") != col("value")), *cells.columns)


@job
def missing_value_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null markers, such as N/A, per column."""
    cells = _unpivot_cells(read_filing_rows(spark, data_dir))
    return _count_rows_by(
        cells.filter(col("value").isin(*NULL_MARKERS)), *cells.columns
    )


@job
def ticker_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the ticker parsed from each raw stock code. Codes without brackets lose two digits."""
    stock_code = clean_text(col("stock_code"))
    return _count_rows_by(read_filing_rows(spark, data_dir), "stock_code").withColumns(
        {
            "ticker": unwrap(stock_code),
            "in_brackets": stock_code.startswith("[") & stock_code.endswith("]"),
        }
    )


@job
def sector_code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the integer parsed from each raw sector code, or null if the code fails validation."""
    code_counts = _count_rows_by(read_filing_rows(spark, data_dir), "sector_code")
    return code_counts.withColumn("code", to_integer_code(strip(col("sector_code"))))


@job
def thousands_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amounts by currency and comma format. Irregular commas may be decimal separators."""
    amount_text = col("text")
    raw = read_filing_rows(spark, data_dir).withColumn("text", strip(col("amount")))
    comma_format = (
        when(~amount_text.contains(","), "none")
        .when(amount_text.rlike(_THOUSANDS_GROUPING_PATTERN), "thousands")
        .otherwise("irregular")
    )
    numeric_rows = clean_rows(raw).filter(col("amount").isNotNull())
    return numeric_rows.groupBy("currency", comma_format.alias("commas")).agg(
        count("*").alias("row_count"), try_sum("amount").alias("amount_sum")
    )


@job
def unreadable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with a non-numeric amount, which the loader preserves in ``amount_raw``."""
    non_numeric_rows = clean_rows(read_filing_rows(spark, data_dir)).filter(
        col("amount_raw").isNotNull()
    )
    return non_numeric_rows.select(
        *LOAD_ORDER, "source_file", "corp_name", "account_code", "amount_raw"
    )
