"""Jobs that load a single table and its dependencies in a copy of the warehouse.

Use them to preview the rows that a full load would add to that table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ledgerloom.jobs import job
from ledgerloom.plans.loader import Load
from ledgerloom.plans.warehouse import create_working_copy
from ledgerloom.schemas import LOAD_ORDER
from ledgerloom.sources.tables import read_filing_rows, with_typed_amounts


def _merge_into_table_copies(
    spark: SparkSession, data_dir: str, target: str | None, *table_names: str
) -> DataFrame:
    """Merge filing rows into copies of the tables and return the last table with an ``is_new`` flag."""
    store = create_working_copy(spark, data_dir, target, table_names)
    max_id = (
        store.snapshot()[table_names[-1]].agg(coalesce(F.max("id"), lit(0))).scalar()
    )
    load = Load(store.begin(), read_filing_rows(spark, data_dir))
    load.write(table_names)
    return load.commit()[table_names[-1]].withColumn("is_new", col("id") > max_id)


@job
def dim_market(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add new markets found in the filings."""
    return _merge_into_table_copies(spark, data_dir, target, "market")


@job
def dim_sector(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add new industry codes, using the first name filed for each."""
    return _merge_into_table_copies(spark, data_dir, target, "sector")


@job
def dim_report_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add one row per new statement type."""
    return _merge_into_table_copies(spark, data_dir, target, "report_type")


@job
def dim_corporation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add new companies, using name and sector as the natural key."""
    return _merge_into_table_copies(spark, data_dir, target, "sector", "corporation")


@job
def dim_stock_code(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add new tickers, each with the market and company from its first filing."""
    return _merge_into_table_copies(
        spark, data_dir, target, "market", "sector", "corporation", "stock_code"
    )


@job
def fact_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add a report header for each statement that does not have one yet."""
    table_names = ("sector", "report_type", "corporation", "report")
    return _merge_into_table_copies(spark, data_dir, target, *table_names).drop(
        "description"
    )


@job
def fact_report_item(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append one line item per accepted filing row and return the appended items."""
    table_names = ("sector", "report_type", "corporation", "report", "report_item")
    new_items = with_typed_amounts(
        _merge_into_table_copies(spark, data_dir, target, *table_names).filter("is_new")
    )
    line_columns = ("currency", "account_code", "account_name", "amount", "amount_raw")
    return new_items.select("id", *LOAD_ORDER, "report", *line_columns)
