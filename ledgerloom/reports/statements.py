"""Statement line items enriched with company, market and period."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from ledgerloom.functions.text import matches_wildcards
from ledgerloom.jobs import job
from ledgerloom.operators.keys import select_for_join
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, open_tables, with_text_amounts

# Maximum number of report headers to collect to the driver for pruning the item scan.
MAX_PREFETCHED_HEADERS = 10_000


def statement_history(
    tables: Tables, corp_name: str | None = None, type_pattern: str | None = None
) -> DataFrame:
    """Return listed companies' line items sorted by closing date, optionally for one company.

    ``type_pattern`` filters statement types with the wildcards ``%`` and ``_``. Each item appears
    once per ticker of its company, so sums over the result can double count, and companies without
    a ticker are excluded. Amounts are strings, so that unparseable values appear as filed.
    """
    headers = _listed_reports(tables, corp_name, type_pattern)
    items = with_text_amounts(tables["report_item"])
    items = items.select("id", "report", "account_code", "account_name", "amount")
    if corp_name is not None and (prefetched := _collect_if_small(headers)) is not None:
        # One company is usually a tiny part of the warehouse, so its report ids prune the scan.
        report_ids = (
            ", ".join(map(str, prefetched["report"].unique().to_pylist())) or "NULL"
        )
        items = items.filter(f"report IN ({report_ids})")
        headers = broadcast(
            headers.sparkSession.createDataFrame(prefetched, headers.schema)
        )
    else:
        # Spark overestimates the six-table join and would treat the items as the smaller side.
        headers = materialize(headers)
    # Dates are heavily skewed. Adding the id to the sort key lets one date span many partitions.
    lines = items.join(headers, "report").orderBy("date", "id")
    return lines.select(
        "corp_name",
        "market",
        "year",
        "quarter",
        "name",
        "date",
        "account_code",
        "account_name",
        "amount",
    )


def _listed_reports(
    tables: Tables, corp_name: str | None, type_pattern: str | None
) -> DataFrame:
    """Return the report headers of listed companies, one row per report and ticker."""
    companies = select_for_join(
        tables["corporation"], "corporation", "sector", corp_name="name"
    )
    report_types = select_for_join(tables["report_type"], "report_type", "name")
    if corp_name is not None:
        companies = companies.filter(col("corp_name") == corp_name)
    if type_pattern is not None:
        report_types = report_types.filter(matches_wildcards(col("name"), type_pattern))
    companies = companies.join(
        select_for_join(tables["sector"], "sector"), "sector", "left_semi"
    )
    listings = (
        tables["stock_code"]
        .select("corporation", col("market").alias("market_id"))
        .join(companies, "corporation")
        .join(
            select_for_join(tables["market"], "market_id", market="name"), "market_id"
        )
    )
    reports = tables["report"].withColumnRenamed("id", "report")
    return (
        reports.join(listings, "corporation")
        .join(report_types, "report_type")
        .select("report", "corp_name", "market", "year", "quarter", "name", "date")
    )


def _collect_if_small(headers: DataFrame) -> pa.Table | None:
    collected = headers.limit(MAX_PREFETCHED_HEADERS + 1).toArrow()
    return collected if collected.num_rows <= MAX_PREFETCHED_HEADERS else None


def items_by_account(tables: Tables, pattern: str) -> DataFrame:
    """Filter items by a wildcard pattern on account code, adding period and company if known."""
    items = with_text_amounts(tables["report_item"])
    items = select_for_join(
        items, "item_id", "account_code", "account_name", "amount", "report"
    )
    reports = select_for_join(
        tables["report"], "report", "year", "quarter", "corporation"
    )
    companies = select_for_join(tables["corporation"], "corporation", corp_name="name")
    return (
        items.filter(matches_wildcards(col("account_code"), pattern))
        .join(reports.join(companies, "corporation", "left"), "report", "left")
        .drop("report", "corporation")
    )


@job
def company_statements(
    spark: SparkSession,
    data_dir: str,
    company: str = "솔뫼별찬지주",
    type_pattern: str = "%포괄손익%연결%",
) -> DataFrame:
    """List one company's line items over time, by default its consolidated comprehensive income."""
    return statement_history(open_tables(spark, data_dir), company, type_pattern)


@job
def all_company_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line items of all listed companies in date order."""
    return statement_history(open_tables(spark, data_dir))


@job
def search_accounts(
    spark: SparkSession, data_dir: str, pattern: str = "std_%cash%flow"
) -> DataFrame:
    """Find line items whose account code matches a wildcard pattern, across all companies."""
    return items_by_account(open_tables(spark, data_dir), pattern)
