"""Denormalized views of the warehouse, with lineage back to the source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, try_sum

from ledgerloom.operators.keys import select_for_join
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, with_typed_amounts


def enrich_reports(
    tables: Tables, company_attributes: DataFrame | None = None
) -> DataFrame:
    """Inner join reports to their company and type, adding ``corp_name`` and ``statement_type``.

    ``company_attributes`` supplies extra columns through a left join on ``corporation``.
    """
    companies = select_for_join(tables["corporation"], "corporation", corp_name="name")
    if company_attributes is not None:
        companies = companies.join(company_attributes, "corporation", "left")
    report_types = select_for_join(
        tables["report_type"], "report_type", statement_type="name"
    )
    reports = tables["report"].withColumnRenamed("id", "report").drop("description")
    return reports.join(companies, "corporation").join(report_types, "report_type")


def items_with_lineage(tables: Tables) -> DataFrame:
    """Return each line item with its source file, row number, report, company and sector."""
    sectors = select_for_join(
        tables["sector"], "sector", sector_code="code", sector_name="name"
    )
    ticker_counts = (
        tables["stock_code"].groupBy("corporation").agg(count("*").alias("tickers"))
    )
    companies = (
        select_for_join(tables["corporation"], "corporation", "sector")
        .join(ticker_counts, "corporation", "left")
        .fillna(0, "tickers")
        .join(sectors, "sector")
    )
    reports = materialize(enrich_reports(tables, companies))
    items = with_typed_amounts(tables["report_item"]).drop("year")
    return items.join(reports, "report").select(
        col("id").alias("item_id"),
        "source_file",
        "row_no",
        col("report").alias("report_id"),
        col("corporation").alias("corporation_id"),
        "corp_name",
        "sector_code",
        "sector_name",
        "tickers",
        "statement_type",
        "year",
        "quarter",
        "date",
        "currency",
        "account_code",
        "account_name",
        "amount",
    )


def report_totals(tables: Tables) -> DataFrame:
    """Return the source file count, item count and total amount for each report that has items."""
    items = with_typed_amounts(tables["report_item"])
    totals = items.groupBy("report").agg(
        count_distinct("source_file").alias("files"),
        count("*").alias("items"),
        try_sum("amount").alias("amount_sum"),
    )
    return totals.join(enrich_reports(tables), "report").select(
        col("report").alias("report_id"),
        "corp_name",
        "statement_type",
        "year",
        "quarter",
        "date",
        "files",
        "items",
        "amount_sum",
    )
