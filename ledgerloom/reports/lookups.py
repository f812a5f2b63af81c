"""Report lookups by company, statement type and period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.jobs import job
from ledgerloom.reports.contents import enrich_reports
from ledgerloom.sources.tables import Tables, open_tables


def filter_reports(tables: Tables, **filters: str | None) -> DataFrame:
    """Return the reports that match all equality filters. Filters set to ``None`` are ignored.

    Filter on any of ``corp_name``, ``statement_type``, ``year``, ``quarter`` and ``date``.
    """
    reports = enrich_reports(tables).select(
        col("report").alias("report_id"),
        "corp_name",
        "statement_type",
        "year",
        "quarter",
        "date",
    )
    for column, value in filters.items():
        if value is not None:
            reports = reports.filter(col(column) == value)
    return reports


@job
def reports_of_period(
    spark: SparkSession, data_dir: str, year: str = "2019", quarter: str = "사업보고서"
) -> DataFrame:
    """List the reports filed for a given year and report kind."""
    return filter_reports(open_tables(spark, data_dir), year=year, quarter=quarter)


@job
def find_report(
    spark: SparkSession,
    data_dir: str,
    company: str = "솔뫼별찬지주",
    year: str = "2019",
    quarter: str = "사업보고서",
    statement_type: str | None = None,
    date: str | None = None,
) -> DataFrame:
    """Return the company's matching report with the lowest id, or no rows if none matches."""
    matches = filter_reports(
        open_tables(spark, data_dir),
        corp_name=company,
        statement_type=statement_type,
        year=year,
        quarter=quarter,
        date=date,
    )
    return matches.orderBy("report_id").limit(1)
