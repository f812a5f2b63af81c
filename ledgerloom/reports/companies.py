"""Company listings from the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ledgerloom.jobs import job
from ledgerloom.operators.keys import (
    anti_join,
    join_on,
    select_for_join,
    semi_join,
    with_min_matching_id,
)
from ledgerloom.sources.tables import Tables, open_tables

# Korean column headings for the sector listing: "industry" and "company".
KOREAN_HEADINGS = {"sector_name": "업종", "corp_name": "회사"}


def sector_listing(tables: Tables, korean_headings: bool = False) -> DataFrame:
    """Return all company rows with a matching sector, sorted by sector name."""
    companies = tables["corporation"].select(
        "id", "sector", col("name").alias("corp_name")
    )
    sectors = select_for_join(tables["sector"], "sector", sector_name="name")
    sorted_companies = join_on(companies, sectors, ["sector"]).orderBy(
        "sector_name", "id"
    )
    listing = sorted_companies.select("sector_name", "corp_name")
    return listing.withColumnsRenamed(KOREAN_HEADINGS) if korean_headings else listing


def unlisted_companies(tables: Tables) -> DataFrame:
    """Return companies with reports but no ticker, flagged if a same-name company has one."""
    listed_ids = tables["stock_code"].select("corporation")
    companies = select_for_join(tables["corporation"], "corporation", corp_name="name")
    reports = select_for_join(tables["report"], "report", "corporation")
    listed_names = (
        semi_join(companies.dropna(subset="corp_name"), listed_ids, ["corporation"])
        .select("corp_name", lit(True).alias("name_has_ticker"))
        .distinct()
    )
    filing_counts = (
        anti_join(reports, listed_ids, ["corporation"])
        .join(tables["report_item"].groupBy("report").count(), "report", "left")
        .groupBy("corporation")
        .agg(
            count("*").alias("reports"), coalesce(F.sum("count"), lit(0)).alias("items")
        )
    )
    unlisted = companies.join(filing_counts, "corporation")
    return join_on(unlisted, listed_names, ["corp_name"], "left").fillna(
        False, "name_has_ticker"
    )


@job
def companies_by_sector(
    spark: SparkSession, data_dir: str, korean_headings: bool = False
) -> DataFrame:
    """List the stored companies by sector name."""
    return sector_listing(open_tables(spark, data_dir), korean_headings)


@job
def companies_without_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies omitted from the statement history for lack of a ticker, e.g. after a rename."""
    return unlisted_companies(open_tables(spark, data_dir))


@job
def ambiguous_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List company rows whose reports resolve to another row: the lowest id with the same name."""
    companies = open_tables(spark, data_dir)["corporation"].dropna(subset="name")
    resolved = with_min_matching_id(companies, "reports_go_to", companies, name="name")
    return resolved.filter(col("id") != col("reports_go_to")).drop("description")


@job
def listed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies eligible for the statement history: those with a sector and a ticker."""
    tables = open_tables(spark, data_dir)
    tickers = tables["stock_code"].join(
        select_for_join(tables["market"], "market"), "market", "left_semi"
    )
    companies = select_for_join(
        tables["corporation"], "corporation", "sector", corp_name="name"
    )
    with_sector = semi_join(
        companies, select_for_join(tables["sector"], "sector"), ["sector"]
    )
    return semi_join(with_sector, tickers, ["corporation"])
