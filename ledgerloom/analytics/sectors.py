"""Sector and market comparisons based on annual separate (non-consolidated) figures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    lit,
    min_by,
    row_number,
    try_sum,
)

from ledgerloom.analytics.figures import pivot_annual_figures
from ledgerloom.functions.numbers import safe_ratio
from ledgerloom.jobs import job
from ledgerloom.operators.keys import select_for_join
from ledgerloom.operators.ranking import with_rank_and_median
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, open_tables

SECTOR_YEAR = ["sector_code", "year"]


def get_company_sectors(tables: Tables) -> DataFrame:
    """Return the ``sector_code`` of each ``corporation`` that has a matching sector."""
    sectors = select_for_join(tables["sector"], "sector", sector_code="code")
    companies = select_for_join(tables["corporation"], "corporation", "sector")
    return companies.join(sectors, "sector").drop("sector")


def revenue_by_market_and_sector(tables: Tables) -> DataFrame:
    """Aggregate yearly revenue by market and sector, with subtotals.

    Each company is counted once, in its first ticker's market, so every level sums to the total.
    """
    first_listings = (
        tables["stock_code"]
        .groupBy("corporation")
        .agg(min_by("market", "id").alias("market_id"))
    )
    revenues = (
        pivot_annual_figures(tables, revenue="std_Revenue")
        .join(get_company_sectors(tables), "corporation")
        .join(first_listings, "corporation")
        .join(
            select_for_join(tables["market"], "market_id", market="name"), "market_id"
        )
    )
    group_cols = ["year", "market", "sector_code"]
    grouped = revenues.groupingSets(
        [group_cols, ["year", "market"], SECTOR_YEAR, ["year"]], *group_cols
    )
    level = lit(["market_sector", "market", "sector", "total"])[grouping_id()]
    totals = grouped.agg(
        level.alias("level"),
        count("*").alias("companies"),
        try_sum("revenue").alias("revenue"),
    )
    return totals.select(
        "year", "level", "market", "sector_code", "companies", "revenue"
    )


def top_companies_by_sector(tables: Tables, top: int = 5) -> DataFrame:
    """Return the ``top`` companies by revenue per sector and year, with their revenue shares.

    ``concentration`` is the Herfindahl index: the sum of squared shares across the whole sector.
    """
    revenue = col("revenue")
    revenues = pivot_annual_figures(tables, revenue="std_Revenue").filter(revenue > 0)
    revenues = materialize(revenues.join(get_company_sectors(tables), "corporation"))
    sector_totals = revenues.groupBy(*SECTOR_YEAR).agg(
        F.sum(revenue.cast("double")).alias("total"),
        F.sum(F.pow(revenue, 2)).alias("squares"),
    )
    # Spark pushes the row_number limit down to each partition before the shuffle.
    rank_window = Window.partitionBy(*SECTOR_YEAR).orderBy(
        revenue.desc(), "corporation"
    )
    ranked = revenues.withColumn("position", row_number().over(rank_window))
    return (
        ranked.filter(col("position") <= top)
        .join(sector_totals, SECTOR_YEAR)
        .join(
            select_for_join(tables["corporation"], "corporation", corp_name="name"),
            "corporation",
        )
        .select(
            *SECTOR_YEAR,
            "position",
            "corporation",
            "corp_name",
            "revenue",
            safe_ratio(revenue, col("total")).alias("share"),
            (col("squares") / F.pow("total", 2)).alias("concentration"),
        )
    )


def compare_margins_to_peers(tables: Tables) -> DataFrame:
    """Return operating margins with the exact median and percentile rank per sector and year."""
    margin = safe_ratio(col("income"), col("revenue")).alias("margin")
    margins = (
        pivot_annual_figures(
            tables, revenue="std_Revenue", income="std_OperatingIncome"
        )
        .select("corporation", "year", margin)
        .dropna()
        .join(get_company_sectors(tables), "corporation")
    )
    return with_rank_and_median(materialize(margins), SECTOR_YEAR, "margin").select(
        "corporation",
        "year",
        "sector_code",
        "margin",
        col("group_size").alias("peers"),
        col("median").alias("median_margin"),
        safe_ratio(col("rows_below"), col("group_size") - 1).alias("percentile"),
    )


@job
def market_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly revenue by market and sector, counting companies with multiple tickers once."""
    return revenue_by_market_and_sector(open_tables(spark, data_dir))


@job
def sector_leaders(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank the largest companies of each sector by revenue, with the sector's concentration."""
    return top_companies_by_sector(open_tables(spark, data_dir), top)


@job
def sector_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each company's operating margin against its sector peers for the same year."""
    return compare_margins_to_peers(open_tables(spark, data_dir))
