"""Streaming aggregations over incoming filings.

Statements can arrive years late and none may be dropped, so there are no watermarks. Each
aggregation is order-independent, and its state is one small row per ticker, filing or file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    date_diff,
    greatest,
    size,
    struct,
    to_date,
    trunc,
    when,
)

from ledgerloom.feed.cleaning import accepted_rows, clean_rows
from ledgerloom.functions.periods import (
    LATE_AFTER_DAYS,
    statement_scope,
    statement_kind,
    to_closing_date,
)
from ledgerloom.jobs import job
from ledgerloom.schemas import ARRIVAL_ORDER
from ledgerloom.sources.store import create_empty_store
from ledgerloom.sources.tables import read_filing_rows
from ledgerloom.streaming.keyed_table import KeyedTable
from ledgerloom.streaming.runner import replay_deliveries

FILING_KEY = ("corp_name", "year", "report_kind", "scope")


def ticker_register(raw_df: DataFrame) -> DataFrame:
    """Return each ticker's earliest company and market, with its first and last seen dates."""
    earliest = F.min(struct(*ARRIVAL_ORDER, "corp_name", "market", "sector_code"))
    by_ticker = accepted_rows(raw_df).groupBy("stock_code")
    tickers_df = by_ticker.agg(
        earliest.alias("earliest"),
        to_date(F.max("received_at")).alias("last_seen_on"),
        count("*").alias("row_count"),
    )
    return tickers_df.select(
        "stock_code",
        "earliest.corp_name",
        "earliest.market",
        "earliest.sector_code",
        to_date("earliest.received_at").alias("first_seen_on"),
        "last_seen_on",
        "row_count",
    )


def filing_arrivals(raw_df: DataFrame) -> DataFrame:
    """Return the first arrival dates of each filing's three statements, and its completion date."""
    kind = col("kind")
    statement_type = col("statement_type")
    accepted_df = accepted_rows(raw_df).withColumns(
        {
            "kind": statement_kind(statement_type),
            "scope": statement_scope(statement_type),
        }
    )
    arrival_dates = {
        f"{name}_on": to_date(F.min(when(kind == name, col("received_at"))))
        for name in ("balance", "income", "cash_flow")
    }
    filings_df = accepted_df.groupBy(*FILING_KEY).agg(
        *(expr.alias(name) for name, expr in arrival_dates.items())
    )
    is_complete = size(array_compact(array(*arrival_dates))) == len(arrival_dates)
    return filings_df.dropna(how="all", subset=list(arrival_dates)).withColumn(
        "complete_on", when(is_complete, greatest(*arrival_dates))
    )


def intake_by_file(raw_df: DataFrame) -> DataFrame:
    """Count total, rejected, missing-amount and late rows per week and file."""
    is_accepted = col("is_accepted")
    received_date = to_date("received_at")
    is_late = (
        date_diff(received_date, to_closing_date(col("period_end"))) > LATE_AFTER_DAYS
    )
    by_file = clean_rows(raw_df).groupBy(
        trunc(received_date, "week").alias("week_start"), "file_seq"
    )
    return by_file.agg(
        count("*").alias("row_count"),
        count_if(~is_accepted).alias("rejected_rows"),
        count_if(is_accepted & col("amount").isNull()).alias("missing_amounts"),
        count_if(is_accepted & is_late).alias("late_rows"),
    )


def intake_by_week(file_stats_df: DataFrame) -> DataFrame:
    """Roll up :func:`intake_by_file` by week, as a streaming query cannot count distinct files."""
    return file_stats_df.groupBy("week_start").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("files"),
        *(
            F.sum(name).alias(name)
            for name in ("rejected_rows", "missing_amounts", "late_rows")
        ),
    )


@job
def stream_new_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a table of tickers with the company, market and date of each one's first arrival."""
    table = KeyedTable(
        create_empty_store(spark, target), "ticker_register", ["stock_code"]
    )
    for stream_df in replay_deliveries(read_filing_rows(spark, data_dir)):
        table.follow(ticker_register(stream_df)).awaitTermination()
    return table.read()


@job
def stream_filing_completeness(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track when a company's balance sheet, income and cash-flow statements have all arrived."""
    table = KeyedTable(create_empty_store(spark, target), "filing_arrivals", FILING_KEY)
    for stream_df in replay_deliveries(read_filing_rows(spark, data_dir)):
        table.follow(filing_arrivals(stream_df)).awaitTermination()
    return table.read()


@job
def stream_weekly_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track weekly ingestion metrics: volume, rejected rows, missing amounts and late rows."""
    table = KeyedTable(
        create_empty_store(spark, target), "intake", ["week_start", "file_seq"]
    )
    for stream_df in replay_deliveries(read_filing_rows(spark, data_dir)):
        table.follow(intake_by_file(stream_df)).awaitTermination()
    return intake_by_week(table.read())
