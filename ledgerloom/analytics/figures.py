"""Deduplicate report items into one amount per company, period and account.

Reloaded and reissued files create duplicate accounts within a report, so amounts are never summed.
A *figure* is the first stored amount in KRW per company, year, quarter, scope and account.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, when

from ledgerloom.functions.periods import ANNUAL, is_year, quarter_no, statement_scope
from ledgerloom.functions.text import PLACEHOLDER
from ledgerloom.jobs import job
from ledgerloom.operators.dealing import choose_num_partitions
from ledgerloom.operators.keys import with_hash_join_hint, select_for_join
from ledgerloom.schemas import HOME_CURRENCY
from ledgerloom.sources.parquet import write_parquet
from ledgerloom.sources.tables import Tables, open_tables, with_typed_amounts

PERIOD = ("corporation", "year", "quarter_no", "scope")

KEY_FIGURES = {
    "assets": "std_Assets",
    "liabilities": "std_Liabilities",
    "equity": "std_Equity",
    "revenue": "std_Revenue",
    "operating_income": "std_OperatingIncome",
    "net_income": "std_NetIncome",
    "operating_cash_flow": "std_OperatingCashFlow",
}


def first_matching_amount(condition: Column | None = None) -> Column:
    """Build an aggregate for the first non-null amount, by item id, that matches ``condition``."""
    is_eligible = col("amount").isNotNull()
    if condition is not None:
        is_eligible &= condition
    return min_by("amount", when(is_eligible, col("id")))


def get_figure_lines(tables: Tables) -> DataFrame:
    """Return KRW items that have an account code, with their company, year, quarter and scope."""
    report_types = tables["report_type"].filter(col("name").isNotNull())
    scopes = select_for_join(
        report_types, "report_type", statement_scope(col("name")).alias("scope")
    )
    reports = (
        tables["report"]
        .withColumn("quarter_no", quarter_no(col("quarter")))
        .filter(is_year(col("year")))
        .dropna(subset=["corporation", "quarter_no"])
    )
    items = tables["report_item"].filter(
        (col("currency") == HOME_CURRENCY) & (col("account_code") != PLACEHOLDER)
    )
    lines = with_typed_amounts(items).select("id", "report", "account_code", "amount")
    periods = select_for_join(
        reports, "report", "corporation", "year", "quarter_no", "report_type"
    )
    periods = periods.join(scopes, "report_type")
    return lines.join(with_hash_join_hint(periods, tables["report"].count()), "report")


def partition_lines_by_account(tables: Tables) -> DataFrame:
    """Repartition :func:`get_figure_lines` by company and account into bounded-size partitions.

    Aggregations and windows that include these keys need no further shuffle.
    """
    items = tables["report_item"]
    num_partitions = choose_num_partitions(items.sparkSession, items.count())
    return get_figure_lines(tables).repartition(
        num_partitions, "corporation", "account_code"
    )


def get_figures(tables: Tables) -> DataFrame:
    """Return one row per figure. Period and account filters are pushed down to the table scans."""
    by_account = partition_lines_by_account(tables).groupBy(*PERIOD, "account_code")
    return by_account.agg(first_matching_amount().alias("amount")).filter(
        col("amount").isNotNull()
    )


def pivot_figures(tables: Tables, /, **accounts: str) -> DataFrame:
    """Pivot ``accounts`` into columns, with one row per company and period that has any of them."""
    account_code = col("account_code")
    by_period = (
        get_figure_lines(tables)
        .filter(account_code.isin(*accounts.values()))
        .groupBy(*PERIOD)
    )
    pivoted = by_period.agg(
        *(
            first_matching_amount(account_code == code).alias(name)
            for name, code in accounts.items()
        )
    )
    return pivoted.dropna(how="all", subset=list(accounts))


def pivot_annual_figures(tables: Tables, /, **accounts: str) -> DataFrame:
    """Return :func:`pivot_figures` for annual separate (non-consolidated) reports only."""
    is_annual_separate = (col("quarter_no") == ANNUAL) & (col("scope") == "separate")
    return (
        pivot_figures(tables, **accounts)
        .filter(is_annual_separate)
        .drop("quarter_no", "scope")
    )


@job
def key_figures(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a wide table of key figures with one row per company and period."""
    tables = open_tables(spark, data_dir)
    company_names = select_for_join(
        tables["corporation"], "corporation", corp_name="name"
    )
    figures = pivot_figures(tables, **KEY_FIGURES).join(
        company_names, "corporation", "left"
    )
    return write_parquet(figures.select(*PERIOD, "corp_name", *KEY_FIGURES), target)
