"""Accounting consistency and anomaly checks on the stored amounts."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    lag,
    lit,
    ltrim,
    substring,
    try_multiply,
    try_subtract,
    when,
)

from ledgerloom.analytics.figures import PERIOD, pivot_figures, first_matching_amount
from ledgerloom.functions.periods import ANNUAL
from ledgerloom.jobs import job
from ledgerloom.operators.keys import select_for_join
from ledgerloom.sources.tables import Tables, open_tables, with_typed_amounts

BALANCE_TOTALS = {
    "assets": "std_Assets",
    "liabilities": "std_Liabilities",
    "equity": "std_Equity",
}

# Expected frequency of each leading digit under Benford's law.
BENFORD_SHARES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}


def balance_differences(items: DataFrame) -> DataFrame:
    """Return assets minus liabilities and equity, and a status, per report with a balance total."""
    code = col("account_code")
    total_items = with_typed_amounts(items.filter(code.isin(*BALANCE_TOTALS.values())))
    totals = (
        total_items.filter(col("report").isNotNull())
        .groupBy("report")
        .agg(
            *(
                first_matching_amount(code == total_code).alias(name)
                for name, total_code in BALANCE_TOTALS.items()
            )
        )
    )
    difference = try_subtract(try_subtract("assets", "liabilities"), "equity")
    status = (
        when(difference.isNull(), "incomplete")
        .when(difference == 0, "balanced")
        .otherwise("unbalanced")
    )
    return totals.withColumns({"difference": difference, "status": status})


def cash_differences(tables: Tables) -> DataFrame:
    """Return balance-sheet cash minus cash-flow closing cash for each company and period."""
    cash = pivot_figures(tables, balance_cash="std_Cash", closing_cash="std_CashAtEnd")
    balance = col("balance_cash")
    closing = col("closing_cash")
    status = (
        when(closing.isNull(), "balance_only")
        .when(balance.isNull(), "flow_only")
        .when(balance == closing, "agrees")
        .otherwise("differs")
    )
    return cash.withColumns(
        {"difference": try_subtract(balance, closing), "status": status}
    )


def cash_movements(tables: Tables) -> DataFrame:
    """Compute three differences per cash-flow statement: zero if reconciled, null if unknown.

    ``opening_gap`` is the opening cash minus the closing cash of the previous annual report,
    ``activity_gap`` is the net change minus the operating, investing and financing cash flows, and
    ``closing_gap`` is the closing cash minus the opening cash and the net change.
    """
    flows = pivot_figures(
        tables,
        opening_cash="std_CashAtStart",
        operating="std_OperatingCashFlow",
        investing="std_InvestingCashFlow",
        financing="std_FinancingCashFlow",
        net_change="std_NetCashChange",
        closing_cash="std_CashAtEnd",
    )
    year_window = Window.partitionBy("corporation", "scope").orderBy(
        col("year").cast("int")
    )
    year_end_cash = when(col("quarter_no") == ANNUAL, col("closing_cash"))
    gap_terms = {
        "opening_gap": [
            "opening_cash",
            F.max(year_end_cash).over(year_window.rangeBetween(-1, -1)),
        ],
        "activity_gap": ["net_change", "operating", "investing", "financing"],
        "closing_gap": ["closing_cash", "opening_cash", "net_change"],
    }
    return flows.select(
        *PERIOD,
        "opening_cash",
        "net_change",
        "closing_cash",
        *(reduce(try_subtract, terms).alias(name) for name, terms in gap_terms.items()),
    )


def find_asset_jumps(tables: Tables, factor: int = 100) -> DataFrame:
    """Find total assets that rose or fell at least ``factor``-fold since the previous report."""
    assets = col("assets")
    previous = col("previous_assets")
    period_window = Window.partitionBy("corporation", "scope").orderBy(
        "year", "quarter_no"
    )
    is_jump_up = assets >= try_multiply(previous, lit(factor))
    is_jump_down = try_multiply(assets, lit(factor)) <= previous
    return (
        pivot_figures(tables, assets="std_Assets")
        .filter(assets > 0)
        .select("corporation", "scope", "year", "quarter_no", "assets")
        .withColumn("previous_assets", lag(assets).over(period_window))
        .withColumn("direction", when(is_jump_up, "up").when(is_jump_down, "down"))
        .dropna(subset="direction")
    )


def benford_deviations(tables: Tables) -> DataFrame:
    """Compute the mean absolute deviation of leading digits from Benford's law per company."""
    digit = substring(ltrim(col("amount").cast("string"), lit("-0.")), 1, 1)
    digits = with_typed_amounts(tables["report_item"]).select(
        "report", digit.alias("digit")
    )
    report_counts = digits.groupBy("report").agg(
        *(count_if(col("digit") == str(d)).alias(f"digit_{d}") for d in BENFORD_SHARES)
    )
    reports = select_for_join(tables["report"], "report", "corporation")
    company_counts = (
        report_counts.join(reports.filter(col("corporation").isNotNull()), "report")
        .groupBy("corporation")
        .agg(array(*(F.sum(f"digit_{d}") for d in BENFORD_SHARES)).alias("counts"))
    )
    counts = col("counts")
    amount_count = col("amounts")
    deviations = [
        F.abs(counts[d - 1] / amount_count - share)
        for d, share in BENFORD_SHARES.items()
    ]
    return (
        company_counts.withColumn("amounts", sum(counts[d - 1] for d in BENFORD_SHARES))
        .filter(amount_count > 0)
        .select(
            "corporation",
            "amounts",
            array_position(counts, array_max(counts))
            .cast("int")
            .alias("commonest_digit"),
            (sum(deviations) / len(deviations)).alias("deviation"),
        )
    )


@job
def balance_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for every stored balance sheet that assets equal liabilities plus equity."""
    return balance_differences(open_tables(spark, data_dir)["report_item"])


@job
def cash_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cash-flow statement's closing cash matches that period's balance sheet."""
    return cash_differences(open_tables(spark, data_dir))


@job
def cash_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile opening cash with the prior year's close, and the change in cash with the flows."""
    return cash_movements(open_tables(spark, data_dir))


@job
def unit_scale_jumps(
    spark: SparkSession, data_dir: str, factor: int = 100
) -> DataFrame:
    """Flag total assets that change at least ``factor``-fold, which suggests a unit error."""
    return find_asset_jumps(open_tables(spark, data_dir), factor)


@job
def leading_digit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each company's amounts for leading digits that deviate from Benford's law."""
    return benford_deviations(open_tables(spark, data_dir))
