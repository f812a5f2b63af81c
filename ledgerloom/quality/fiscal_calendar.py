"""Fiscal calendar checks: missing periods, invalid closing dates and filing delays."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    explode,
    floor,
    format_string,
    last_day,
    lead,
    sequence,
    struct,
    to_date,
    when,
)

from ledgerloom.feed.cleaning import get_accepted_headers
from ledgerloom.functions.periods import (
    LATE_AFTER_DAYS,
    period_index,
    quarter_no,
    to_closing_date,
)
from ledgerloom.jobs import job
from ledgerloom.operators.keys import first_per_key
from ledgerloom.schemas import LOAD_ORDER, STATEMENT_KEY, VERSION_ORDER
from ledgerloom.sources.tables import open_tables, read_filing_rows


def find_missing_periods(reports: DataFrame) -> DataFrame:
    """Return the periods with no report between a company's first and last filed periods.

    A company is only expected to file those quarters that it has filed in some year. The windows
    run over a company's distinct periods, so they hold at most four rows per year.
    """
    period = col("period")
    period_idx = period_index(col("year"), quarter_no(col("quarter")))
    filed_periods = (
        reports.select("corporation", period_idx.alias("period")).dropna().distinct()
    )
    company_window = Window.partitionBy("corporation")
    spans = filed_periods.withColumns(
        {
            "next_period": lead(period).over(company_window.orderBy(period)),
            "usual_quarters": collect_set(period % 4).over(company_window),
        }
    )
    gap_periods = sequence(period + 1, col("next_period") - 1)
    gaps = spans.filter(col("next_period") > period + 1).withColumn(
        "gap", explode(gap_periods)
    )
    return gaps.filter(array_contains("usual_quarters", col("gap") % 4)).select(
        "corporation",
        *_year_and_quarter(col("gap")),
        *_year_and_quarter(period, "last_filed_"),
    )


def _year_and_quarter(period: Column, prefix: str = "") -> list[Column]:
    return [
        format_string("%04d", floor(period / 4)).alias(f"{prefix}year"),
        (period % 4 + 1).alias(f"{prefix}quarter_no"),
    ]


def find_closing_date_problems(raw: DataFrame) -> DataFrame:
    """Return statements whose closing date is missing, unparseable or off their fiscal calendar."""
    headers = get_accepted_headers(raw).select(
        *STATEMENT_KEY, "fiscal_month", *LOAD_ORDER
    )
    statements = first_per_key(headers, STATEMENT_KEY, LOAD_ORDER)

    closing_date = to_closing_date(col("period_end"))
    month = col("fiscal_month")
    year_end_month = when(month.rlike(r"\A(?:0?[1-9]|1[0-2])\z"), month).try_cast("int")
    expected_month = (year_end_month + 3 * quarter_no(col("report_kind")) - 1) % 12 + 1
    problem = (
        when(col("period_end").isNull(), "missing_date")
        .when(closing_date.isNull(), "invalid_date")
        .when(closing_date != last_day(closing_date), "not_month_end")
        .when(expected_month.isNull(), "unknown_calendar")
        .when(F.month(closing_date) != expected_month, "wrong_month")
    )
    checked = statements.select(
        *STATEMENT_KEY, "fiscal_month", problem.alias("problem")
    )
    return checked.dropna(subset="problem")


def summarize_filing_delays(raw: DataFrame) -> DataFrame:
    """Summarize each company's reissues and delays from closing date to first receipt.

    Statements without a parseable closing date are counted, but their delay is null.
    """
    statements = get_accepted_headers(raw, "received_at").groupBy(*STATEMENT_KEY)
    version = struct(*VERSION_ORDER)
    arrivals = statements.agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    delay = date_diff(to_date("first.received_at"), to_closing_date(col("period_end")))
    return arrivals.groupBy("corp_name").agg(
        count("*").alias("statements"),
        count_if(delay > LATE_AFTER_DAYS).alias("late"),
        count_if(col("first") != col("last")).alias("reissued"),
        avg(delay).alias("mean_days"),
        F.max(delay).alias("most_days"),
    )


@job
def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each company's filing delay, to determine when a period's figures are complete."""
    return summarize_filing_delays(read_filing_rows(spark, data_dir))


@job
def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods for which a company's expected report is missing from the warehouse."""
    return find_missing_periods(open_tables(spark, data_dir)["report"])


@job
def closing_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements with an invalid closing date. A load stores these dates as text."""
    return find_closing_date_problems(read_filing_rows(spark, data_dir))
