"""Year-over-year growth and quarterly trends.

Windows are partitioned by company, scope and account, so they hold at most one figure per quarter.
They use range frames rather than row frames, so an earlier period never replaces a missing one.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_add, try_subtract, when

from ledgerloom.analytics.figures import get_figures
from ledgerloom.functions.numbers import safe_ratio
from ledgerloom.functions.periods import ANNUAL, period_index
from ledgerloom.jobs import job
from ledgerloom.sources.tables import Tables, open_tables

# The main accounts that are filed as year-to-date totals.
FLOW_ACCOUNTS = (
    "std_Revenue",
    "std_OperatingIncome",
    "std_NetIncome",
    "std_OperatingCashFlow",
)


def compute_yoy_growth(tables: Tables) -> DataFrame:
    """Compute year-over-year growth for each figure. A smaller loss counts as positive growth."""
    account_window = Window.partitionBy(
        "corporation", "quarter_no", "scope", "account_code"
    )
    prior_year_window = account_window.orderBy(col("year").cast("int")).rangeBetween(
        -1, -1
    )
    figures = get_figures(tables).withColumn(
        "previous_amount", F.max("amount").over(prior_year_window)
    )
    change = try_subtract("amount", "previous_amount")
    return figures.withColumn("growth", safe_ratio(change, F.abs("previous_amount")))


def compute_quarterly_flows(tables: Tables) -> DataFrame:
    """Compute single-quarter and trailing-twelve-month amounts for each year-to-date flow."""
    flows = get_figures(tables).filter(col("account_code").isin(*FLOW_ACCOUNTS))
    quarter = col("quarter_no")
    ytd = col("year_to_date")
    account_window = Window.partitionBy("corporation", "scope", "account_code")
    period_window = account_window.orderBy(period_index(col("year"), quarter))

    prior_quarter_ytd = F.max(ytd).over(period_window.rangeBetween(-1, -1))
    prior_year_ytd = F.max(ytd).over(period_window.rangeBetween(-4, -4))
    prior_year_total = F.max(when(quarter == ANNUAL, ytd)).over(
        period_window.rangeBetween(-3, -1)
    )
    quarter_amount = try_subtract(ytd, prior_quarter_ytd)
    ttm_amount = try_add(ytd, try_subtract(prior_year_total, prior_year_ytd))
    return flows.withColumnRenamed("amount", "year_to_date").withColumns(
        {
            "quarter_amount": when(quarter == 1, ytd).otherwise(quarter_amount),
            "trailing_amount": when(quarter == ANNUAL, ytd).otherwise(ttm_amount),
        }
    )


@job
def account_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every account of every company with the same period one year earlier."""
    return compute_yoy_growth(open_tables(spark, data_dir))


@job
def quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive single-quarter and trailing-twelve-month flows from year-to-date reports."""
    return compute_quarterly_flows(open_tables(spark, data_dir))
