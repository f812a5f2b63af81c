"""Financial ratios, consolidated-to-separate comparisons and common-size statements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_add, try_divide, try_subtract, when

from ledgerloom.analytics.figures import (
    pivot_figures,
    first_matching_amount,
    partition_lines_by_account,
)
from ledgerloom.functions.numbers import safe_ratio
from ledgerloom.functions.periods import ANNUAL, statement_kind
from ledgerloom.jobs import job
from ledgerloom.operators.keys import join_on, select_for_join
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, open_tables, with_typed_amounts


def compute_annual_ratios(tables: Tables) -> DataFrame:
    """Compute margins, leverage, liquidity and return on equity for annual reports with assets.

    A ratio is null if an input figure is missing or its denominator is not positive.
    """
    annual_figures = pivot_figures(
        tables,
        assets="std_Assets",
        current_assets="std_CurrentAssets",
        liabilities="std_Liabilities",
        current_liabilities="std_CurrentLiabilities",
        equity="std_Equity",
        revenue="std_Revenue",
        operating_income="std_OperatingIncome",
        net_income="std_NetIncome",
    ).filter(col("quarter_no") == ANNUAL)
    year_window = Window.partitionBy("corporation", "scope").orderBy(
        col("year").cast("int")
    )
    opening_equity = F.max("equity").over(year_window.rangeBetween(-1, -1))
    mean_equity = try_add("equity", opening_equity).cast("double") / 2
    annual_figures = annual_figures.withColumn("mean_equity", mean_equity)
    ratio_definitions = {
        "operating_margin": ("operating_income", "revenue"),
        "net_margin": ("net_income", "revenue"),
        "debt_to_equity": ("liabilities", "equity"),
        "current_ratio": ("current_assets", "current_liabilities"),
        "return_on_equity": ("net_income", "mean_equity"),
    }
    ratios = [
        safe_ratio(col(numerator), col(denominator)).alias(name)
        for name, (numerator, denominator) in ratio_definitions.items()
    ]
    return annual_figures.dropna(subset="assets").select(
        "corporation", "year", "scope", *ratios
    )


def compare_consolidated_to_separate(tables: Tables) -> DataFrame:
    """Compare consolidated and separate amounts for figures reported in both scopes."""
    scope = col("scope")
    consolidated = col("consolidated_amount")
    separate = col("separate_amount")
    by_account = partition_lines_by_account(tables).groupBy(
        "corporation", "year", "quarter_no", "account_code"
    )
    amounts_by_scope = by_account.agg(
        first_matching_amount(scope == "consolidated").alias("consolidated_amount"),
        first_matching_amount(scope == "separate").alias("separate_amount"),
    )
    return amounts_by_scope.filter(
        consolidated.isNotNull() & separate.isNotNull()
    ).withColumns(
        {
            "difference": try_subtract(consolidated, separate),
            "parent_share": try_divide(
                separate.cast("double"), consolidated.cast("double")
            ),
        }
    )


def compute_common_size_lines(tables: Tables) -> DataFrame:
    """Divide balance-sheet lines by total assets and income-statement lines by revenue.

    Base amounts are pre-aggregated per report and currency so that items are joined only once.
    """
    items = with_typed_amounts(tables["report_item"])
    account_code = col("account_code")
    kind = col("kind")
    statement_kinds = select_for_join(
        tables["report_type"], "report_type", statement_kind(col("name")).alias("kind")
    )
    reports = select_for_join(tables["report"], "report", "report_type").join(
        statement_kinds.filter(kind.isin("balance", "income")), "report_type"
    )
    base_amount = when(kind == "balance", col("assets")).otherwise(col("revenue"))
    base_amounts = (
        items.groupBy("report", "currency")
        .agg(
            first_matching_amount(account_code == "std_Assets").alias("assets"),
            first_matching_amount(account_code == "std_Revenue").alias("revenue"),
        )
        .join(reports, "report")
        .select("report", "currency", base_amount.alias("base_amount"))
    )
    lines = join_on(
        items.dropna(subset="amount"), materialize(base_amounts), ["report", "currency"]
    )
    return lines.select(
        col("id").alias("item_id"),
        "report",
        "account_code",
        "amount",
        "base_amount",
        safe_ratio(col("amount"), col("base_amount")).alias("share"),
    )


@job
def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's yearly margins, leverage, liquidity and return on equity."""
    return compute_annual_ratios(open_tables(spark, data_dir))


@job
def consolidated_vs_separate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's consolidated amounts with the parent company's separate amounts."""
    return compare_consolidated_to_separate(open_tables(spark, data_dir))


@job
def common_size_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express statement lines as shares of assets or revenue, to compare companies of any size."""
    return compute_common_size_lines(open_tables(spark, data_dir))
