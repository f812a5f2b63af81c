"""Anomaly detection that ranks reports by the robust z-scores of their financial indicators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hypot,
    lit,
    log10,
    percentile_approx,
    try_subtract,
    when,
)

from ledgerloom.analytics.figures import KEY_FIGURES, first_matching_amount
from ledgerloom.analytics.sectors import get_company_sectors
from ledgerloom.functions.numbers import safe_ratio
from ledgerloom.functions.periods import quarter_no, statement_scope
from ledgerloom.jobs import job
from ledgerloom.operators.keys import join_on, last_per_key
from ledgerloom.operators.numbering import with_global_row_number
from ledgerloom.reports.contents import enrich_reports
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, open_tables, with_typed_amounts

ACCOUNTS = KEY_FIGURES | {
    "current_assets": "std_CurrentAssets",
    "closing_cash": "std_CashAtEnd",
}

# Grouping columns for each baseline level, from the broadest to the narrowest.
BASELINE_GROUPS = {
    "all": [],
    "sector": ["sector_code"],
    "own": ["corporation", "scope"],
}

# Lower bound on the spread, so that a low-variance company is not flagged for a tiny change.
MIN_SPREAD = 0.05

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def _indicators() -> dict[str, Column]:
    """Return the log-size and ratio indicators. Each is null if its input figures are missing."""
    assets = col("assets")
    revenue = col("revenue")
    cash = col("closing_cash")
    imbalance = try_subtract(try_subtract(assets, "liabilities"), "equity")
    return {
        "log_assets": log10(assets),
        "log_quarterly_revenue": log10(safe_ratio(revenue, quarter_no(col("quarter")))),
        "log_closing_cash": log10(cash),
        "liabilities_to_assets": safe_ratio(col("liabilities"), assets),
        "current_assets_to_assets": safe_ratio(col("current_assets"), assets),
        "imbalance_to_assets": safe_ratio(imbalance, assets),
        "operating_margin": safe_ratio(col("operating_income"), revenue),
        "net_margin": safe_ratio(col("net_income"), revenue),
    }


def score_report_anomalies(tables: Tables) -> DataFrame:
    """Rank reports that have key figures by descending anomaly score, with their top indicator.

    Each indicator gets a robust z-score (median and IQR) against the company's reports (``own_z``)
    and against its sector (``sector_z``). A report's ``score`` is the root mean square of the two
    for its most anomalous ``indicator``.

    Small samples are unreliable, so a baseline from n values is shrunk toward the next broader one
    with weight 1 / n^2. A report with nothing to compare against has a null score and ranks last.
    """
    scored = values = materialize(_indicator_values(tables))
    parent_level = None
    for level, group_columns in BASELINE_GROUPS.items():
        keys = [*group_columns, "currency", "indicator"]
        scored = join_on(
            scored, _compute_baselines(values, keys, group_columns, level), keys, "left"
        )
        if parent_level:
            scored = scored.withColumns(_shrink_baseline(level, parent_level))
        z = (col("value") - col(f"{level}_median")) / col(f"{level}_spread")
        scored = scored.withColumn(f"{level}_z", when(col("all_values") > 1, z))
        parent_level = level

    score = hypot("own_z", "sector_z") / math.sqrt(2)
    top_indicators = last_per_key(
        scored.withColumn("score", score), ["report"], ["score", "indicator"]
    )
    sort_key = coalesce(-col("score"), lit(math.inf))
    ranked = with_global_row_number(
        top_indicators.withColumn("calm", sort_key), "rank", ["calm", "report"]
    )
    return ranked.select(
        "rank",
        "report",
        "corporation",
        "corp_name",
        "sector_code",
        "statement_type",
        "year",
        "quarter",
        "score",
        "indicator",
        "value",
        "own_median",
        "own_z",
        "sector_median",
        "sector_z",
    )


def _indicator_values(tables: Tables) -> DataFrame:
    code = col("account_code")
    items = with_typed_amounts(
        tables["report_item"].filter(code.isin(*ACCOUNTS.values()))
    )
    amounts = items.groupBy("report", "currency").agg(
        *(
            first_matching_amount(code == account).alias(name)
            for name, account in ACCOUNTS.items()
        )
    )
    reports = enrich_reports(tables, get_company_sectors(tables))
    reports = reports.withColumn("scope", statement_scope(col("statement_type")))
    indicators = _indicators()
    wide = amounts.join(reports, "report").withColumns(indicators)
    values = wide.unpivot(
        [*reports.columns, "currency"], list(indicators), "indicator", "value"
    )
    return values.dropna(subset="value")


def _compute_baselines(
    values: DataFrame, keys: list[str], non_null_keys: list[str], level: str
) -> DataFrame:
    groups = (values.dropna(subset=non_null_keys) if non_null_keys else values).groupBy(
        *keys
    )
    groups = groups.agg(
        percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles"),
        count("*").alias(f"{level}_values"),
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    spread = greatest((q3 - q1) / NORMAL_IQR, lit(MIN_SPREAD))
    baseline = {f"{level}_median": median, f"{level}_spread": spread}
    return groups.withColumns(baseline).drop("quartiles")


def _shrink_baseline(level: str, parent_level: str) -> dict[str, Column]:
    prior_weight = 1 / F.pow(f"{level}_values", 2)

    def shrink(estimate: Column, prior: Column) -> Column:
        return coalesce(estimate + prior_weight * (prior - estimate), prior)

    return {
        f"{level}_{stat}": shrink(col(f"{level}_{stat}"), col(f"{parent_level}_{stat}"))
        for stat in ("median", "spread")
    }


@job
def anomalous_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reports by how far their figures deviate from company and sector baselines."""
    return score_report_anomalies(open_tables(spark, data_dir))
