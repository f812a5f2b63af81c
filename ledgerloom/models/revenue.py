"""Forecast full-year revenue from the half-year report."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    lit,
    log,
    percentile_approx,
    when,
)

from ledgerloom.analytics.figures import pivot_figures
from ledgerloom.functions.numbers import clip
from ledgerloom.functions.periods import ANNUAL, HALF_YEAR
from ledgerloom.jobs import job
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, open_tables

SERIES_KEY = ["corporation", "scope"]

# Amounts are sometimes filed in won instead of thousands of won, or vice versa.
LOG_UNIT_FACTOR = math.log(1000)

# Clip log ratios to this bound so that a few outliers cannot distort the fit.
MAX_LOG_RATIO = 1.0

# Ridge penalties for the intercept and the two gap features. Each has the weight of 20 typical
# samples in which the company's seasonal baseline was exactly right.
RIDGE_PENALTIES = (20.0, 0.05, 0.05)


def forecast_revenue(tables: Tables, year: int) -> DataFrame:
    """Forecast ``year`` revenue for each company and scope with half-year and prior-year figures.

    The baseline is twice the half-year revenue, adjusted for the company's seasonality. A ridge
    regression on earlier years adds a correction, with less shrinkage as the sample grows. Data
    after the half year is used only to report ``actual_revenue`` alongside the forecast.
    """
    revenue_df = pivot_figures(tables, revenue="std_Revenue")
    samples_df = materialize(
        _build_samples(revenue_df.withColumn("year", col("year").cast("int")), year)
    )
    seasonal_gap = coalesce("usual_gap", lit(0.0))
    train_df = samples_df.filter(col("year") < year).dropna(subset="gap")
    features = [lit(1.0), seasonal_gap, col("last_year_gap")]
    correction = _fit_ridge(train_df, features, col("gap") - seasonal_gap)
    forecast = exp(col("half_pace") + seasonal_gap + correction).alias("forecast")
    current_df = samples_df.filter(col("year") == year)
    return current_df.select(
        *SERIES_KEY, "previous_revenue", "actual_revenue", forecast
    )


def _fit_ridge(train_df: DataFrame, features: list[Column], target: Column) -> Column:
    """Fit a ridge regression and return its prediction column (zero if ``train_df`` is empty)."""
    product_aggs = [
        F.sum(left * right) for left in features for right in [*features, target]
    ]
    sums = np.array([total or 0.0 for total in train_df.agg(*product_aggs).first()])
    sums = sums.reshape(len(features), -1)
    weights = np.linalg.solve(sums[:, :-1] + np.diag(RIDGE_PENALTIES), sums[:, -1])
    return sum(feature * weight for feature, weight in zip(features, weights.tolist()))


def _build_samples(revenue_df: DataFrame, forecast_year: int) -> DataFrame:
    """Build one row per series and year with a half-year report and a prior-year annual report.

    A ``pace`` is log annualised revenue, and a ``gap`` is a pace minus the half-year pace. Unit
    errors are corrected by rescaling by powers of 1,000 towards the median pace of the series.
    """
    year, quarter, revenue, log_run_rate = map(
        col, ("year", "quarter_no", "revenue", "pace")
    )
    is_known = (year < forecast_year) | (
        (year == forecast_year) & (quarter <= HALF_YEAR)
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    run_rate_df = revenue_df.withColumn(
        "pace",
        when(is_known & (revenue > 0), log(revenue.cast("double") * 4 / quarter)),
    )
    unit_exponent = F.round(
        (log_run_rate - percentile_approx(log_run_rate, 0.5).over(series_window))
        / LOG_UNIT_FACTOR
    )
    yearly_df = (
        run_rate_df.withColumn("pace", log_run_rate - unit_exponent * LOG_UNIT_FACTOR)
        .groupBy(*SERIES_KEY, "year")
        .agg(
            F.max(when(quarter == HALF_YEAR, log_run_rate)).alias("half_pace"),
            F.max(when(quarter == ANNUAL, log_run_rate)).alias("annual_pace"),
            F.max(when(quarter == ANNUAL, revenue)).alias("actual_revenue"),
        )
    )
    prior_year_window = series_window.orderBy("year").rangeBetween(-1, -1)
    history_window = series_window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    half_year_log_rate = col("half_pace")
    gap = clip(col("annual_pace") - half_year_log_rate, MAX_LOG_RATIO)
    last_year_gap = F.max("annual_pace").over(prior_year_window) - half_year_log_rate
    return yearly_df.withColumns(
        {
            "gap": gap,
            "usual_gap": avg(gap).over(history_window),
            "last_year_gap": clip(last_year_gap, MAX_LOG_RATIO),
            "previous_revenue": F.max("actual_revenue").over(prior_year_window),
        }
    ).dropna(subset="last_year_gap")


@job
def forecast_annual_revenue(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Forecast each company's full-year revenue once its half-year report is available."""
    return forecast_revenue(open_tables(spark, data_dir), year)
