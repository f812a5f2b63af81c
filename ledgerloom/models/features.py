"""Model features that describe a company's financial structure, independent of its size."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit

from ledgerloom.analytics.figures import pivot_annual_figures
from ledgerloom.functions.numbers import clip, safe_ratio
from ledgerloom.sources.tables import Tables

# Asset ratios are clipped to this limit, so an amount in the wrong unit cannot dominate a model.
MAX_ASSET_RATIO = 2.0


def compute_asset_ratios(tables: Tables, account_codes: Sequence[str]) -> DataFrame:
    """Divide each account's annual figure by assets, per company and year with positive assets.

    The columns are named after the account codes, and are null where the figure is missing.
    """
    annual = pivot_annual_figures(
        tables, assets="std_Assets", **{code: code for code in account_codes}
    )
    assets = col("assets")
    ratios = annual.filter(assets > 0).select(
        "corporation",
        "year",
        *(safe_ratio(col(code), assets).alias(code) for code in account_codes)
    )
    return ratios.withColumns(
        {code: clip(col(code), MAX_ASSET_RATIO) for code in account_codes}
    )


def build_feature_vector(training_data: DataFrame, columns: Sequence[str]) -> Column:
    """Assemble the columns into a vector, imputing nulls with each column's training mean."""
    means = training_data.agg(*(avg(name) for name in columns)).first()
    imputed = [coalesce(name, lit(mean or 0.0)) for name, mean in zip(columns, means)]
    return array_to_vector(array(*imputed))
