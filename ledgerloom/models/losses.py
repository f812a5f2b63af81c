"""Predict the probability that a company's next annual report shows a net loss."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from ledgerloom.analytics.figures import pivot_annual_figures
from ledgerloom.functions.numbers import clip
from ledgerloom.jobs import job
from ledgerloom.models.features import compute_asset_ratios, build_feature_vector
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, open_tables

RETURN_ACCOUNTS = ("std_NetIncome", "std_OperatingIncome", "std_OperatingCashFlow")
STRUCTURE_ACCOUNTS = ("std_Liabilities", "std_Revenue", "std_GrossProfit")

# Clip return on assets to this bound; more extreme values are likely filing errors.
MAX_RETURN = 0.25


def predict_loss_risk(tables: Tables, year: int) -> DataFrame:
    """Predict the probability of a next-year loss for each company with figures for ``year``.

    The model is trained on pairs of consecutive years up to and including ``year``. ``had_loss``
    holds the actual outcome where available and is not used for scoring.
    """
    year_col = col("year").cast("int")
    labels_df = pivot_annual_figures(tables, income="std_NetIncome").select(
        "corporation",
        (year_col - 1).alias("year"),
        (col("income") < 0).alias("had_loss"),
    )
    samples_df = materialize(
        compute_asset_ratios(tables, RETURN_ACCOUNTS + STRUCTURE_ACCOUNTS)
        .dropna(subset="std_NetIncome")
        .withColumns({code: clip(col(code), MAX_RETURN) for code in RETURN_ACCOUNTS})
        .withColumn("year", year_col)
        .join(labels_df, ["corporation", "year"], "left")
    )
    current_df = samples_df.filter(col("year") == year)
    train_df = samples_df.filter(col("year") < year).dropna(subset="had_loss")
    train_df = train_df.withColumn("label", col("had_loss").cast("double"))

    num_samples, num_losses = train_df.agg(count("*"), count_if("had_loss")).first()
    if num_losses in (0, num_samples):
        # Fitting requires both classes, so fall back to Laplace's rule of succession.
        scored_df = current_df
        probability = lit((num_losses + 1) / (num_samples + 2))
    else:
        features = build_feature_vector(train_df, RETURN_ACCOUNTS + STRUCTURE_ACCOUNTS)
        classifier = LogisticRegression(regParam=0.01, maxIter=25)
        model = classifier.fit(train_df.withColumn("features", features))
        scored_df = model.transform(current_df.withColumn("features", features))
        probability = vector_to_array(col("probability"))[1]
    return scored_df.select(
        "corporation", probability.alias("loss_probability"), "had_loss"
    )


@job
def predict_next_year_loss(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Score each company's risk of reporting a net loss in the year after ``year``."""
    return predict_loss_risk(open_tables(spark, data_dir), year)
