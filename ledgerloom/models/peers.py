"""Peer clustering and sector classification based on financial ratios."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from ledgerloom.analytics.sectors import get_company_sectors
from ledgerloom.jobs import job
from ledgerloom.models.features import compute_asset_ratios, build_feature_vector
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, open_tables

# Accounts that characterise a sector through its asset, funding and cost structure.
SECTOR_FEATURE_ACCOUNTS = (
    "std_CurrentAssets",
    "std_Cash",
    "std_Receivables",
    "std_Inventories",
    "std_OtherCurrentAssets",
    "std_NoncurrentAssets",
    "std_Property",
    "std_Investments",
    "std_Intangibles",
    "std_Liabilities",
    "std_CurrentLiabilities",
    "std_NoncurrentLiabilities",
    "std_Equity",
    "std_Revenue",
    "std_CostOfSales",
    "std_GrossProfit",
    "std_SellingAdmin",
    "std_Research",
    "std_OperatingIncome",
    "std_NetIncome",
)

CLUSTER_FEATURE_ACCOUNTS = (
    "std_CurrentAssets",
    "std_Liabilities",
    "std_Revenue",
    "std_OperatingIncome",
)

# Run k-means with several seeds, because a poor initialisation wastes centroids on outliers.
NUM_KMEANS_RUNS = 3


def predict_sectors(tables: Tables, year: int) -> DataFrame:
    """Return each company's stored sector and the sector predicted from its ``year`` figures.

    The classifier is trained on earlier years only. If there are none, the prediction is null.
    """
    ratios_df = compute_asset_ratios(tables, SECTOR_FEATURE_ACCOUNTS).withColumn(
        "year", col("year").cast("int")
    )
    samples_df = materialize(ratios_df.join(get_company_sectors(tables), "corporation"))
    train_df = samples_df.filter(col("year") < year)
    current_df = samples_df.filter(col("year") == year)
    label_indexer = StringIndexer(inputCol="sector_code", outputCol="label").fit(
        train_df
    )
    if len(label_indexer.labels) < 2:
        scored_df = current_df.withColumn(
            "predicted", lit(next(iter(label_indexer.labels), None))
        )
    else:
        features = build_feature_vector(train_df, SECTOR_FEATURE_ACCOUNTS)
        classifier = LogisticRegression(family="multinomial", regParam=0.01, maxIter=25)
        model = classifier.fit(
            label_indexer.transform(train_df).withColumn("features", features)
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        )
        scored_df = label_decoder.transform(
            model.transform(current_df.withColumn("features", features))
        )
    predicted_sector = col("predicted").cast("bigint").alias("predicted_sector_code")
    return scored_df.select("corporation", "sector_code", predicted_sector)


def cluster_financial_peers(tables: Tables, clusters: int = 8) -> DataFrame:
    """Assign each company-year a k-means ``cluster`` by liquidity, debt, turnover and return."""
    ratios_df = materialize(
        compute_asset_ratios(tables, CLUSTER_FEATURE_ACCOUNTS).dropna()
    )
    if len(ratios_df.select(*CLUSTER_FEATURE_ACCOUNTS).distinct().take(2)) < 2:
        # Spark's k-means fails with fewer than two distinct points.
        return ratios_df.select("corporation", "year", lit(0).alias("cluster"))
    ratios_df = ratios_df.withColumn(
        "features", array_to_vector(array(*CLUSTER_FEATURE_ACCOUNTS))
    )
    kmeans = KMeans(k=clusters, maxIter=60, tol=1e-3, predictionCol="cluster")
    models = [
        kmeans.fit(ratios_df, {kmeans.seed: seed}) for seed in range(NUM_KMEANS_RUNS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(ratios_df).select("corporation", "year", "cluster")


@job
def predict_sector(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Predict each company's sector from its figures to help identify misclassifications."""
    return predict_sectors(open_tables(spark, data_dir), year)


@job
def peer_clusters(spark: SparkSession, data_dir: str, clusters: int = 8) -> DataFrame:
    """Cluster companies into peer groups that don't depend on their declared sector."""
    return cluster_financial_peers(open_tables(spark, data_dir), clusters)
