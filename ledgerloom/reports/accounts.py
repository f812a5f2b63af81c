"""A catalog of the account codes in use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, replace, struct, when

from ledgerloom.functions.text import PLACEHOLDER, nullify_placeholder
from ledgerloom.jobs import job
from ledgerloom.operators.keys import select_for_join
from ledgerloom.sources.parquet import write_parquet
from ledgerloom.sources.tables import Tables, open_tables


def account_usage(tables: Tables) -> DataFrame:
    """Return each account code's item, label and company counts, top label and year range."""
    items = tables["report_item"].filter(col("account_code") != PLACEHOLDER)
    label = col("label")
    frequency_order = when(label.isNotNull(), struct(-col("count"), label))
    label_stats = (
        items.groupBy(
            "account_code", nullify_placeholder(col("account_name")).alias("label")
        )
        .count()
        .groupBy("account_code")
        .agg(
            F.sum("count").alias("items"),
            count(label).alias("labels"),
            F.min(frequency_order)["label"].alias("usual_label"),
        )
    )
    usage_stats = (
        items.select("account_code", "report")
        .join(
            select_for_join(tables["report"], "report", "corporation", "year"), "report"
        )
        .groupBy("account_code", "corporation", "year")
        .count()
        .groupBy("account_code")
        .agg(
            count_distinct("corporation").alias("corporations"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return label_stats.join(usage_stats, "account_code", "left").fillna(
        0, "corporations"
    )


@job
def account_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a table of the stored account codes with their most common label and usage counts."""
    return write_parquet(account_usage(open_tables(spark, data_dir)), target)


@job
def preview_relabelling(
    spark: SparkSession,
    data_dir: str,
    text: str = "(손실)",
    replacement: str | None = "",
) -> DataFrame:
    """Preview the labels changed by replacing ``text``. A ``None`` replacement nulls the label."""
    label = col("account_name")
    items = open_tables(spark, data_dir)["report_item"].filter(label.contains(text))
    new_label = replace(label, lit(text), lit(replacement).cast("string"))
    return items.groupBy(label).agg(
        new_label.alias("new_name"), count("*").alias("items")
    )
