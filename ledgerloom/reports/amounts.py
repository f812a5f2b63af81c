"""Report which stored amounts are missing, unparseable or valid numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lower, when

from ledgerloom.functions.numbers import to_amount
from ledgerloom.functions.text import PLACEHOLDER, strip, nullify_placeholder
from ledgerloom.jobs import job
from ledgerloom.operators.keys import select_for_join
from ledgerloom.sources.tables import Tables, open_tables, with_text_amounts


def cast_amounts_to_double(items: DataFrame) -> DataFrame:
    """Cast each item's amount to a double ``value`` and flag whether the cast ``failed``.

    Padding is ignored, and a missing amount is not a failure. Stored amounts have no thousands
    separators, so a comma counts as a failure: it could also be a decimal separator.
    """
    raw_amount, text = col("amount"), col("text")
    is_plain_number = ~text.contains(",") & to_amount(text).isNotNull()
    is_missing = raw_amount.isNull() | lower(text).eqNullSafe(PLACEHOLDER)
    converted = (
        with_text_amounts(items)
        .withColumn("text", strip(raw_amount))
        .withColumn("value", when(is_plain_number, text.try_cast("double")))
    )
    return converted.select(
        "id", "value", (col("value").isNull() & ~is_missing).alias("failed")
    )


def amount_quality(tables: Tables) -> DataFrame:
    """Count numeric, null, ``nan`` and other text amounts per year and statement type."""
    amount = col("amount")
    counts = {
        "items": F.count("*"),
        "numeric_items": F.count(to_amount(amount)),
        "null_items": count_if(amount.isNull()),
        "nan_items": count_if(amount == PLACEHOLDER),
    }
    items = with_text_amounts(tables["report_item"])
    report_counts = items.groupBy("report").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    report_types = select_for_join(
        tables["report_type"], "report_type", statement_type="name"
    )
    reports = select_for_join(tables["report"], "report", "year", "report_type")
    totals = (
        report_counts.join(reports, "report", "left")
        .join(report_types, "report_type", "left")
        .groupBy("year", "statement_type")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    missing_count = col("null_items") + col("nan_items")
    return totals.withColumns(
        {
            "other_items": col("items") - col("numeric_items") - missing_count,
            "missing_share": missing_count / col("items"),
        }
    )


@job
def missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line items with a null amount. The text ``nan`` is excluded until it is repaired."""
    items = with_text_amounts(open_tables(spark, data_dir)["report_item"])
    return items.filter(col("amount").isNull()).select(
        "id", "report", "account_code", "amount"
    )


@job
def preview_clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the amounts with ``nan`` replaced by null, without writing anything."""
    items = with_text_amounts(open_tables(spark, data_dir)["report_item"])
    return items.select("id", nullify_placeholder(col("amount")).alias("amount"))


@job
def lenient_float_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored amounts to floating point, flagging failed conversions."""
    return cast_amounts_to_double(open_tables(spark, data_dir)["report_item"])


@job
def missing_amount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many amounts are valid, missing or unparseable, by year and statement type."""
    return amount_quality(open_tables(spark, data_dir))
