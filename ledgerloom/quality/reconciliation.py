"""Read-only reconciliation of incoming filings against the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from ledgerloom.analytics.figures import first_matching_amount
from ledgerloom.feed.cleaning import get_accepted_headers, accepted_rows
from ledgerloom.functions.text import PLACEHOLDER
from ledgerloom.jobs import job
from ledgerloom.operators.keys import join_on, semi_join
from ledgerloom.plans.normalize import with_report_ids
from ledgerloom.reports.contents import enrich_reports
from ledgerloom.schemas import ARRIVAL_ORDER, STATEMENT_KEY
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, open_tables, with_typed_amounts


def match_stored_reports(raw: DataFrame, tables: Tables) -> DataFrame:
    """Look up each incoming statement's stored company, type and report ids (null if unmatched)."""
    statements = get_accepted_headers(raw).select(*STATEMENT_KEY).distinct()
    id_renames = {
        name: f"{name}_id" for name in ("corporation", "report_type", "report")
    }
    return with_report_ids(statements, tables).withColumnsRenamed(id_renames)


def reconcile_amounts(raw: DataFrame, tables: Tables) -> DataFrame:
    """Compare each account's stored amount with its latest filed amount, for refiled reports."""
    reports = enrich_reports(tables).withColumnsRenamed(
        {"quarter": "report_kind", "date": "period_end"}
    )
    matched = semi_join(
        reports.select("report", *STATEMENT_KEY),
        get_accepted_headers(raw),
        STATEMENT_KEY,
    )
    matched = materialize(matched)

    has_account_code = col("account_code") != PLACEHOLDER
    items = join_on(
        tables["report_item"].filter(has_account_code), matched, ["report"], "left_semi"
    )
    stored_df = (
        with_typed_amounts(items)
        .groupBy("report", "account_code")
        .agg(first_matching_amount().alias("stored_amount"))
    )
    arrival_order = when(
        col("amount").isNotNull() & has_account_code, struct(*ARRIVAL_ORDER)
    )
    latest = (
        join_on(
            accepted_rows(raw), matched.select(*STATEMENT_KEY).distinct(), STATEMENT_KEY
        )
        .groupBy(*STATEMENT_KEY, "account_code")
        .agg(max_by("amount", arrival_order).alias("feed_amount"))
    )
    feed_df = join_on(latest, matched, STATEMENT_KEY).select(
        "report", "account_code", "feed_amount"
    )

    stored_amount = col("stored_amount")
    feed_amount = col("feed_amount")
    status = (
        when(feed_amount.isNull(), "stored_only")
        .when(stored_amount.isNull(), "feed_only")
        .when(stored_amount == feed_amount, "same")
        .otherwise("changed")
    )
    return (
        stored_df.join(feed_df, ["report", "account_code"], "full")
        .filter(stored_amount.isNotNull() | feed_amount.isNotNull())
        .withColumn("status", status)
        .withColumnRenamed("report", "report_id")
    )


@job
def find_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up which incoming statements already have a report in the warehouse."""
    tables = open_tables(spark, data_dir)
    return match_stored_reports(tables["filing_rows"], tables)


@job
def reconcile_feed_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late reissues, account by account, with the amounts stored for the same reports."""
    tables = open_tables(spark, data_dir)
    return reconcile_amounts(tables["filing_rows"], tables)
