"""Match names that refer to the same company but would be loaded as separate records."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_distinct, lit, nullif

from ledgerloom.feed.cleaning import get_accepted_headers
from ledgerloom.functions.text import lower_ascii, remove_white_space
from ledgerloom.jobs import job
from ledgerloom.operators.components import with_connected_component
from ledgerloom.operators.keys import (
    anti_join,
    join_on,
    select_for_join,
    semi_join,
    with_group_aggregates,
)
from ledgerloom.operators.similarity import find_pairs_within_one_edit
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, open_tables, read_filing_rows


def _distinct_name_ticker_pairs(filing_rows: DataFrame) -> DataFrame:
    return materialize(
        get_accepted_headers(filing_rows).select("corp_name", "stock_code").distinct()
    )


def _normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC, as Hangul can arrive decomposed. Spark has no built-in for this."""

    @arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        normalized = [unicodedata.normalize("NFC", text) for text in texts.to_pylist()]
        return pa.array(normalized, pa.string())

    return to_nfc(text)


def find_similar_names(filing_rows: DataFrame) -> DataFrame:
    """Find name pairs within edit distance 1, ignoring whitespace, ASCII case and Unicode form."""
    listings = _distinct_name_ticker_pairs(filing_rows)
    normalized_name = lower_ascii(remove_white_space(_normalize_nfc(col("corp_name"))))
    names = listings.select("corp_name").distinct().withColumn("form", normalized_name)
    pairs = find_pairs_within_one_edit(names, "form").select(
        col("a.corp_name").alias("name_a"),
        col("b.corp_name").alias("name_b"),
        "distance",
    )
    name_b_tickers = listings.toDF("name_b", "stock_code").withColumn(
        "shared", lit(True)
    )
    return (
        pairs.join(listings.toDF("name_a", "stock_code"), "name_a")
        .join(name_b_tickers, ["name_b", "stock_code"], "left")
        .groupBy("name_a", "name_b", "distance")
        .agg((count("shared") > 0).alias("share_ticker"))
    )


def group_names_by_ticker(filing_rows: DataFrame) -> DataFrame:
    """Assign each name to its connected component, where shared tickers link names."""
    listings = _distinct_name_ticker_pairs(filing_rows).withColumn(
        "stock_code", nullif("stock_code", lit(""))
    )
    # Link each name to its ticker's minimum name, which connects them without generating all pairs.
    edges = with_group_aggregates(
        listings.dropna(), ["stock_code"], lowest=F.min("corp_name")
    )
    edges = edges.select("corp_name", "lowest")
    grouped = with_connected_component(listings, "group_name", "corp_name", edges)
    sizes = grouped.groupBy("group_name").agg(
        count_distinct("corp_name").alias("names"),
        count_distinct("stock_code").alias("tickers"),
    )
    return join_on(
        grouped.select("corp_name", "group_name").distinct(), sizes, ["group_name"]
    )


def find_ticker_owners(filing_rows: DataFrame, tables: Tables) -> DataFrame:
    """For stored companies with reports but no ticker, find the owners of their filed tickers."""
    by_listing = get_accepted_headers(filing_rows).groupBy("corp_name", "stock_code")
    owners = tables["stock_code"].select(
        col("code").alias("stock_code"), col("corporation").alias("owner")
    )
    companies = tables["corporation"]
    company_names = select_for_join(companies, "corporation", corp_name="name")
    companies_with_reports = semi_join(company_names, tables["report"], ["corporation"])
    return (
        anti_join(companies_with_reports, tables["stock_code"], ["corporation"])
        .join(by_listing.agg(F.sum("row_count").alias("row_count")), "corp_name")
        .join(owners, "stock_code")
        .join(select_for_join(companies, "owner", owner_name="name"), "owner")
        .select(
            "corporation", "corp_name", "stock_code", "owner", "owner_name", "row_count"
        )
    )


@job
def renamed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each company without a ticker to the earlier company record that still owns it."""
    tables = open_tables(spark, data_dir)
    return find_ticker_owners(tables["filing_rows"], tables)


@job
def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company names that differ by a typo, and flag whether they share a ticker."""
    return find_similar_names(read_filing_rows(spark, data_dir))


@job
def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names that refer to the same company across name and ticker changes."""
    return group_names_by_ticker(read_filing_rows(spark, data_dir))
