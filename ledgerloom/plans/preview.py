"""Dry-run jobs that preview a load without copying or modifying the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from ledgerloom.feed.cleaning import get_accepted_headers
from ledgerloom.jobs import job
from ledgerloom.operators.keys import (
    anti_join,
    first_per_key,
    union_all,
    with_min_matching_id,
)
from ledgerloom.plans.normalize import normalize
from ledgerloom.plans.warehouse import exclude_loaded_files
from ledgerloom.schemas import LOAD_ORDER
from ledgerloom.sources.tables import open_tables, read_filing_rows

LISTING_COLUMNS = ("corp_name", "market", "stock_code", "sector_code")

# Maps each filing column that references a dimension to its (table, lookup column).
DIMENSION_LOOKUPS = {
    "market": ("market", "name"),
    "sector_code": ("sector", "code"),
    "statement_type": ("report_type", "name"),
    "corp_name": ("corporation", "name"),
    "stock_code": ("stock_code", "code"),
}


@job
def preview_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and id range of the rows that the new filings would add to each table."""
    tables = open_tables(spark, data_dir)
    new_rows = normalize(exclude_loaded_files(tables["filing_rows"], tables), tables)
    insert_stats = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("rows_inserted"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        for name, df in new_rows.items()
    ]
    return union_all(insert_stats)


@job
def filed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of company, market, ticker and sector in the new filings."""
    return (
        get_accepted_headers(read_filing_rows(spark, data_dir))
        .select(*LISTING_COLUMNS)
        .distinct()
    )


@job
def first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first row in load order, which a load would use to register it."""
    headers = get_accepted_headers(read_filing_rows(spark, data_dir))
    return first_per_key(
        headers.select(*LISTING_COLUMNS, *LOAD_ORDER), ["stock_code"], LOAD_ORDER
    )


@job
def resolved_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the market, sector and company ids of each filed listing (null if unmatched)."""
    tables = open_tables(spark, data_dir)
    listings = filed_listings(spark, data_dir)
    listings = with_min_matching_id(
        listings, "market_id", tables["market"], name="market"
    )
    listings = with_min_matching_id(
        listings, "sector_id", tables["sector"], code="sector_code"
    )
    companies = tables["corporation"].dropna(subset="sector")
    return with_min_matching_id(
        listings, "corporation_id", companies, name="corp_name", sector="sector_id"
    )


@job
def unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the filed markets, sectors, types, companies and tickers missing from the warehouse.

    A load would store these permanently, so check values with a low row count for typos.
    """
    tables = open_tables(spark, data_dir)

    def build_lookup_columns(table: str, column: str) -> list[Column]:
        return [
            lit(table).alias("table_name"),
            col(column).cast("string").alias("value"),
        ]

    filed_values = array(
        *(
            struct(*build_lookup_columns(table, column))
            for column, (table, _) in DIMENSION_LOOKUPS.items()
        )
    )
    value_counts = (
        get_accepted_headers(tables["filing_rows"])
        .select(inline(filed_values), "file_seq", "row_count")
        .groupBy("table_name", "value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("file_seq").alias("first_file_seq"),
        )
    )
    stored_values = [
        tables[table].select(*build_lookup_columns(table, column))
        for table, column in DIMENSION_LOOKUPS.values()
    ]
    return anti_join(value_counts, union_all(stored_values), ["table_name", "value"])
