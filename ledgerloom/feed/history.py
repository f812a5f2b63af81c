"""History not retained in the warehouse: listing changes, restatements and point-in-time values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    make_date,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from ledgerloom.feed.cleaning import get_accepted_headers, accepted_rows
from ledgerloom.functions.periods import statement_scope, to_closing_date
from ledgerloom.jobs import job
from ledgerloom.operators.keys import with_hash_join_hint, first_per_key, join_on
from ledgerloom.schemas import (
    ARRIVAL_ORDER,
    HOME_CURRENCY,
    LOAD_ORDER,
    STATEMENT_KEY,
    VERSION_ORDER,
)
from ledgerloom.sources.parquet import materialize, write_parquet
from ledgerloom.sources.tables import read_filing_rows

LISTING_COLUMNS = ("corp_name", "market", "sector_code")


def build_listing_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's company name, market and sector by closing date.

    Each interval ends where the next begins, and the last is open-ended. Rows are deduplicated by
    ticker and date before the window functions run.
    """
    valid_from = to_closing_date(col("period_end")).alias("valid_from")
    headers = get_accepted_headers(raw).select(
        "stock_code", valid_from, *LISTING_COLUMNS, *LOAD_ORDER
    )
    dated_headers = headers.dropna(subset="valid_from")
    snapshots = first_per_key(dated_headers, ["stock_code", "valid_from"], LOAD_ORDER)
    ticker_window = Window.partitionBy("stock_code").orderBy("valid_from")
    attributes = struct(*LISTING_COLUMNS)
    has_changed = ~attributes.eqNullSafe(lag(attributes).over(ticker_window))
    changes = snapshots.withColumn("changed", has_changed).filter("changed")
    valid_to = lead("valid_from").over(ticker_window).alias("valid_to")
    return changes.select("stock_code", "valid_from", valid_to, *LISTING_COLUMNS)


def find_restatements(raw: DataFrame) -> DataFrame:
    """Return the accounts whose amount differs between successive versions of a statement."""
    version_pairs = materialize(_pair_successive_versions(raw))
    lines = join_on(
        accepted_rows(raw),
        with_hash_join_hint(version_pairs, version_pairs.count()),
        [*STATEMENT_KEY, *VERSION_ORDER],
    )

    def first_amount(condition: Column) -> Column:
        is_eligible = (
            condition & col("amount").isNotNull() & col("account_code").isNotNull()
        )
        return min_by("amount", when(is_eligible, col("row_no")))

    later_file_seq = col("later_file_seq").alias("file_seq")
    accounts = lines.groupBy(
        *STATEMENT_KEY, "version_no", "account_code", later_file_seq
    ).agg(
        first_amount(~col("is_later")).alias("old_amount"),
        first_amount(col("is_later")).alias("new_amount"),
    )
    old_amount = col("old_amount")
    new_amount = col("new_amount")
    change_type = (
        when(old_amount.isNull(), "added")
        .when(new_amount.isNull(), "removed")
        .otherwise("changed")
    )
    return accounts.filter(~old_amount.eqNullSafe(new_amount)).withColumn(
        "change", change_type
    )


def _pair_successive_versions(raw: DataFrame) -> DataFrame:
    """Return two rows per statement reissue: the previous version and the new version."""
    versions = (
        get_accepted_headers(raw, "received_at")
        .select(*STATEMENT_KEY, *VERSION_ORDER)
        .distinct()
    )
    version_window = Window.partitionBy(*STATEMENT_KEY).orderBy(*VERSION_ORDER)
    version = struct(*VERSION_ORDER)
    reissues = versions.select(
        *STATEMENT_KEY,
        row_number().over(version_window).alias("version_no"),
        col("file_seq").alias("later_file_seq"),
        array(lag(version).over(version_window), version).alias("sides"),
    ).filter(col("version_no") > 1)
    exploded = reissues.select("*", posexplode("sides").alias("side", "version"))
    is_later = (col("side") == 1).alias("is_later")
    return exploded.select(
        *STATEMENT_KEY, "version.*", "version_no", "later_file_seq", is_later
    )


def assets_as_known(raw: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return each company's non-consolidated total assets as of each calendar quarter end in range.

    The latest closing date takes precedence, so a late reissue of an old period never overrides a
    newer one. Filings are deduplicated by company and arrival quarter, then forward-filled.
    """
    # Pre-filter so that only potential total-assets rows are cleaned.
    candidates = accepted_rows(raw.filter(col("account_code").contains("std_Assets")))
    is_eligible = (
        (col("account_code") == "std_Assets")
        & (col("currency") == HOME_CURRENCY)
        & (statement_scope(col("statement_type")) == "separate")
        & col("amount").isNotNull()
        & col("period_end").isNotNull()
    )
    filing = when(is_eligible, struct("period_end", *ARRIVAL_ORDER, "amount"))
    first_quarter = first_year * 4
    last_quarter = last_year * 4 + 3
    arrival_quarter = greatest(
        year("received_at") * 4 + F.quarter("received_at") - 1, lit(first_quarter)
    )
    latest_per_quarter = (
        candidates.withColumn("period_end", to_closing_date(col("period_end")))
        .groupBy("corp_name", arrival_quarter.alias("since"))
        .agg(F.max(filing).alias("filing"))
        .filter(col("filing").isNotNull() & (col("since") <= last_quarter))
    )
    company_window = Window.partitionBy("corp_name").orderBy("since")
    effective_filings = latest_per_quarter.select(
        "corp_name",
        F.max("filing").over(company_window).alias("filing"),
        sequence(
            "since", lead("since", 1, last_quarter + 1).over(company_window) - 1
        ).alias("quarters"),
    )
    quarter = col("quarter")
    quarter_end = last_day(make_date(floor(quarter / 4), quarter % 4 * 3 + 3, lit(1)))
    return effective_filings.withColumn("quarter", explode("quarters")).select(
        "corp_name",
        quarter_end.alias("as_of"),
        "filing.period_end",
        to_date("filing.received_at").alias("received_on"),
        col("filing.amount").alias("assets"),
    )


@job
def listing_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each ticker's name, market and sector history, which the warehouse does not retain."""
    return write_parquet(
        build_listing_history(read_filing_rows(spark, data_dir)), target
    )


@job
def restated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which amounts were changed, added or removed each time a statement was reissued."""
    return find_restatements(read_filing_rows(spark, data_dir))


@job
def point_in_time_assets(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2025
) -> DataFrame:
    """Return point-in-time total assets at quarter ends, for backtests without look-ahead bias."""
    return assets_as_known(read_filing_rows(spark, data_dir), first_year, last_year)
