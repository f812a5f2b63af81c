"""Maintain a table of current statement lines, where a reissue replaces all earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.jobs import job
from ledgerloom.operators.keys import anti_join, with_hash_join_hint, join_on
from ledgerloom.operators.numbering import with_global_row_number
from ledgerloom.schemas import LOAD_ORDER, STATEMENT_KEY, VERSION_ORDER
from ledgerloom.sources.parquet import materialize, short_lived_scratch
from ledgerloom.sources.store import Transaction, Snapshot, TableStore
from ledgerloom.sources.tables import read_filing_rows, collect_years

CURRENT_LINES = "current_lines"
STATEMENT_VERSIONS = "statement_versions"
DELIVERED_FILES = "delivered_files"


def merge_delivery(
    store: TableStore, raw_df: DataFrame, lasting_numbers: bool = False
) -> Snapshot:
    """Upsert filing rows into the current lines, rewriting only the affected year partitions.

    ``statement_versions`` tracks every version seen, so the latest version of a statement is kept
    and the ``versions`` count stays correct even if deliveries are replayed or arrive out of order.

    Files are renumbered each time an archive is read, so ``delivered_files`` maps each
    ``source_file`` to a stable ``file_seq``. Set ``lasting_numbers`` if the incoming ``file_seq``
    values are already stable.
    """
    txn = store.begin()
    with short_lived_scratch(store.spark):
        lines = _with_file_numbers(txn, accepted_rows(raw_df), lasting_numbers)
        _replace_versions(txn, lines)
        return txn.commit()


def _with_file_numbers(
    txn: Transaction, df: DataFrame, lasting_numbers: bool
) -> DataFrame:
    """Register new files and return the incoming lines with a stable ``file_seq``.

    Unless ``lasting_numbers`` is set, new files are numbered after the highest stored ``file_seq``.
    """
    columns = [*LOAD_ORDER, *STATEMENT_KEY, "account_code", "amount", "received_at"]
    lines = materialize(df.select("source_file", *columns))
    files = lines.groupBy("source_file").agg(F.max("file_seq").alias("file_seq"))
    known_files = txn.get(DELIVERED_FILES, files.limit(0))
    new_files = anti_join(files, known_files, ["source_file"])
    if lasting_numbers:
        txn.append(DELIVERED_FILES, new_files)
        return lines.select(*columns)
    max_seq = known_files.agg(coalesce(F.max("file_seq"), lit(0))).scalar()
    new_files = with_global_row_number(new_files, "number", ["file_seq", "source_file"])
    txn.append(
        DELIVERED_FILES,
        new_files.select("source_file", (col("number") + max_seq).alias("file_seq")),
    )
    return join_on(
        lines.drop("file_seq"), txn[DELIVERED_FILES], ["source_file"]
    ).select(*columns)


def _replace_versions(txn: Transaction, lines: DataFrame) -> None:
    incoming = materialize(lines.select(*STATEMENT_KEY, *VERSION_ORDER).distinct())
    candidates = lines.withColumns(
        {"versions": lit(None).cast("bigint"), "is_delivered": lit(True)}
    )
    years = collect_years(incoming)
    new_versions = incoming
    if CURRENT_LINES in txn:
        new_versions = anti_join(
            incoming, txn.partitions(STATEMENT_VERSIONS, years), incoming.columns
        )
        stored_lines = txn.partitions(CURRENT_LINES, years).withColumn(
            "is_delivered", lit(False)
        )
        candidates = candidates.unionByName(stored_lines)
    txn.append(STATEMENT_VERSIONS, new_versions, "year")

    latest = materialize(
        _latest_versions(txn.partitions(STATEMENT_VERSIONS, years), incoming)
    )
    # A redelivered version replaces its previously stored lines.
    is_current = (col("latest") == struct(*VERSION_ORDER)) & (
        col("is_delivered") == col("is_renewed")
    )
    current_lines = (
        join_on(
            candidates,
            with_hash_join_hint(latest, latest.count()),
            STATEMENT_KEY,
            "left",
        )
        .filter(col("latest").isNull() | is_current)
        .select(*lines.columns, coalesce("versions_now", "versions").alias("versions"))
    )
    txn.replace_partitions(CURRENT_LINES, current_lines, "year")


def _latest_versions(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest version and the version count for each incoming statement.

    ``is_renewed`` is true if ``incoming`` contains the latest version.
    """
    version = struct(*VERSION_ORDER)
    combined = history.select(*STATEMENT_KEY, version.alias("seen")).unionByName(
        incoming.select(*STATEMENT_KEY, version.alias("delivered")),
        allowMissingColumns=True,
    )
    statements = combined.groupBy(*STATEMENT_KEY).agg(
        F.max("seen").alias("latest"),
        count("seen").alias("versions_now"),
        (F.max("delivered") == F.max("seen")).alias("is_renewed"),
    )
    return statements.dropna(subset="is_renewed")


@job
def upsert_latest_filings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    split_at: str = "2023-01-01",
) -> DataFrame:
    """Build the current lines from rows received before ``split_at``, then upsert the rest."""
    store = TableStore(spark, target)
    raw_df = read_filing_rows(spark, data_dir)
    is_before_split = col("received_at") < lit(split_at).cast("timestamp_ntz")
    merge_delivery(store, raw_df.filter(is_before_split), lasting_numbers=True)
    snapshot = merge_delivery(
        store, raw_df.filter(~is_before_split), lasting_numbers=True
    )
    return snapshot[CURRENT_LINES].drop("received_at")
