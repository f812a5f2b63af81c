"""Streaming jobs for statement lines. State grows with the feed, so the output tables hold it."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.functions.text import has_text
from ledgerloom.jobs import job
from ledgerloom.operators.dealing import PARTITION_ID_COL, repartition_for_write
from ledgerloom.operators.presence import split_by_bloom_filter
from ledgerloom.schemas import ARRIVAL_ORDER, STATEMENT_KEY
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.store import Snapshot, TableStore, create_empty_store
from ledgerloom.sources.tables import read_filing_rows
from ledgerloom.streaming.keyed_table import PARTITION_COL, KeyedTable
from ledgerloom.streaming.runner import replay_deliveries, start_foreach_batch

DISTINCT_LINES = "distinct_lines"
LINE_KEY = (*STATEMENT_KEY, "currency", "account_code", "account_name", "amount")

PARTITIONS_PER_YEAR = 8


def statement_partition() -> Column:
    """Return a line's partition. A file has one year and report kind, so it spans few partitions."""
    bucket = pmod(xxhash64("statement_type", "report_kind"), lit(PARTITIONS_PER_YEAR))
    return concat_ws("-", "year", bucket)


def select_coded_lines(raw_df: DataFrame) -> DataFrame:
    """Select accepted rows that have an account code, with their statement key and arrival order."""
    accepted_df = accepted_rows(raw_df.filter(has_text(col("account_code"))))
    return accepted_df.select(
        *STATEMENT_KEY, "account_code", "currency", "amount", *ARRIVAL_ORDER
    )


def latest_amounts(store: TableStore) -> KeyedTable:
    """Return the table for :func:`select_coded_lines`. The last row received wins, however late."""
    key_cols = [*STATEMENT_KEY, "account_code"]
    return KeyedTable(
        store, "latest_amounts", key_cols, ARRIVAL_ORDER, part=statement_partition()
    )


def append_new_lines(store: TableStore, lines: DataFrame) -> None:
    """Deduplicate a batch and append the lines not yet stored. Replaying a batch adds nothing.

    The batch is shuffled once. The shuffle includes only the stored lines of the batch's
    statements, plus a few false positives from a size-bounded Bloom filter.
    """
    txn = store.begin()
    batch_df = materialize(lines)
    combined_df = batch_df.withColumns(
        {PARTITION_COL: statement_partition(), "is_stored": lit(False)}
    )
    if txn.folders(DISTINCT_LINES):
        _, candidates_df = split_by_bloom_filter(
            find_candidate_duplicates(txn, batch_df), batch_df, STATEMENT_KEY
        )
        combined_df = combined_df.unionByName(
            candidates_df.withColumn("is_stored", lit(True))
        )
    grouped = repartition_for_write(combined_df, PARTITION_COL, LINE_KEY).groupBy(
        *LINE_KEY, PARTITION_COL, PARTITION_ID_COL
    )
    new_lines_df = grouped.agg(F.max("is_stored").alias("is_stored")).filter(
        ~col("is_stored")
    )
    txn.append(DISTINCT_LINES, new_lines_df.select(*LINE_KEY, PARTITION_COL))
    txn.commit()


def find_candidate_duplicates(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Return stored lines that may match the batch, pruned by partition, closing date and type."""
    pruning_cols = ("period_end", "statement_type")
    bounds = (struct(F.min(name), F.max(name)) for name in pruning_cols)
    # Years have four digits, which bounds the number of partition values collected.
    partition_values, *bounds = batch_df.agg(
        collect_set(statement_partition()), *bounds
    ).first()
    candidates_df = snapshot.partitions(DISTINCT_LINES, partition_values)
    for name, (min_value, max_value) in zip(pruning_cols, bounds):
        candidates_df = candidates_df.filter(
            isnull(name) | col(name).between(min_value, max_value)
        )
    return candidates_df


def start_line_deduplication(
    raw_df: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates a stream of filing rows into ``distinct_lines``."""
    lines = accepted_rows(raw_df).select(*LINE_KEY)
    store.create_if_absent(
        DISTINCT_LINES,
        lines.withColumn(PARTITION_COL, statement_partition()).schema,
        PARTITION_COL,
    )
    return start_foreach_batch(
        lines, store, DISTINCT_LINES, partial(append_new_lines, store), trigger_interval
    )


@job
def stream_latest_amounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the most recently received amount for each statement and account."""
    table = latest_amounts(create_empty_store(spark, target))
    for stream_df in replay_deliveries(read_filing_rows(spark, data_dir)):
        table.follow(select_coded_lines(stream_df)).awaitTermination()
    return table.read().drop("received_at")


@job
def stream_distinct_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit each statement line only once, even when files are fetched twice or reissued."""
    store = create_empty_store(spark, target)
    for stream_df in replay_deliveries(read_filing_rows(spark, data_dir)):
        start_line_deduplication(stream_df, store).awaitTermination()
    return store.snapshot()[DISTINCT_LINES].drop(PARTITION_COL)
