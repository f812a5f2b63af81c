"""Synchronize a warehouse with an archive whose files were modified, moved or deleted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    try_sum,
    when,
)

from ledgerloom.functions.periods import year_of_file
from ledgerloom.operators.keys import anti_join, semi_join
from ledgerloom.plans.loader import start_file_load
from ledgerloom.plans.warehouse import (
    LOAD_LOG,
    REJECTS,
    create_tables,
    get_logged_files,
)
from ledgerloom.sources.archive import Archive, is_selected
from ledgerloom.sources.parquet import materialize, short_lived_scratch
from ledgerloom.sources.store import Transaction, Snapshot, TableStore
from ledgerloom.sources.tables import with_typed_amounts, collect_years

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
UNCHANGED = "unchanged"


def synchronize(
    store: TableStore, archive: Archive, *, strict: bool = False
) -> DataFrame:
    """Update the stored reports and items to match a full reload of the archive.

    Files are compared with the load log by content digest, and a moved file counts as removed and
    added. Items from unchanged files keep their ids, as do items from outside the archive's
    statement folders. All changes go into one commit; nothing is committed if no file differs.

    Returns one row per file in the load log or the archive: its ``change``, ``items_before`` and
    ``items_after``, plus the number of ``reports`` and the ``amount_sum`` after the sync.
    """
    create_tables(store)
    before = after = store.snapshot()
    changes = materialize(detect_file_changes(before, archive))
    if not changes.filter(col("change") != UNCHANGED).isEmpty():
        with short_lived_scratch(store.spark):
            after = _apply_file_changes(store.begin(), archive, changes, strict)
    counts_before = (
        before["report_item"]
        .groupBy("source_file")
        .agg(count("*").alias("items_before"))
    )
    totals = with_typed_amounts(after["report_item"]).groupBy("source_file")
    totals = totals.agg(
        count("*").alias("items_after"),
        count_distinct("report").alias("reports"),
        try_sum("amount").alias("amount_sum"),
    )
    summary = changes.join(counts_before, "source_file", "left").join(
        totals, "source_file", "left"
    )
    return summary.fillna(0, ["items_before", "items_after", "reports"])


def detect_file_changes(snapshot: Snapshot, archive: Archive) -> DataFrame:
    """Return each ``source_file``'s ``change``. Files logged without a digest count as changed."""
    logged = get_logged_files(snapshot).filter(
        is_selected(col("source_file"), archive.folders)
    )
    logged = logged.select("source_file", coalesce("digest", lit("")).alias("logged"))
    change_type = (
        when(isnull("logged"), ADDED)
        .when(isnull("digest"), REMOVED)
        .when(col("digest") != col("logged"), CHANGED)
        .otherwise(UNCHANGED)
    )
    joined = archive.reader().digests().join(logged, "source_file", "full")
    return joined.select("source_file", change_type.alias("change"))


def _apply_file_changes(
    txn: Transaction, archive: Archive, changes: DataFrame, strict: bool
) -> Snapshot:
    """Delete rows from stale files and load pending files, rewriting only affected partitions."""
    stale_files = changes.filter(col("change").isin(REMOVED, CHANGED))
    years = collect_years(
        stale_files.withColumn("year", year_of_file(col("source_file")))
    )

    def read_items() -> DataFrame:
        return txn.partitions("report_item", years)

    def drop_stale_rows(df: DataFrame) -> DataFrame:
        return anti_join(df, stale_files, ["source_file"])

    affected_reports = (
        semi_join(read_items(), stale_files, ["source_file"])
        .select("report")
        .distinct()
    )
    if not stale_files.isEmpty():
        for name in ("report_item", REJECTS, LOAD_LOG):
            txn.rewrite(name, drop_stale_rows, years)
    load = start_file_load(txn, archive)
    if strict:
        load.refuse_rejects()
    load.write()
    empty_reports = anti_join(
        affected_reports, read_items(), ["report"]
    ).withColumnRenamed("report", "id")
    txn.rewrite(
        "report", lambda reports: anti_join(reports, empty_reports, ["id"]), years
    )
    return txn.commit()
