"""Load filings into the warehouse atomically, ingesting each file exactly once."""

import operator
from collections import ChainMap
from collections.abc import Callable, Collection
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, when

from ledgerloom.feed.cleaning import get_all_headers, rejected_rows_from_headers
from ledgerloom.functions.periods import year_of_file
from ledgerloom.plans.normalize import STAGES, Batch
from ledgerloom.plans.warehouse import (
    FACT_TABLES,
    LOAD_LOG,
    REJECTS,
    append_rows,
    delete_all_records,
    get_logged_files,
    exclude_loaded_files,
)
from ledgerloom.schemas import WAREHOUSE_SCHEMAS
from ledgerloom.session import run_concurrently
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.parquet import (
    application_scratch_path,
    materialize,
    empty_dataframe,
    short_lived_scratch,
    write_parquet,
)
from ledgerloom.sources.store import Transaction, Snapshot, TableStore
from ledgerloom.sources.tables import Tables, has_text_amounts, with_text_amounts

# Every load reads the dimension tables, the load log and the reports for its years, so each of
# these is compacted into one directory after this many appends.
MAX_KEY_TABLE_WRITES = 32


class LoadRefused(ValueError):
    """Raised when a strict load finds invalid rows. ``files`` holds the per-file counts."""

    def __init__(self, rejected_count: int, files: DataFrame):
        super().__init__(
            f"{rejected_count} rows are broken or incomplete; nothing was written"
        )
        self.files = files


class Load:
    """A single load of raw filing rows. Writes are not visible to readers until :meth:`commit`.

    The constructor skips files already in the load log and validates the remaining rows, without
    writing to the warehouse. The input is scanned more than once, so it should come from a table.
    ``files`` lists the batch's files with their ``file_seq`` and ``digest`` for the load log.
    """

    def __init__(
        self, txn: Transaction, raw_df: DataFrame, files: DataFrame | None = None
    ):
        self._change = txn
        self._raw = exclude_loaded_files(raw_df, txn)
        manifest = get_logged_files(txn).limit(0) if files is None else files
        self._listed = exclude_loaded_files(
            manifest.select("source_file", "file_seq", "digest"), txn
        )
        self._heads = materialize(get_all_headers(self._raw))
        is_accepted = col("is_accepted")
        header_count, row_count, self.rejected, years = self._heads.agg(
            count("*"),
            F.sum(when(is_accepted, col("row_count"))),
            coalesce(F.sum(when(~is_accepted, col("row_count"))), lit(0)),
            collect_set(when(is_accepted, col("year"))),
        ).first()
        headers = self._heads.filter(is_accepted)
        self._batch = Batch(
            self._raw, headers, header_count, years, row_count=row_count
        )

    @property
    def has_new_files(self) -> bool:
        return self._batch.head_count > 0 or not self._listed.isEmpty()

    def refuse_rejects(self) -> None:
        """Raise :class:`LoadRefused` if any row is rejected."""
        if self.rejected:
            files = write_parquet(
                self.file_summary(), application_scratch_path(self._raw.sparkSession)
            )
            raise LoadRefused(self.rejected, files)

    def file_summary(self) -> DataFrame:
        """Return each new file's identifiers, record counts and first rejected row number."""
        is_accepted = col("is_accepted")
        row_count = col("row_count")
        headers = self._heads.unionByName(self._listed, allowMissingColumns=True)
        summary = headers.groupBy("source_file").agg(
            year_of_file(col("source_file")).alias("year"),
            F.sum(row_count).alias("records"),
            F.sum(when(is_accepted, row_count)).alias("accepted"),
            F.sum(when(~is_accepted, row_count)).alias("rejected"),
            F.min(when(~is_accepted, col("row_no"))).alias("first_rejected_row"),
            F.max("file_seq").alias("file_seq"),
            F.max("digest").alias("digest"),
        )
        return summary.fillna(0, ["records", "accepted", "rejected"])

    def write(
        self, table_names: Collection[str] = (*WAREHOUSE_SCHEMAS, REJECTS, LOAD_LOG)
    ) -> None:
        """Append new rows to the given tables, creating any that do not exist.

        Any tables they reference must also be in ``table_names`` or already be up to date.
        """
        steps = [partial(self._write_tables, table_names)]
        if REJECTS in table_names:
            steps.append(lambda: self._write_log(REJECTS, self._rejects()))
        if LOAD_LOG in table_names:
            steps.append(lambda: self._write_log(LOAD_LOG, self.file_summary()))
        run_concurrently(self._raw.sparkSession, operator.call, steps)

    def commit(self) -> Snapshot:
        """Commit the transaction, making all writes visible to readers."""
        return self._change.commit()

    def _write_tables(self, table_names: Collection[str]) -> None:
        steps = [partial(self._note_highest_id, name) for name in FACT_TABLES]
        for stage in STAGES:
            selected_names = (name for name in stage if name in table_names)
            steps += [
                partial(self._write_table, name, stage[name]) for name in selected_names
            ]
            run_concurrently(self._raw.sparkSession, operator.call, steps)
            steps = []

    def _note_highest_id(self, table_name: str) -> None:
        self._batch.highest_ids[table_name] = self._change.highest_id(table_name)

    def _write_table(
        self, table_name: str, build_rows: Callable[[Batch, Tables], DataFrame]
    ) -> None:
        new_rows = build_rows(self._batch, self._tables)
        if table_name == "report_item" and self._stores_text_amounts():
            new_rows = with_text_amounts(new_rows)
        self._append(table_name, new_rows)
        if table_name in FACT_TABLES:
            # Record the max id now, from the new rows only, so the next load need not scan them.
            self._change.highest_id(table_name)

    def _stores_text_amounts(self) -> bool:
        txn = self._change
        return "report_item" in txn and has_text_amounts(
            txn.partitions("report_item", [])
        )

    def _write_log(self, table_name: str, df: DataFrame) -> None:
        load_id = lit(self._change.version + 1).cast("bigint")
        self._append(table_name, df.withColumn("load_id", load_id))

    def _append(self, table_name: str, df: DataFrame) -> None:
        append_rows(self._change, table_name, df)
        if table_name not in ("report_item", REJECTS):
            self._change.consolidate(table_name, MAX_KEY_TABLE_WRITES)

    def _rejects(self) -> DataFrame:
        rejected_df = rejected_rows_from_headers(self._raw, self._heads)
        return rejected_df if self.rejected else rejected_df.limit(0)

    @cached_property
    def _tables(self) -> Tables:
        """The stored tables plus this load's uncommitted writes. Missing tables read as empty."""
        spark = self._raw.sparkSession
        empty_tables = {
            name: empty_dataframe(spark, schema)
            for name, schema in WAREHOUSE_SCHEMAS.items()
            if name not in self._change
        }
        return ChainMap(self._change, empty_tables)


def start_file_load(
    txn: Transaction, archive: Archive, files: DataFrame | None = None
) -> Load:
    """Parse ``files`` (by default, the archive's selected files), skipping those already loaded.

    Numbering continues from the load log, so each ``file_seq`` identifies exactly one file.
    """
    new_files = exclude_loaded_files(archive.files if files is None else files, txn)
    new_files = archive.in_load_order(materialize(archive.reader(new_files).digests()))
    max_seq = get_logged_files(txn).agg(coalesce(F.max("file_seq"), lit(0))).first()[0]
    new_files = new_files.withColumn("file_seq", col("file_seq") + max_seq)
    return Load(txn, materialize(archive.read(new_files)), new_files)


def load_rows(
    store: TableStore, raw_df: DataFrame, *, strict: bool = False, reset: bool = False
) -> Snapshot:
    """Incrementally load raw filing rows and return the resulting warehouse snapshot.

    Previously loaded files are skipped, so the load is idempotent. Invalid rows go to the
    ``rejects`` table; with ``strict``, they raise :class:`LoadRefused` before any write.
    With ``reset``, all existing records are deleted, but only if the load succeeds.
    """
    return _run_load(store, lambda txn: Load(txn, raw_df), strict, reset)


def load_files(
    store: TableStore,
    archive: Archive,
    *,
    files: DataFrame | None = None,
    strict: bool = False,
    reset: bool = False,
) -> Snapshot:
    """Load an archive's new files, optionally limited to ``files``. See :func:`load_rows`."""
    return _run_load(
        store, lambda txn: start_file_load(txn, archive, files), strict, reset
    )


def _run_load(
    store: TableStore,
    start_load: Callable[[Transaction], Load],
    strict: bool,
    reset: bool,
) -> Snapshot:
    txn = store.begin()
    if reset:
        delete_all_records(txn)
    with short_lived_scratch(store.spark):
        load = start_load(txn)
        if strict:
            load.refuse_rejects()
        if LOAD_LOG in txn and not reset and not load.has_new_files:
            return store.snapshot()
        load.write()
        return load.commit()
