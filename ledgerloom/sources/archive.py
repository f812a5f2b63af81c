"""Readers for filing archives laid out as ``<root>/<statement folder>/**/<year>*.txt``.

Load order is by statement folder, then path, then row number. It determines every "keep first"
rule and every generated id, so it must not depend on the file system's listing order.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    substring_index,
    timestamp_millis,
    when,
)

from ledgerloom.functions.periods import year_of_file
from ledgerloom.jobs import job
from ledgerloom.operators.numbering import with_global_row_number
from ledgerloom.schemas import (
    CELL_COLUMNS,
    INPUT_SCHEMAS,
    STATEMENT_FOLDERS,
    UNCLOSED_QUOTE,
)
from ledgerloom.sources import chunks
from ledgerloom.sources.parquet import (
    application_scratch_path,
    scratch_path,
    write_parquet,
)
from ledgerloom.sources.paths import SharedPath
from ledgerloom.sources.records import CHUNK_BYTES, FileReader
from ledgerloom.sources.tables import TableFolder
from ledgerloom.sources.unpack import unescape_file_path, unpack_archive

BYTE_ORDER_MARK = "\ufeff"


def top_folder(source_file: Column) -> Column:
    """Return the top-level folder of an archive-relative path, or null for a file in the root."""
    return when(source_file.contains("/"), substring_index(source_file, "/", 1))


def is_selected(
    source_file: Column, folders: Sequence[str] = STATEMENT_FOLDERS
) -> Column:
    """Return whether the file is selected for loading: a ``.txt`` file under one of ``folders``."""
    in_folder = coalesce(top_folder(source_file).isin(*folders), lit(False))
    return in_folder & source_file.endswith(".txt")


def header_text(first_line: Column) -> Column:
    """Strip the byte-order mark and trailing carriage return from a file's first line."""
    return regexp_replace(first_line, rf"\A{BYTE_ORDER_MARK}|\r\z", "")


def with_cells(records: DataFrame) -> DataFrame:
    """Extract the first 13 ``fields`` into named columns. Empty or missing fields become null."""
    cell_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(CELL_COLUMNS)
    )
    return records.selectExpr("*", *cell_exprs)


class Archive:
    """The filing files in the given statement folders under a root. Missing folders count as empty.

    File names are preserved exactly, regardless of prefix or special characters. Set ``unpacked``
    for a root written by ``unpack_archive``. ``chunk_bytes`` is the read chunk size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folders: Sequence[str] = STATEMENT_FOLDERS,
        chunk_bytes: int = CHUNK_BYTES,
        unpacked: bool = False,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.uri = self.root.arrow_uri
        self.folders = list(dict.fromkeys(folders))
        self._chunk_bytes = chunk_bytes
        self._source_file = unescape_file_path(col("path")) if unpacked else col("path")
        if not self.root.exists():
            raise FileNotFoundError(f"no archive at {self.root}")

    @cached_property
    def all_files(self) -> DataFrame:
        """A listing of all files under the root, selected or not, snapshotted on first access."""
        listing = self._listing(["", *chunks.list_top_folders(self.uri)])
        return self._fixed(listing.withColumn("source_file", self._source_file))

    @cached_property
    def files(self) -> DataFrame:
        """A listing of the selected files, snapshotted on first access."""
        return self._fixed(self.selected(self._listing(self.folders)))

    def selected(self, listing: DataFrame) -> DataFrame:
        """Add ``source_file`` to a listing and filter it to the files selected for loading."""
        files = listing.withColumn("source_file", self._source_file)
        return files.filter(is_selected(col("source_file"), self.folders))

    def inventory(self) -> DataFrame:
        """List all files under the root, with a ``load_position`` for those selected."""
        source_file = col("source_file")
        selected = is_selected(source_file, self.folders)
        return self.in_load_order(self.all_files).select(
            "source_file",
            top_folder(source_file).alias("folder"),
            selected.alias("is_selected"),
            year_of_file(source_file).alias("year"),
            "size_bytes",
            when(selected, col("file_seq")).alias("load_position"),
        )

    def in_load_order(self, files: DataFrame) -> DataFrame:
        """Add a 1-based ``file_seq`` to a materialized listing, numbering selected files first."""
        source_file = col("source_file")
        sort_keys = {
            "_skipped": ~is_selected(source_file, self.folders),
            "_folder": array_position(lit(self.folders), top_folder(source_file)),
        }
        keyed_files = files.withColumns(sort_keys)
        return with_global_row_number(
            keyed_files, "file_seq", [*sort_keys, "source_file"], files.count()
        ).drop(*sort_keys)

    def reader(self, files: DataFrame | None = None) -> FileReader:
        """Return a reader for the given archive files, by default the selected ones."""
        return FileReader(
            self.uri, self.files if files is None else files, self._chunk_bytes
        )

    def read(self, numbered_files: DataFrame | None = None) -> DataFrame:
        """Read the given files, by default the selected ones, as raw filing rows.

        ``received_at`` is the file's modification time. ``unclosed_quote`` flags records with an
        unterminated quoted field, which every load rejects.
        """
        files = (
            self.in_load_order(self.files) if numbered_files is None else numbered_files
        )
        records = self.reader(files).records("file_seq", "source_file", "modified_ms")
        received_at = timestamp_millis("modified_ms").cast("timestamp_ntz")
        rows = with_cells(records).withColumn("received_at", received_at)
        return rows.select(*INPUT_SCHEMAS["filing_rows"].names, UNCLOSED_QUOTE)

    def _fixed(self, files: DataFrame) -> DataFrame:
        """Snapshot a listing to application scratch space, so that it outlives the current load."""
        return write_parquet(files, application_scratch_path(self.spark))

    def _listing(self, folders: list[str]) -> DataFrame:
        indices = self.spark.range(len(folders), numPartitions=max(len(folders), 1))
        folder_names = indices.select(
            get(lit(folders), col("id").cast("int")).alias("folder")
        )
        return folder_names.mapInArrow(
            partial(chunks.list_folders, self.uri), chunks.LISTING_SCHEMA
        )


def open_archive(
    spark: SparkSession, location: str, folders: Sequence[str] = STATEMENT_FOLDERS
) -> Archive:
    """Open the archive at ``location``, using its packed ``archive_lines`` table if present.

    A packed archive is first unpacked to scratch space.
    """
    tables = TableFolder(spark, location)
    if "archive_lines" in tables:
        root = scratch_path(spark)
        unpack_archive(tables["archive_lines"], root)
        return Archive(spark, root, folders, unpacked=True)
    archive = Archive(spark, location, folders)
    if not set(folders) & set(chunks.list_top_folders(archive.uri)):
        raise FileNotFoundError(
            f"{location} has neither statement folders nor archive_lines"
        )
    return archive


def read_archive_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the physical lines of the selected files from an archive folder or a packed archive."""
    tables = TableFolder(spark, location)
    if "archive_lines" in tables:
        return tables["archive_lines"].filter(is_selected(col("source_file")))
    return open_archive(spark, location).reader().lines()


@job
def discover_filing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List an archive's files with their selection status, year and load position."""
    return open_archive(spark, data_dir).inventory()


@job
def scan_filing_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an archive's selected files by position into 13 raw columns with lineage."""
    records = open_archive(spark, data_dir).reader().records("source_file")
    return with_cells(records).select("source_file", "row_no", *CELL_COLUMNS)
