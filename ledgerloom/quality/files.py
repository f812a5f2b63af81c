"""File-level checks: headers, lines with extra fields and duplicate files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    min_by,
    nullif,
    octet_length,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.functions.periods import year_of_file
from ledgerloom.functions.text import is_blank
from ledgerloom.jobs import job
from ledgerloom.operators.keys import join_on, with_group_aggregates
from ledgerloom.operators.numbering import with_group_row_number
from ledgerloom.schemas import CELL_COLUMNS, HEADER_NAMES, LOAD_ORDER, UNCLOSED_QUOTE
from ledgerloom.session import run_concurrently
from ledgerloom.sources.archive import (
    BYTE_ORDER_MARK,
    Archive,
    header_text,
    is_selected,
    open_archive,
    read_archive_lines,
    top_folder,
)
from ledgerloom.sources.parquet import materialize, write_parquet
from ledgerloom.sources.store import Snapshot, TableStore
from ledgerloom.sources.tables import read_filing_rows

CHECKED_FILES = "checked_files"
HEADER_LAYOUTS = "header_layouts"
WIDE_LINES = "wide_lines"


def _field_count(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit("\t"), lit(""))) + 1


def wide_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have more tabs than their file's header. Quoting is ignored."""
    field_counts = lines.withColumn("line_fields", _field_count(col("line_text")))
    header_fields = min_by("line_fields", "line_no").alias("header_fields")
    headers = materialize(field_counts.groupBy("source_file").agg(header_fields))
    joined = field_counts.join(headers, "source_file")
    return joined.filter(col("line_fields") > col("header_fields")).select(
        "source_file", "line_no", "header_fields", "line_fields", "line_text"
    )


def summarize_headers(lines: DataFrame) -> DataFrame:
    """Count the fields, renamed fields and files for each statement folder and header text."""
    source_file = col("source_file")
    first_line = col("first_line")
    headers = lines.groupBy("source_file").agg(
        min_by("line_text", "line_no").alias("first_line")
    )
    layouts = headers.groupBy(
        top_folder(source_file).alias("folder"),
        header_text(first_line).alias("header"),
    ).agg(
        count("*").alias("files"),
        count_if(first_line.startswith(BYTE_ORDER_MARK)).alias("bom_files"),
        count_if(first_line.endswith("\r")).alias("crlf_files"),
        F.min(source_file).alias("first_file"),
    )
    name_matches = zip_with(
        split("header", "\t"),
        lit(list(HEADER_NAMES.values())),
        lambda actual, expected: actual == expected,
    )
    return layouts.select(
        "folder",
        "header",
        _field_count(col("header")).alias("field_count"),
        (len(CELL_COLUMNS) - size(F.filter(name_matches, lambda x: x))).alias(
            "renamed_fields"
        ),
        "files",
        "bom_files",
        "crlf_files",
        "first_file",
    )


def check_archive(archive: Archive, store: TableStore) -> Snapshot:
    """Validate an archive's files without modifying them, and store the results in three tables.

    The tables hold the output of :func:`wide_lines`, :func:`summarize_headers` and
    :func:`find_file_problems`.
    """
    txn, reader = store.begin(), archive.reader()
    checks = {
        WIDE_LINES: lambda: wide_lines(reader.lines()),
        HEADER_LAYOUTS: lambda: summarize_headers(
            reader.headers().withColumn("line_no", lit(1))
        ),
    }
    run_concurrently(
        store.spark, lambda name: txn.replace(name, checks[name]()), checks
    )
    txn.replace(CHECKED_FILES, find_file_problems(archive, txn[WIDE_LINES]))
    return txn.commit()


def find_file_problems(archive: Archive, wide_lines_df: DataFrame) -> DataFrame:
    """Return each file's ``lines``, ``wide_lines`` and reasons a load would skip or misread it."""
    source_file = col("source_file")
    line = col("line_text")
    is_header = col("line_no") == 1
    expected_prefix = "".join(f"{heading}\t" for heading in HEADER_NAMES.values())
    has_expected_prefix = concat(header_text(line), lit("\t")).startswith(
        expected_prefix
    )
    line_stats = archive.reader(archive.all_files).lines().groupBy(source_file)
    line_stats = line_stats.agg(
        count("*").alias("lines"),
        count_if(is_header & has_expected_prefix).alias("usual_headers"),
        count_if(~is_header & ~is_blank(line)).alias("filled_lines"),
    )
    unclosed_quotes = archive.reader().records("source_file").filter(UNCLOSED_QUOTE)
    files = archive.all_files.join(line_stats, "source_file", "left")
    for count_col, df in {
        "wide_lines": wide_lines_df,
        "unclosed": unclosed_quotes,
    }.items():
        files = files.join(
            df.groupBy(source_file).agg(count("*").alias(count_col)),
            "source_file",
            "left",
        )

    conditions = {
        "no_year": year_of_file(source_file).isNull(),
        "odd_header": col("usual_headers") == 0,
        "wide_lines": col("wide_lines") > 0,
        "no_data": col("filled_lines") == 0,
        UNCLOSED_QUOTE: col("unclosed") > 0,
    }
    problems = concat_ws(
        ",", *(when(condition, problem) for problem, condition in conditions.items())
    )
    selected = is_selected(source_file, archive.folders)
    return files.fillna(0).select(
        "source_file",
        "lines",
        when(selected, col("wide_lines")).alias("wide_lines"),
        when(selected, nullif(problems, lit("")))
        .otherwise("not_selected")
        .alias("problems"),
    )


def find_duplicate_files(raw: DataFrame) -> DataFrame:
    """Return the files whose raw rows match, in order, those of a file with a lower ``file_seq``.

    A cheap order-independent checksum rules out nearly all files without shuffling their rows. Only
    the remaining candidates have their rows numbered and hashed together with their position.
    """
    checksums = raw.groupBy("file_seq").agg(
        count("*").alias("row_count"),
        bit_xor(xxhash64(*CELL_COLUMNS)).alias("checksum"),
    )
    checksum_counts = with_group_aggregates(
        materialize(checksums), ["row_count", "checksum"], files=count("*")
    )
    candidates = materialize(
        checksum_counts.filter(col("files") > 1).select("file_seq")
    )

    row_hash = sha2(to_json(struct(*CELL_COLUMNS)), 256).alias("content")
    rows = join_on(raw, candidates, ["file_seq"], "left_semi").select(
        *LOAD_ORDER, row_hash
    )
    digests = with_group_row_number(rows, "position", "file_seq", "row_no").withColumn(
        "digest", sha2(concat_ws(":", "position", "content"), 256)
    )
    chunks = [
        conv(substring("digest", pos, 15), 16, 10).cast("bigint")
        for pos in (1, 16, 31, 46)
    ]
    fingerprints = digests.groupBy("file_seq").agg(
        count("*").alias("row_count"), array(*map(bit_xor, chunks)).alias("fingerprint")
    )
    grouped = with_group_aggregates(
        fingerprints, ["row_count", "fingerprint"], original_file_seq=F.min("file_seq")
    )
    duplicates = grouped.filter(col("file_seq") > col("original_file_seq"))
    return duplicates.select("file_seq", "original_file_seq", "row_count")


@job
def bad_line_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the archive lines that have more fields than their header to a rejects table."""
    return write_parquet(wide_lines(read_archive_lines(spark, data_dir)), target)


@job
def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts in each statement folder, since a load reads columns by position."""
    return summarize_headers(read_archive_lines(spark, data_dir))


@job
def check_archive_folder(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report which archive files a load would skip or might misread, and why."""
    return check_archive(open_archive(spark, data_dir), TableStore(spark, target))[
        CHECKED_FILES
    ]


@job
def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files fetched twice under different names, whose rows a load would duplicate."""
    return find_duplicate_files(read_filing_rows(spark, data_dir))
