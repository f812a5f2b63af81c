"""Restore an archive's folder tree from its packed form, a table with one row per line."""

import os
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
)

from ledgerloom.operators.numbering import exclusive_cumsum
from ledgerloom.sources.paths import SharedPath

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BITS = 13


def escape_file_path(source_file: Column) -> Column:
    """Append ``~`` to path segments that are not valid file names: empty, ``.`` and ``..``.

    This also prevents path traversal outside the archive. To avoid collisions, a segment that
    already looks escaped gets an extra ``~``.
    """
    return regexp_replace(source_file, r"(?<![^/])(\.{0,2}~*)(?![^/])", "$1~")


def unescape_file_path(path: Column) -> Column:
    """Reverse :func:`escape_file_path`."""
    return regexp_replace(path, r"(?<![^/])(\.{0,2}~*)~(?![^/])", "$1")


def unpack_archive(lines: DataFrame, root: str) -> None:
    """Write ``source_file``, ``line_no`` and ``line_text`` rows as UTF-8 files under ``root``.

    Lines are concatenated into chunks of bounded size. On a mounted file system, each chunk is
    written at its own offset, so tasks can write a large file in parallel. Other stores accept only
    one stream per file, so the chunks are written sequentially. Task retries are idempotent.
    """
    output_dir = SharedPath(lines.sparkSession, root)
    output_dir.make_folder()
    if output_dir.is_mounted:
        chunks_df = _chunks(lines).join(_chunk_offsets(lines), ["source_file", "chunk"])
        chunks_df.foreachPartition(partial(_write_at_offsets, output_dir.bare))
    else:
        stream_archive_to(lines, output_dir.arrow_uri)


def stream_archive_to(lines: DataFrame, uri: str) -> None:
    """Write each file as a single stream to any file system that Arrow can open by URI."""
    sorted_df = _chunks(lines).repartition("path").sortWithinPartitions("path", "chunk")
    sorted_df.foreachPartition(partial(_write_streams, uri))


def _chunk_key() -> list[Column]:
    return [col("source_file"), shiftright("line_no", _CHUNK_BITS).alias("chunk")]


def _chunks(lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    text = concat(array_join(sorted_lines["line_text"], "\n"), lit("\n"))
    chunks_df = lines.groupBy(*_chunk_key()).agg(text.cast("binary").alias("content"))
    return chunks_df.withColumn("path", escape_file_path(col("source_file")))


def _chunk_offsets(lines: DataFrame) -> DataFrame:
    sizes_df = lines.groupBy(*_chunk_key()).agg(
        F.sum(octet_length("line_text") + 1).alias("size")
    )
    return sizes_df.select(
        "source_file",
        "chunk",
        exclusive_cumsum("size", ["source_file"], ["chunk"]).alias("offset"),
        F.sum("size").over(Window.partitionBy("source_file")).alias("file_size"),
    )


def _write_at_offsets(root: str, chunks: Iterator[Row]) -> None:
    for chunk in chunks:
        path = f"{root}/{chunk.path}".encode()
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.truncate(chunk.file_size)
            file.seek(chunk.offset)
            file.write(chunk.content)


def _write_streams(uri: str, chunks: Iterator[Row]) -> None:
    fs, root = FileSystem.from_uri(uri)
    for relative_path, file_chunks in groupby(chunks, key=lambda chunk: chunk.path):
        path = f"{root}/{relative_path}"
        fs.create_dir(os.path.dirname(path))
        with fs.open_output_stream(path, compression=None) as file:
            for file_chunk in file_chunks:
                file.write(file_chunk.content)
