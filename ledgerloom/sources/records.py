"""Read listed files as numbered lines or numbered tab-separated records.

The input is a DataFrame with ``path``, ``size_bytes`` and ``source_file``. Files are split into
chunks and distributed across tasks (see ``chunks``). A first pass summarises all but the last chunk
of each file to find every chunk's initial parser state and starting number. Lines and records are
then numbered by the task that reads them, without a shuffle.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    explode,
    format_string,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    split,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources import chunks

# A Python worker needs about ten times this much memory to split a chunk into records.
CHUNK_BYTES = 4 << 20

_TASK_BYTES = 128 << 20

# Stored digests depend on this size, so it must never change.
_DIGEST_BYTES = 32 << 20

_FIELD_PATTERN = rf'\G((?:"{chunks.QUOTED_TEXT_PATTERN}"|"(?s:.*)(?=\t))?[^\t]*+)\t'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({chunks.QUOTED_TEXT_PATTERN})"?(.*)'


def parse_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and any trailing carriage return."""

    def unquote(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        unescaped = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    fields = transform(
        regexp_extract_all(concat(text, lit("\t")), lit(_FIELD_PATTERN)), unquote
    )
    return when(record.contains('"'), fields).otherwise(split(text, "\t"))


class FileReader:
    """Reader for ``files`` under a root. The DataFrame is reused, so materialize it first."""

    def __init__(self, root_uri: str, files: DataFrame, chunk_bytes: int = CHUNK_BYTES):
        self._root_uri = root_uri
        self._files = files
        self._chunk_bytes = chunk_bytes
        total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            min(parallelism, 1 + (total_bytes >> 20)),
            math.ceil(total_bytes / _TASK_BYTES),
        )

    def digests(self) -> DataFrame:
        """Return the files with a ``digest`` of each file's content."""
        columns = self._files.columns
        chunk_digests_df = self._read(
            self._chunks(_DIGEST_BYTES), chunks.digest_of, "high long, low long"
        )
        digest = format_string("%016x%016x", bit_xor("high"), bit_xor("low"))
        return chunk_digests_df.groupBy(*columns).agg(digest.alias("digest"))

    def headers(self) -> DataFrame:
        """Return the non-empty files with their first line as ``line_text``."""
        first_chunks_df = self._files.withColumns(
            {"start": lit(0), "end": lit(1), "before": lit(0)}
        )
        return self._read(first_chunks_df, chunks.lines_of, "line_text string")

    def lines(self) -> DataFrame:
        """Return ``source_file``, 1-based ``line_no`` and ``line_text`` for every physical line."""
        chunks_df = self._placed(chunks.line_count_of)
        return self._read(
            chunks_df, chunks.lines_of, "line_no long, line_text string", "source_file"
        )

    def records(self, *file_cols: str) -> DataFrame:
        """Return ``row_no``, ``fields``, ``unclosed_quote`` and ``file_cols`` for every record."""
        chunks_df = self._placed(chunks.record_counts_of)
        output_ddl = "row_no long, text string, unclosed_quote boolean"
        records_df = self._read(chunks_df, chunks.records_of, output_ddl, *file_cols)
        # The generator stops filter pushdown from re-parsing the record for each field referenced.
        fields = explode(array(parse_fields(col("text"))))
        return records_df.withColumn("fields", fields).drop("text")

    def _chunks(self, chunk_size: int) -> DataFrame:
        offsets = sequence(
            lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(chunk_size)
        )
        chunks_df = self._files.withColumn("start", explode(offsets))
        return chunks_df.withColumn("end", col("start") + chunk_size)

    def _placed(self, summary_fn: Callable) -> DataFrame:
        """Return each chunk with its parser ``state`` and the line or record count ``before`` it."""
        chunks_df = self._chunks(self._chunk_bytes)
        zero = lit(0).cast("bigint")
        first_chunks_df = self._files.withColumns(
            {"start": zero, "state": zero, "before": zero}
        )
        summary_ddl = "end long, outcomes array<struct<state: int, count: long>>"
        summaries_df = self._read(
            chunks_df.where("end < size_bytes"), summary_fn, summary_ddl
        )
        summaries_df = summaries_df.repartition("path").sortWithinPartitions(
            "path", "end"
        )
        schema = first_chunks_df.schema.toNullable()
        next_chunks_df = summaries_df.mapInArrow(
            partial(chunks.next_chunks, to_arrow_schema(schema)), schema
        )
        return first_chunks_df.union(next_chunks_df).withColumn(
            "end", col("start") + self._chunk_bytes
        )

    def _read(
        self, chunks_df: DataFrame, read_fn: Callable, output_ddl: str, *file_cols: str
    ) -> DataFrame:
        file_fields = [
            self._files.schema[name] for name in file_cols or self._files.columns
        ]
        schema = StructType(
            file_fields + StructType.fromDDL(output_ddl).fields
        ).toNullable()
        read_partition = partial(
            chunks.read_chunks, self._root_uri, read_fn, to_arrow_schema(schema)
        )
        return chunks_df.repartition(self._tasks, "path", "start").mapInArrow(
            read_partition, schema
        )
