"""Executor-side helpers for listing archive files and splitting them into lines and records.

Spark's built-in readers skip names that start with ``_`` or a dot, and cannot split a file whose
quoted fields contain newlines. Tasks therefore read files through Arrow, one *chunk* at a time: a
byte range that owns the lines and records starting in it. Parsing a chunk requires only its
initial parser *state*. The outcome for each possible state can be precomputed, so a file of any
size can be read in parallel with the same parsing rules:

The first line is the header. A record ends at the first newline outside quotes. If the file ends
inside a quoted field, every line from that record onward is treated as a separate record, and
those with an unclosed quote are flagged.
"""

import hashlib
import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

from ledgerloom.functions.text import WHITE_SPACE

# Pickle this module by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, size_bytes long, modified_ms long"

OUTSIDE_QUOTES, INSIDE_QUOTES, AFTER_UNCLOSED_QUOTE = STATES = range(3)
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'

# Matches a line that ends inside quotes: any complete fields, then an unterminated quoted field.
_UNCLOSED_QUOTE_RE = re.compile(
    rf'(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^\t]*+\t)*+"{QUOTED_TEXT_PATTERN}\Z'
)

_PADDING = WHITE_SPACE.replace("\t", "")
_BLANK_FIELD = f'(?:"[{WHITE_SPACE}]*")?[{_PADDING}]*'
_BLANK_RECORD = (
    rf"\A(?:(?:{_BLANK_FIELD}\t){{13}}|(?:{_BLANK_FIELD}\t)*{_BLANK_FIELD}\z)"
)

_READ_AHEAD_BYTES = 1 << 16
_READ_BLOCK_BYTES = 1 << 20


def list_files(root_uri: str, folder: str) -> pa.RecordBatch:
    """List a top-level folder's files recursively, or only the root's own files for ``""``."""
    fs, root = FileSystem.from_uri(root_uri)
    root = root.rstrip("/")
    selector = FileSelector(
        f"{root}/{folder}", allow_not_found=True, recursive=bool(folder)
    )
    files = [info for info in fs.get_file_info(selector) if info.is_file]
    mtimes_ms = [(info.mtime_ns or 0) // 1_000_000 for info in files]
    return pa.record_batch(
        {
            "path": pa.array(
                [info.path[len(root) :].lstrip("/") for info in files], pa.string()
            ),
            "size_bytes": pa.array([info.size for info in files], pa.int64()),
            "modified_ms": pa.array(mtimes_ms, pa.int64()),
        }
    )


def list_top_folders(root_uri: str) -> list[str]:
    fs, root = FileSystem.from_uri(root_uri)
    return [
        info.base_name
        for info in fs.get_file_info(FileSelector(root))
        if not info.is_file
    ]


def list_folders(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            list_files(root_uri, folder) for folder in batch["folder"].to_pylist()
        )


def read_chunks(
    root_uri: str,
    read: Callable[["Chunk", dict], dict],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``read`` to each chunk and its input row, passing through any columns it omits."""
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for index, row in enumerate(batch.to_pylist()):
            with fs.open_input_file(f"{root}/{row['path']}") as file:
                result = read(
                    Chunk(file, row["start"], row["end"], row["size_bytes"]), row
                )
            indices = np.full(len(next(iter(result.values()))), index)
            passthrough = {
                name: batch[name].take(indices)
                for name in schema.names
                if name not in result
            }
            yield pa.RecordBatch.from_pydict(passthrough | result, schema)
    # The Python worker is reused across tasks and would otherwise retain Arrow's unused memory.
    pa.default_memory_pool().release_unused()


def next_chunks(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan each file's chunk ``outcomes`` in order to get each next chunk's state and row offset."""
    path = None
    for batch in batches:
        output_rows = []
        for row in batch.to_pylist():
            if row["path"] != path:
                path = row["path"]
                state = OUTSIDE_QUOTES
                row_offset = 0
            outcome = row["outcomes"][state]
            state = outcome["state"]
            row_offset = row_offset + outcome["count"]
            output_rows.append(
                row | {"start": row["end"], "state": state, "before": row_offset}
            )
        yield pa.RecordBatch.from_pylist(output_rows, schema)


def digest_of(chunk: "Chunk", row: dict) -> dict:
    """Hash the chunk's offset and bytes into two 64-bit values to XOR across a file's chunks."""
    digest = hashlib.sha256(b"%d:" % row["start"])
    for block in chunk.pieces():
        digest.update(block)
    high, low = np.frombuffer(digest.digest(), "<i8", 2)
    return {"high": [high], "low": [low]}


def line_count_of(chunk: "Chunk", row: dict) -> dict:
    """Return the line count in the format of ``record_counts_of``, identical for every state."""
    return {"outcomes": [[(OUTSIDE_QUOTES, len(chunk.lines()))] * len(STATES)]}


def lines_of(chunk: "Chunk", row: dict) -> dict:
    lines = chunk.lines()
    return {"line_no": row["before"] + 1 + np.arange(len(lines)), "line_text": lines}


def record_counts_of(chunk: "Chunk", row: dict) -> dict:
    """Return the chunk's end state and record count for each possible start state."""
    lines = chunk.lines()
    parsed = (chunk.records(lines, state) for state in STATES)
    return {"outcomes": [[(state, len(records)) for records, _, state in parsed]]}


def records_of(chunk: "Chunk", row: dict) -> dict:
    records, unclosed, _ = chunk.records(chunk.lines(), row["state"])
    row_numbers = row["before"] + 1 + np.arange(len(records))
    return {"row_no": row_numbers, "text": records, "unclosed_quote": unclosed}


class Chunk:
    """The byte range ``[start, end)`` of a file that was ``size`` bytes long when listed."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, size: int):
        self._file = file
        self._start = start
        self._end = min(end, size)
        self._size = size

    def content(self) -> bytes:
        return self._read(self._start, self._end)

    def pieces(self) -> Iterator[bytes]:
        """Yield the content in blocks of at most ``_READ_BLOCK_BYTES``."""
        for start in range(self._start, self._end, _READ_BLOCK_BYTES):
            yield self._read(start, min(start + _READ_BLOCK_BYTES, self._end))

    def lines(self) -> pa.Array:
        """Return lines starting in this chunk, without line feeds. Invalid UTF-8 becomes U+FFFD."""
        content = self.content()
        if self._start and self._read(self._start - 1, self._start) != b"\n":
            content = content.partition(b"\n")[2]
        if not content:
            return pa.array([], pa.string())
        content = (
            content[:-1] if content.endswith(b"\n") else content + self._rest_of_line()
        )
        return pc.split_pattern(
            pa.array([content.decode(errors="replace")]), "\n"
        ).values

    def records(self, lines: pa.Array, state: int) -> tuple[pa.Array, np.ndarray, int]:
        """Return the non-blank records, their unclosed-quote flags and the parser's end state."""
        lines = lines if self._start else lines[1:]
        quoted = np.flatnonzero(pc.match_substring(lines, '"')).tolist()
        quoted = dict(zip(quoted, lines.take(pa.array(quoted, pa.int64())).to_pylist()))
        spans, state = _find_multiline_spans(quoted, state, len(lines))
        continuation = []
        if state == INSIDE_QUOTES and spans[-1][0] >= 0:
            continuation = self._lines_until_closed()
            if not continuation:
                spans, state = spans[:-1], AFTER_UNCLOSED_QUOTE

        indices = np.arange(len(lines))
        unclosed = np.zeros(len(lines), bool)
        if state == AFTER_UNCLOSED_QUOTE:
            unclosed[
                [i for i, line in quoted.items() if _ends_inside_quotes(line, False)]
            ] = True
        multiline_records = []
        for first, last in spans:
            indices[first + 1 : last + 1] = -1
            if first >= 0:
                parts = lines[first : last + 1].to_pylist() + continuation * (
                    last == len(lines)
                )
                indices[first], unclosed[first] = (
                    len(lines) + len(multiline_records),
                    False,
                )
                multiline_records.append("\n".join(parts))
        records = pa.concat_arrays(
            [lines, pa.array(multiline_records, pa.string())]
        ).take(indices[indices >= 0])
        non_blank = ~pc.match_substring_regex(records, _BLANK_RECORD).to_numpy(
            zero_copy_only=False
        )
        return records.filter(non_blank), unclosed[indices >= 0][non_blank], state

    def _read(self, start: int, end: int) -> bytes:
        return self._file.read_at(min(end, self._size) - start, start)

    def _rest_of_line(self) -> bytes:
        parts = []
        for start in range(self._end, self._size, _READ_AHEAD_BYTES):
            part, line_feed, _ = self._read(start, start + _READ_AHEAD_BYTES).partition(
                b"\n"
            )
            parts.append(part)
            if line_feed:
                break
        return b"".join(parts)

    def _lines_until_closed(self) -> list[str]:
        """Return the remaining lines of a record open at chunk end, or ``[]`` if it never closes."""
        lines_scanned = 0
        for start in range(self._end, self._size, _READ_AHEAD_BYTES):
            end = start + _READ_AHEAD_BYTES
            lines = Chunk(self._file, start, end, self._size).lines()
            for i in np.flatnonzero(pc.match_substring(lines, '"')).tolist():
                if not _ends_inside_quotes(lines[i].as_py(), True):
                    lookahead = Chunk(self._file, self._end, end, self._size).lines()
                    return lookahead[: lines_scanned + i + 1].to_pylist()
            lines_scanned += len(lines)
        return []


def _ends_inside_quotes(line: str, starts_in_quotes: bool) -> bool:
    return bool(_UNCLOSED_QUOTE_RE.match('"' + line if starts_in_quotes else line))


def _find_multiline_spans(
    quoted_lines: dict[int, str], state: int, line_count: int
) -> tuple[list[tuple], int]:
    """Return the first and last line index of each multiline record, and the parser's end state.

    A record that began in an earlier chunk starts at -1, and one still open ends at ``line_count``.
    """
    if state == AFTER_UNCLOSED_QUOTE:
        return [], state
    spans = []
    first = -1 if state == INSIDE_QUOTES else None
    for i, line in quoted_lines.items():
        in_quotes = _ends_inside_quotes(line, first is not None)
        if in_quotes and first is None:
            first = i
        elif not in_quotes and first is not None:
            spans.append((first, i))
            first = None
    return (
        (spans, OUTSIDE_QUOTES)
        if first is None
        else ([*spans, (first, line_count)], INSIDE_QUOTES)
    )
