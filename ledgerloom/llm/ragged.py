"""Ragged array utilities. Row i of a flat array is ``values[offsets[i]:offsets[i + 1]]``."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(row_numbers(offsets), values, len(offsets) - 1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each row in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return an Arrow binary array holding the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and row offsets of an array of non-null strings."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values, (offsets - offsets[0]).astype(np.int64)
