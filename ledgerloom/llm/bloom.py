"""Find candidate duplicate hashes using a pair of Bloom filters: seen-once and seen-twice.

Setting a bit that is already in the seen-once filter sets it in the seen-twice filter. Two such
pairs merge losslessly: a bit is seen twice if either pair saw it twice, or both saw it once.

The filters scale with the input and are partitioned into stripes, each merged by one task. The
tasks emit only the seen-twice filter, which is OR-folded to fit a size limit. Folding may add
false positives, but never false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm import tasks
from ledgerloom.llm.ragged import as_binary, find_runs
from ledgerloom.llm.words import mix_bits

BITS_PER_HASH = 16
NUM_PROBES = 3

_MIN_BITS = 1 << 16
_MIN_STRIPES = 256
_MAX_STRIPE_BITS = 1 << 26


@dataclass(frozen=True)
class BloomFilter:
    bits: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        positions = _bit_positions(hashes, 8 * len(self.bits))
        return (self.bits[positions >> 3] >> (positions & 7) & 1).all(axis=0)


def build_duplicate_filter(
    df: DataFrame,
    hash_batch: Callable[[pa.RecordBatch], np.ndarray],
    expected_hashes: int,
    max_bytes: int,
) -> BloomFilter:
    """Build a Bloom filter of at most ``max_bytes`` that contains every duplicate hash.

    ``expected_hashes`` is the estimated total number of hashes, including duplicates.
    """
    num_bits = 1 << (max(_MIN_BITS, expected_hashes * BITS_PER_HASH) - 1).bit_length()
    folded = min(num_bits, 8 << (max_bytes.bit_length() - 1))
    width = min(num_bits // _MIN_STRIPES, _MAX_STRIPE_BITS, folded)

    def build_batch_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[tasks.Columns]:
        return (
            _build_sparse_filters(_bit_positions(hash_batch(batch), num_bits), width)
            for batch in batches
        )

    batch_filters = tasks.map_batches(
        df, build_batch_filters, "stripe long, once binary, twice binary"
    )
    merge = partial(_merge_filters, width, folded)
    stripes = tasks.map_groups(
        batch_filters, ["stripe"], merge, tasks.ARRAY_CHUNKS_SCHEMA
    )
    return BloomFilter(
        tasks.reduce_chunks(stripes, np.bitwise_or, folded // 8, np.uint8)
    )


def _bit_positions(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return one column of bit positions per hash. Power-of-two sizes make folding safe."""
    probes = hashes + np.arange(NUM_PROBES, dtype=np.uint64)[:, None] * (
        mix_bits(hashes) | 1
    )
    return (probes & (num_bits - 1)).astype(np.int64)


def _build_sparse_filters(positions: np.ndarray, width: int) -> tasks.Columns:
    """Build one batch's seen-once and seen-twice filters as set-bit positions per stripe."""
    positions = np.sort(positions, axis=None)
    starts, counts = find_runs(positions)
    seen_once = positions[starts]
    seen_twice = positions[starts[counts > 1]]
    stripes = seen_once[find_runs(seen_once // width)[0]] // width

    def split_by_stripe(bits: np.ndarray) -> pa.BinaryArray:
        offsets = np.append(np.searchsorted(bits, stripes * width), len(bits))
        return as_binary((bits % width).astype(np.uint32), offsets)

    return {
        "stripe": stripes,
        "once": split_by_stripe(seen_once),
        "twice": split_by_stripe(seen_twice),
    }


def _merge_filters(
    width: int, folded: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    seen_once, seen_twice = np.zeros((2, width), bool)
    for batch in batches:
        for row in batch.to_pylist():
            positions = np.frombuffer(row["once"], np.uint32)
            seen_twice[positions[seen_once[positions]]] = True
            seen_twice[np.frombuffer(row["twice"], np.uint32)] = True
            seen_once[positions] = True
    bit_offset = row["stripe"] * width % folded
    yield tasks.to_chunks(np.packbits(seen_twice, bitorder="little"), bit_offset // 8)
