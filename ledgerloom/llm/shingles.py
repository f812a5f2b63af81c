"""Word shingle sets, and blocking keys such that any two similar sets share at least one key.

Keys follow the pigeonhole principle (Deng et al., "An Efficient Partition Based Method for Exact
Set Similarity Joins", 2015). The shingle hash range is split into equal-width buckets, more than
the number of shingles in which similar sets can differ. Each key hashes all of a set's shingles in
one bucket. Sets that differ in d shingles differ in at most d keys, so they share one of their
first d + 1 keys in any fixed order (prefix filtering). As a key covers several shingles, unrelated
texts rarely share one.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.ragged import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    sort_rows,
)
from ledgerloom.llm.words import Words, hash_words, ngram_hashes, mix_bits

# A key is a hash plus four high bits that make buckets with more shingles sort first.
_HASH_BITS = 53
_FULLEST = 15
KEY_BITS = _HASH_BITS + 4

# Buckets per required key. The extra buckets let a set skip high-frequency keys.
_PARTS_PER_KEY = 1.5


@dataclass(frozen=True)
class KeyLists:
    """Blocking key lists. List i belongs to set ``owners[i]``, with prefix length ``needed[i]``."""

    values: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    needed: np.ndarray


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of the distinct shingles of each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased ``width``-word shingles, padding shorter texts to one shingle."""
        words = Words.of_texts(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        pad_positions = np.repeat(words.offsets[1:], pad_lengths)
        padded = np.insert(hash_words(words.distinct)[words.codes], pad_positions, 0)
        row_ids, hashes = ngram_hashes(
            padded, lengths_to_offsets(lengths + pad_lengths), width
        )
        row_range = np.arange(len(texts) + 1)
        sort_rows(hashes, np.searchsorted(row_ids, row_range))
        is_distinct = is_run_start(hashes) | is_run_start(row_ids)
        return cls(
            hashes[is_distinct], np.searchsorted(row_ids[is_distinct], row_range)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def keys(self, similarity: Fraction) -> KeyLists:
        """Return the blocking keys of each non-empty set.

        Two sets are matched using the bucket count of the smaller one, so each set gets a key list
        for every bucket count a match could use. That is usually one, and rarely more than two.
        """
        nonempty = np.flatnonzero(self.sizes)
        min_match_sizes = -(
            -self.sizes[nonempty] * similarity.numerator // similarity.denominator
        )
        min_bits = _part_bits(min_match_sizes, similarity)
        n_lists = _part_bits(self.sizes[nonempty], similarity) - min_bits + 1
        set_ids = np.repeat(nonempty, n_lists)
        bits = concat_ranges(min_bits, n_lists)
        sizes, n_buckets = self.sizes[set_ids], 1 << bits
        offsets = lengths_to_offsets(n_buckets)

        hashes = self.hashes[concat_ranges(self.offsets[set_ids], sizes)]
        bucket_ids = hashes >> np.repeat(64 - bits, sizes).view(np.uint64)
        bucket_ids = np.repeat(offsets[:-1], sizes) + bucket_ids.view(np.int64)
        counts = np.bincount(bucket_ids, minlength=offsets[-1])
        sums = np.diff(
            np.cumulative_sum(hashes, include_initial=True)[lengths_to_offsets(counts)]
        )
        digests = mix_bits(sums + mix_bits(concat_ranges(n_buckets, n_buckets))) >> (
            64 - _HASH_BITS
        )
        values = np.maximum(_FULLEST - counts, 0) << _HASH_BITS | digests.view(np.int64)
        return KeyLists(
            values,
            offsets,
            set_ids,
            np.minimum(_keys_needed(sizes, similarity), n_buckets),
        )


def _keys_needed(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return the prefix length: the maximum number of shingles a similar set differs in, plus 1."""
    return (
        sizes * (similarity.denominator - similarity.numerator) // similarity.numerator
        + 1
    )


def _part_bits(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    return np.ceil(np.log2(_PARTS_PER_KEY * _keys_needed(sizes, similarity))).astype(
        np.int64
    )
