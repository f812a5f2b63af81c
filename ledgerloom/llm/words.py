"""Word splitting and n-gram hashing for text batches. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerloom.llm.ragged import row_numbers

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text i consists of the ``distinct`` words indexed by ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls.of_list(
            word_lists.values.cast(pa.binary()), word_lists.offsets.to_numpy()
        )

    @classmethod
    def of_list(cls, words: pa.BinaryArray, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int64)
        )

    def ended(self) -> "Words":
        """Return a copy with an empty word appended to each text as an end-of-text marker."""
        return Words(
            pa.concat_arrays([self.distinct, pa.array([b""])]),
            np.insert(self.codes, self.offsets[1:], len(self.distinct)),
            self.offsets + np.arange(len(self.offsets)),
        )


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    word_bytes = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on all input bits."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram within a row, given the item hashes."""
    num_windows = max(len(hashes) - n + 1, 0)
    window_hashes = np.full(num_windows, n, np.uint64)
    for shift in range(n):
        window_hashes *= _GOLDEN
        window_hashes += hashes[shift : shift + num_windows]
    rows = row_numbers(offsets)
    within_row = rows[:num_windows] == rows[n - 1 :]
    return rows[:num_windows][within_row], mix_bits(window_hashes[within_row])


class WordCache:
    """A cache of token ids for a tokenizer that encodes each word independently.

    Most words in a corpus are repeats, so the ``encode`` callback only runs on cache misses. When
    the cache exceeds ``capacity`` bytes, the least frequently used half of the words is evicted.
    """

    def __init__(
        self, encode: Callable[[pa.BinaryArray], pa.ListArray], capacity: int = 48 << 20
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        cache_indices = self._entries(words.distinct)
        tokens = self._ids.take(cache_indices).take(words.codes)
        self._uses[cache_indices] += 1
        while self._words.nbytes + self._ids.nbytes > self._capacity:
            retained = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._uses = self._uses[retained] // 2
        return tokens.values.to_numpy(), tokens.offsets.to_numpy()[
            words.offsets
        ].astype(np.int64)

    def _entries(self, distinct_words: pa.BinaryArray) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any misses."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = distinct_words.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, misses])
            self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
            self._uses = np.pad(self._uses, (0, len(misses)))
        return cache_indices
