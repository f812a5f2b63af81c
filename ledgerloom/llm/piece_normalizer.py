"""SentencePiece text normalisation that tracks each byte's offset in the original text.

A model stores its rewrite rules as a compiled character map: a double-array trie whose values point
into a pool of replacements. The longest matching rule applies at each position in the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerloom.llm.ragged import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
SPACE_MARK = "▁"

# Sentinel bytes that never occur in UTF-8: a text terminator and a placeholder for deleted input.
END, _GAP = 0xFF, 0xFE

# Protobuf field numbers in the model file: the normaliser spec, then its nested fields.
_NORMALIZER_FIELD_NUMBER = 3
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES = 2, 3, 4

# Protobuf wire types, and the byte sizes of the fixed-width types.
_NUMBER, _BYTES = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class AlignedTexts:
    """``END``-terminated texts. ``origins`` holds each byte's offset in its original text.

    All bytes of a character or replacement map to the start of its source span.
    """

    content: np.ndarray
    origins: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "AlignedTexts":
        content, offsets = to_bytes_and_offsets(texts)
        content = np.insert(content, offsets[1:], END)
        starts = (offsets + np.arange(len(offsets))).astype(np.int32)
        origins = np.arange(len(content), dtype=np.int32) - np.repeat(
            starts[:-1], np.diff(starts)
        )
        continuation_indices = np.flatnonzero(content & 0xC0 == 0x80)
        for _ in range(3):
            origins[continuation_indices] = origins[continuation_indices - 1]
        return cls(content, origins)

    def following(self, byte: int) -> np.ndarray:
        """Return a mask of positions preceded by ``byte``. A text's first byte follows ``END``."""
        return np.roll(self.content == byte, 1)

    def without(self, drop_mask: np.ndarray) -> "AlignedTexts":
        return AlignedTexts(self.content[~drop_mask], self.origins[~drop_mask])

    def replace(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        new: np.ndarray | int,
        new_lengths: np.ndarray,
    ) -> "AlignedTexts":
        """Replace sorted, non-overlapping ranges with consecutive runs of the ``new`` bytes."""
        if not len(starts):
            return self
        repeats = np.ones(len(self.content), np.int32)
        repeats[concat_ranges(starts, lengths)] = 0
        repeats[starts] = new_lengths
        content = np.repeat(self.content, repeats)
        content[
            concat_ranges(
                starts + lengths_to_offsets(new_lengths - lengths)[:-1], new_lengths
            )
        ] = new
        return AlignedTexts(content, np.repeat(self.origins, repeats))


class CharacterMap:
    """Compiled rules, stored as trie size, 32-bit trie units, then null-terminated replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._values = units & 0x7FFFFFFF
        self._pool = np.frombuffer(
            compiled[4 + size :].replace(b"\0", bytes([_GAP])), np.uint8
        )
        self._pool_ends = np.flatnonzero(self._pool == _GAP)

    def apply(self, texts: AlignedTexts) -> AlignedTexts:
        """Apply the rewrite rules. An empty replacement leaves a ``_GAP`` placeholder."""
        lengths, values = self._longest_rules(texts.content)
        starts = np.flatnonzero(lengths)
        starts = starts[
            _select_non_overlapping_matches(starts, starts + lengths[starts])
        ]
        values = values[starts]
        ends = self._pool_ends[np.searchsorted(self._pool_ends, values)]
        new_lengths = np.maximum(ends - values, 1)
        replacements = self._pool[concat_ranges(values, new_lengths)]
        return texts.replace(starts, lengths[starts], replacements, new_lengths)

    def _longest_rules(self, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match's length and value at each byte by vectorised trie traversal."""
        lengths, values = np.zeros((2, len(content)), np.int32)
        starts = np.flatnonzero(content & 0xC0 != 0x80)
        bases, depth = self._children[0], 0
        while len(starts):
            byte = content[starts + depth]
            nodes = bases ^ byte
            has_transition = (self._labels[nodes] == byte) & (byte != END)
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            bases = self._children[nodes]
            is_terminal = self._ends_rule[nodes]
            lengths[starts[is_terminal]] = depth
            values[starts[is_terminal]] = self._values[bases[is_terminal]]
        return lengths, values


class Normalizer:
    """A model's text normaliser. Its output uses a plain space instead of ``SPACE_MARK``."""

    def __init__(self, model: bytes):
        parts = (
            value
            for number, value in _fields(model)
            if number == _NORMALIZER_FIELD_NUMBER
        )
        settings = dict(_fields(b"".join(parts)))
        compiled = settings.get(_CHARACTER_MAP)
        self._character_map = CharacterMap(compiled) if compiled else None
        self._add_prefix = settings.get(_ADD_PREFIX, True)
        self._squeeze_spaces = settings.get(_SQUEEZE_SPACES, True)

    def normalize(self, raw_texts: pa.Array) -> AlignedTexts:
        texts = AlignedTexts.of_texts(raw_texts)
        if self._character_map:
            texts = self._character_map.apply(texts)
        if self._squeeze_spaces:
            texts = _collapse_spaces(texts, at_start=True)
        if self._add_prefix:
            text_starts = np.flatnonzero(texts.following(END) & (texts.content != END))
            origins = np.insert(texts.origins, text_starts, texts.origins[text_starts])
            texts = AlignedTexts(np.insert(texts.content, text_starts, SPACE), origins)
        # Keep placeholders until now so a text starts at its first character, even a deleted one.
        if self._character_map:
            texts = texts.without(texts.content == _GAP)
            if self._squeeze_spaces:
                texts = _collapse_spaces(texts, at_start=not self._add_prefix)
        texts = _replace_space_marks(texts)
        return _strip_trailing_spaces(texts) if self._squeeze_spaces else texts


def disable_normalization(model: bytes) -> bytes:
    """Return the model with normalisation disabled, for text that is already normalised.

    The overrides are appended because protobuf uses the last occurrence of a field.
    """
    overrides = [
        _CHARACTER_MAP << 3 | _BYTES,
        0,
        _ADD_PREFIX << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
    ]
    return model + bytes(
        [_NORMALIZER_FIELD_NUMBER << 3 | _BYTES, len(overrides), *overrides]
    )


def _select_non_overlapping_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the matches that do not start inside an earlier selected match."""
    selected = np.ones(len(starts), bool)
    for match in np.flatnonzero(ends[:-1] > starts[1:]).tolist():
        if selected[match]:
            selected[match + 1 : np.searchsorted(starts, ends[match])] = False
    return selected


def _collapse_spaces(texts: AlignedTexts, at_start: bool) -> AlignedTexts:
    is_redundant = texts.following(SPACE) | (texts.following(END) & at_start)
    return texts.without((texts.content == SPACE) & is_redundant)


def _replace_space_marks(texts: AlignedTexts) -> AlignedTexts:
    lead_byte, *continuation_bytes = mark = SPACE_MARK.encode()
    starts = np.flatnonzero(texts.content == lead_byte)
    for offset, byte in enumerate(continuation_bytes, start=1):
        starts = starts[texts.content[starts + offset] == byte]
    return texts.replace(
        starts, np.full_like(starts, len(mark)), SPACE, np.ones_like(starts)
    )


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    non_space_indices = np.append(-1, np.flatnonzero(texts.content != SPACE))
    ends = np.flatnonzero(texts.content == END)
    starts = non_space_indices[np.searchsorted(non_space_indices, ends) - 1] + 1
    return texts.replace(starts, ends + 1 - starts, END, np.ones_like(starts))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _NUMBER:
            yield field_number, read_varint()
        else:
            size = (
                read_varint()
                if wire_type == _BYTES
                else _FIXED_WIRE_TYPE_SIZES[wire_type]
            )
            yield field_number, message[offset : offset + size]
            offset += size
