"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

Normalisation runs outside the library so that each byte's original offset can be tracked. The
library then tokenises each distinct word, and piece offsets are mapped back through that alignment.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm import tasks
from ledgerloom.llm.piece_normalizer import (
    END,
    SPACE,
    SPACE_MARK,
    AlignedTexts,
    Normalizer,
    disable_normalization,
)
from ledgerloom.llm.ragged import as_binary, as_lists, lengths_to_offsets
from ledgerloom.llm.words import WordCache, Words

# Limits memory use, since normalisation stores several integers per byte of a slice.
_SLICE_BYTES = 2 << 20


class PieceModel:
    """A byte-fallback model whose pieces never cross word boundaries. Built once per worker."""

    def __init__(self, model: bytes):
        self._model = model
        self._processor = SentencePieceProcessor(model_proto=model)
        self._normalizer = Normalizer(model)
        ids = list(range(self._processor.get_piece_size()))
        pieces = self._processor.id_to_piece(ids)
        is_byte = self._processor.is_byte(ids)
        if not any(is_byte) or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        ):
            raise ValueError(
                "the model needs byte fallback, and pieces that stay within words"
            )
        sizes = [len(piece.replace(SPACE_MARK, " ").encode()) for piece in pieces]
        self._sizes = np.where(is_byte, 1, sizes).astype(np.int32)

    def __reduce__(self) -> tuple:
        return PieceModel, (self._model,)

    @cached_property
    def _cache(self) -> WordCache:
        tokenizer = SentencePieceProcessor(
            model_proto=disable_normalization(self._model)
        )
        return WordCache(partial(_encode_words, tokenizer))

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and their boundaries as byte offsets in the original."""
        normalized = self._normalizer.normalize(texts)
        ids, offsets = self._cache.encode(_words(normalized))
        positions = lengths_to_offsets(np.insert(self._sizes[ids], offsets[1:], 1))[:-1]
        bounds = as_lists(
            normalized.origins[positions], offsets + np.arange(len(offsets))
        )
        return as_lists(ids, offsets), bounds

    def decode(self, lists: pa.ListArray) -> list[str]:
        ids = lists.flatten().to_numpy()
        offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
        rows = (ids[start:end].tolist() for start, end in pairwise(offsets.tolist()))
        return [self._processor.decode(row) if row else "" for row in rows]


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    decode: bool = False,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenise each row without a shuffle, returning its integer ``keys``, ``ids`` and ``bounds``.

    The ids match the SentencePiece library's, without BOS or EOS. Piece i spans the UTF-8 bytes
    from ``bounds[i]`` up to ``bounds[i + 1]`` of the original text. If one character produces
    several pieces, its bytes are assigned to the last. Null or empty text has no ids and one bound.
    Invalid UTF-8 is treated as U+FFFD. ``decode`` adds ``decoded``, the ids decoded back to text.
    """
    model = _broadcast_model(documents.sparkSession, model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_text_batches(batches, _SLICE_BYTES):
            ids, bounds = model.value.encode(batch["text"])
            decoded = {"decoded": model.value.decode(ids)} if decode else {}
            yield {key: batch[key] for key in keys} | {
                "ids": ids,
                "bounds": bounds,
            } | decoded

    texts = documents.select(
        *keys, make_valid_utf8(tasks.text_or_empty()).alias("text")
    )
    schema = (
        "".join(f"`{key}` long, " for key in keys) + "ids array<int>, bounds array<int>"
    )
    return tasks.map_batches(
        texts, encode_batches, f"{schema}, decoded string" if decode else schema
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning its ``doc_id`` and ``text``.

    Null ids are skipped, and a null list gives empty text. Out-of-vocabulary ids raise an error.
    """
    model = _broadcast_model(encoded.sparkSession, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "text": model.value.decode(batch["ids"])}

    ids = coalesce(array_compact("ids"), array()).alias("ids")
    return tasks.map_batches(
        encoded.select("doc_id", ids), decode_batches, "doc_id long, text string"
    )


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    return spark.sparkContext.broadcast(PieceModel(Path(model_file).read_bytes()))


def _words(texts: AlignedTexts) -> Words:
    """Split texts into words before each run of spaces, a boundary that no piece crosses."""
    is_end = texts.content == END
    is_word_start = (
        (texts.content == SPACE) & ~texts.following(SPACE)
    ) | texts.following(END)
    content = texts.content[~is_end]
    starts = np.flatnonzero(is_word_start[~is_end])
    text_ends = np.flatnonzero(is_end) - np.arange(np.count_nonzero(is_end))
    offsets = np.searchsorted(starts, np.append(0, text_ends))
    return Words.of_list(as_binary(content, np.append(starts, len(content))), offsets)


def _encode_words(
    cutter: SentencePieceProcessor, words: pa.BinaryArray
) -> pa.ListArray:
    word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    return pa.array(cutter.encode(word_strings, num_threads=1), pa.list_(pa.int32()))
