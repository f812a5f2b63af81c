import hashlib
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ledgerloom.llm.pieces import PieceModel, decode_pieces, encode_pieces
from ledgerloom.llm.queries import PIECE_MODEL, piece_round_trip_digests, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows_of, sample_dir

# Characters that normalization expands, composes, deletes or turns into spaces.
EDGE_CASE_CHARS = [*"   \t\n\r\x00\x07▁abAﬁ㈱½Ａ\u3000\u00a0\u200b\u00a8😀𠜎ﷺｶﾞ"]
EDGE_CASE_CHARS += ["e\u0301", "\u1112\u1161", "\u11ab"]


def _model_with_normalizer(
    rule_name: str, add_prefix: bool, remove_extra_whitespaces: bool
) -> bytes:
    """Return the serialized default model with a built-in SentencePiece normalization rule."""
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    spec += bytes([3 << 3, add_prefix, 4 << 3, remove_extra_whitespaces, 5 << 3, True])
    size = len(spec)
    header = bytes([3 << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14])
    return Path(tokenizer_path(PIECE_MODEL)).read_bytes() + header + spec


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.mark.parametrize("rule_name", ["identity", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(
    ("add_prefix", "squeeze"), [(True, False), (True, True), (False, True)]
)
def test_ids_and_spans_match_sentencepiece(rule_name, add_prefix, squeeze):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(12))) for _ in range(3000)
    ]
    model = _model_with_normalizer(rule_name, add_prefix, squeeze)
    processor = SentencePieceProcessor(model_proto=model)
    encoded = (array.to_pylist() for array in PieceModel(model).encode(pa.array(texts)))
    for text, ids, byte_offsets in zip(texts, *encoded):
        expected = processor.encode_as_offset_mapping(text)
        char_offsets = [len(text.encode()[:offset].decode()) for offset in byte_offsets]
        assert (ids, list(pairwise(char_offsets))) == (
            expected["ids"],
            expected["offsets"],
        ), text


def test_edge_case_rows_are_fully_encoded_and_spans_cover_the_text(spark, library):
    texts = [*EDGE_CASE_TEXTS, "A long text. " * 50_000, " " * 1000]
    rows = [
        {"doc_id": doc_id, "text": text} for text in texts for doc_id in (1, 1, None)
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(make_corpus(spark, rows)), tokenizer_path(PIECE_MODEL)
    )
    actual = [
        (ids, offsets[0], offsets[-1], len(offsets))
        for _, ids, offsets in encoded_df.collect()
    ]
    expected = [
        (library.encode(text or ""), len((text or "").encode())) for text in texts
    ]
    assert sorted(actual) == sorted(
        [(ids, 0, num_bytes, len(ids) + 1) for ids, num_bytes in expected] * 3
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rows = [(0, None), (1, []), (2, [1, 264, None, 2]), (3, [243, 0, 287])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = rows_of(decode_pieces(encoded_df, tokenizer_path(PIECE_MODEL)))
    assert decoded == [(0, ""), (1, ""), (2, "a"), (3, library.decode([243, 0, 287]))]


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(
        make_corpus(spark, []), tokenizer_path(PIECE_MODEL), decode=True
    ).isEmpty()


def test_round_trip_digests_match_sentencepiece(spark, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_sample_rows("documents")
    }
    assert rows_of(piece_round_trip_digests(spark, sample_dir("sf0.01"))) == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in sorted(encoded.items())
    ]
