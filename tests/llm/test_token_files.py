import zlib
from io import BytesIO
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.bit_planes import Layout, PlaneReader, PlaneWriter
from ledgerloom.llm.queries import WORD_TOKENIZER, token_file_checksums, tokenizer_path
from ledgerloom.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import configured, rows_of, sample_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"


def _encode_texts(name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def _write_to_buffer(ids: np.ndarray, layout: Layout) -> BytesIO:
    stream = BytesIO()
    writer = PlaneWriter(stream, layout)
    for batch in np.array_split(ids, 7):
        writer.append(batch)
    writer.finish()
    return stream


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    ("highest", "count"), [(0, 5), (9, 0), (49_407, 300), (2**32 - 1, 1003)]
)
def test_range_reads_round_trip(plane_bits, highest, count):
    ids = np.random.default_rng(0).integers(0, highest, count, endpoint=True)
    reader = PlaneReader(
        _write_to_buffer(ids, Layout.for_ids_up_to(highest, 100, plane_bits))
    )
    assert (reader.count, len(reader.index)) == (count, -(-count // 100))
    for start, end in [(0, count), (count // 3, count // 2), (count, count)]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()


def test_corruption_is_detected_and_other_chunks_stay_readable():
    ids = np.random.default_rng(0).integers(0, 256, 200)
    stream = _write_to_buffer(ids, Layout.for_ids_up_to(255, 100, 8))
    # Flip one bit to corrupt the first chunk.
    stream.getbuffer()[50] ^= 1
    assert PlaneReader(stream).read(100, 200).tolist() == ids[100:].tolist()
    with pytest.raises(ValueError, match="chunk 0 is damaged"):
        PlaneReader(stream).read(0, 1)
    with pytest.raises(ValueError, match="not a finished file"):
        PlaneReader(BytesIO(stream.getvalue()[:-1]))


@pytest.mark.parametrize(
    ("name", "by_word", "plane_bits"),
    [(WORD_TOKENIZER, True, 1), (BYTE_TOKENIZER, False, 8)],
)
def test_files_match_tokenizer_output_in_doc_id_order(
    spark, tmp_path, name, by_word, plane_bits
):
    output_dir = tmp_path / "ids 한 [1]%"
    documents_df = with_conflicting_columns(make_corpus(spark, EDGE_CASE_TEXTS))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents_df,
            str(output_dir),
            tokenizer_path(name),
            2,
            by_word,
            plane_bits,
            64,
        )
    expected = _encode_texts(name, EDGE_CASE_TEXTS)
    offsets = accumulate(map(len, expected), initial=0)
    assert rows_of(read_token_files(spark, str(output_dir))) == [
        (n, start, len(ids), ids)
        for n, (start, ids) in enumerate(zip(offsets, expected))
    ]
    shards = [
        PlaneReader(BytesIO(path.read_bytes()))
        for path in sorted(output_dir.glob("ids/*"))
    ]
    assert len(shards) > 1
    assert [n for shard in shards for n in shard.read(0, shard.count)] == sum(
        expected, []
    )


def test_long_texts_roll_over_into_new_shards_and_all_rows_are_written(spark, tmp_path):
    rows = [{"doc_id": n, "text": "word " * 900_000} for n in (5, 5, None)]
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        make_corpus(spark, rows), str(tmp_path), tokenizer, 2, by_word=True, shard_ids=9
    )
    stored_df = read_token_files(spark, str(tmp_path), packed=True)
    assert rows_of(stored_df, "doc_id", "start") == [
        (None, 0),
        (5, 900_001),
        (5, 1_800_002),
    ]
    assert len(list(tmp_path.glob("ids/*"))) == 3


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        make_corpus(spark, []), str(tmp_path), tokenizer_path(WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_corpus(spark, []), str(tmp_path), tokenizer_path(WORD_TOKENIZER), 2
        )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            make_corpus(spark, []),
            str(tmp_path),
            tokenizer_path(BYTE_TOKENIZER),
            2,
            True,
        )


def test_checksums_match_tokenizer_output(spark):
    texts = dict(
        sorted((row["doc_id"], row["text"]) for row in read_sample_rows("documents"))
    )
    encoded = _encode_texts(WORD_TOKENIZER, list(texts.values()))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encoded]
    lengths = list(map(len, encoded))
    expected = list(zip(texts, accumulate(lengths, initial=0), lengths, checksums))
    assert rows_of(token_file_checksums(spark, sample_dir("sf0.01"))) == expected
