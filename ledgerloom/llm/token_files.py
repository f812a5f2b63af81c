"""Tokenize a corpus into binary files of token ids, ordered by ``doc_id``, and read it back.

The output directory contains:

- ``ids/*.planes``: the shards, in the ``bit_planes`` format, which can be read without Spark;
- ``documents``: a table of each ``doc_id``, its ``shard``, offset (``first``) and ``n_tokens``;
- ``shards``: a table of each ``shard`` with its ``size`` and its ``start`` offset in the corpus.

``shards`` is written last and is the manifest of valid files. Each task attempt writes its own
files, so orphaned files from a lost executor are never read.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, xxhash64
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerloom.llm import tasks
from ledgerloom.llm.bit_planes import Layout, PlaneReader, PlaneWriter
from ledgerloom.llm.ragged import as_binary, as_lists, lengths_to_offsets, find_runs
from ledgerloom.llm.words import WordCache, Words
from ledgerloom.operators.numbering import with_global_exclusive_cumsum
from ledgerloom.sources.parquet import read_parquet, write_parquet
from ledgerloom.sources.paths import SharedPath

_DOCUMENTS_SCHEMA = "doc_id long, shard string, first long, n_tokens long"
_SHARDS_SCHEMA = "shard string, size long, start long"
_WORDS_PER_BATCH = 256


class TextEncoder:
    """Wraps a ``tokenizers.Tokenizer``. Each worker builds the tokenizer and word cache once."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word

    def __reduce__(self) -> tuple:
        return TextEncoder, (self._definition, self._by_word)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(partial(_encode_words, self.tokenizer))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets."""
        if self._by_word:
            return self._cache.encode(Words.of_texts(texts))
        id_lists = pa.array(
            map(self._encode_whole, texts.to_pylist()), pa.list_(pa.int32())
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def check(self) -> None:
        """Raise if ``by_word`` is set and a probe shows the tokenizer is whitespace-sensitive."""
        probe = " One word,  two\twords\r\nand it's\x0b3\x0c4 .\n"
        if self.encode(pa.array([probe]))[0].tolist() != self._encode_whole(probe):
            raise ValueError(
                "this tokenizer keeps white space, so it cannot go word by word"
            )

    def _encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    plane_bits: int = 8,
    block_ids: int = 1 << 16,
    shard_ids: int = 1 << 26,
) -> None:
    """Write each text's token ids, without special tokens but with ``end_id``, to a new directory.

    A null or empty text produces only ``end_id``. Every row is written: null ``doc_id`` values sort
    first, and ties are broken by text hash. ``by_word`` is several times faster, and gives the same
    ids if the tokenizer drops whitespace and never merges across it. ``plane_bits`` must be 1 or 8.
    Shards roll over at a document boundary, soon after reaching ``shard_ids`` tokens.
    """
    spark = documents.sparkSession
    root = SharedPath(spark, location)
    if root.children():
        raise FileExistsError(f"{root} is not empty")
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), by_word)
    encoder.check()
    max_token_id = max(end_id, *encoder.tokenizer.get_vocab().values())
    layout = Layout.for_ids_up_to(max_token_id, block_ids, plane_bits)
    (root / "ids").make_folder()

    texts = documents.select(
        "doc_id", make_valid_utf8(tasks.text_or_empty()).alias("text")
    )
    texts = texts.withColumn("tie", xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    encoder_bc = spark.sparkContext.broadcast(encoder)
    write = partial(
        _write_shards, (root / "ids").arrow_uri, encoder_bc, end_id, layout, shard_ids
    )
    doc_index = write_parquet(
        tasks.map_batches(sorted_texts, write, _DOCUMENTS_SCHEMA), root / "documents"
    )
    shards = doc_index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    write_parquet(
        with_global_exclusive_cumsum(shards, "start", col("size"), ["shard"]),
        root / "shards",
    )


def read_token_files(
    spark: SparkSession, location: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, the bytes of little-endian unsigned 32-bit integers.
    """
    root = SharedPath(spark, location)
    shards = read_parquet(spark, root / "shards", StructType.fromDDL(_SHARDS_SCHEMA))
    doc_index = read_parquet(
        spark, root / "documents", StructType.fromDDL(_DOCUMENTS_SCHEMA)
    )
    # Reading the shards dominates the cost, so the index size must not determine the parallelism.
    doc_index = doc_index.repartition(max(1, shards.count()), "shard").join(
        shards, "shard"
    )
    return tasks.map_batches(
        doc_index.sortWithinPartitions("shard", "first"),
        partial(_read_shards, (root / "ids").arrow_uri, packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def _encode_words(tokenizer: Tokenizer, words: pa.BinaryArray) -> pa.ListArray:
    word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    ids, lengths = [], []
    for start in range(0, len(word_strings), _WORDS_PER_BATCH):
        batch = word_strings[start : start + _WORDS_PER_BATCH]
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoded.ids
        lengths.append(
            np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
        )
    return as_lists(
        np.array(ids, np.int32), lengths_to_offsets(np.concatenate(lengths))
    )


def _write_shards(
    uri: str,
    encoder: Broadcast,
    end_id: int,
    layout: Layout,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    """Write one range partition of documents. Shard names sort in global document order."""
    fs, path = FileSystem.from_uri(uri)
    context = TaskContext.get()
    slices = tasks.slice_text_batches(batches)
    for shard_index, first_batch in enumerate(slices):
        shard_name = f"{context.partitionId():08d}-{shard_index:06d}-{context.taskAttemptId()}.planes"
        with fs.open_output_stream(f"{path}/{shard_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], slices):
                ids, offsets = encoder.value.encode(batch["text"])
                lengths = np.diff(offsets) + 1
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard_name, batch.num_rows),
                    "first": writer.count + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                }
                writer.append(np.insert(ids, offsets[1:], end_id))
                if writer.count >= shard_ids:
                    break
            writer.finish()


def _read_shards(
    uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    fs, path = FileSystem.from_uri(uri)
    for batch in batches:
        for start, length in zip(*find_runs(batch["start"].to_numpy())):
            shard_docs = batch.slice(start, length)
            with fs.open_input_file(
                f"{path}/{shard_docs['shard'][0].as_py()}"
            ) as stream:
                yield from _read_documents(PlaneReader(stream), shard_docs, packed)


def _read_documents(
    reader: PlaneReader, contiguous_docs: pa.RecordBatch, packed: bool
) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batch(
        contiguous_docs, contiguous_docs["n_tokens"].to_numpy(), tasks.SLICE_BYTES // 4
    ):
        starts = batch["first"].to_numpy()
        offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
        ids = reader.read(int(starts[0]), int(starts[0] + offsets[-1]))
        yield {
            "doc_id": batch["doc_id"],
            "start": batch["start"].to_numpy() + starts,
            "n_tokens": batch["n_tokens"],
            "ids": as_binary(ids, offsets) if packed else as_lists(ids, offsets),
        }
