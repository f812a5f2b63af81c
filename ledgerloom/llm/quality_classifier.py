"""A quality classifier: logistic regression on hashed word n-grams.

Each word is represented by both its surface form and its word shape. The shape collapses each run
of uppercase letters, other letters or digits to one character, and records whether the word repeats
the previous one. Shapes generalise to unseen words. A start-of-text token lets the model detect
short texts.
"""

import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ledgerloom.llm import tasks
from ledgerloom.llm.logistic import EXAMPLES_SCHEMA, FtrlConfig, SparseRows
from ledgerloom.llm.ragged import (
    as_binary,
    to_bytes_and_offsets,
    lengths_to_offsets,
    is_run_start,
)
from ledgerloom.llm.words import Words, hash_words, ngram_hashes
from ledgerloom.sources.parquet import materialize

NGRAM_LENGTHS = (1, 2)

_SLICE_BYTES = 1 << 20

_BYTE_TO_SHAPE = np.full(256, ord("a"), np.uint8)
_BYTE_TO_SHAPE[list(string.punctuation.encode())] = list(string.punctuation.encode())
_BYTE_TO_SHAPE[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_TO_SHAPE[list(string.digits.encode())] = ord("0")


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    config: FtrlConfig = FtrlConfig(),
) -> np.ndarray:
    """Fit weights to ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    At most ``max_examples`` labelled documents are sampled by id hash. Null, invalid and unmatched
    labels are ignored. If a document has several labels, the lowest is used. With no labels, every
    score will be 0.5.
    """
    labels = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.min("label").cast("int").alias("label"))
    labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = materialize(
        labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = documents.select("doc_id", tasks.text_or_empty()).join(
        broadcast(sample), "doc_id"
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_text_batches(batches, _SLICE_BYTES):
            yield extract_word_features(batch["text"]).as_examples(batch["label"])

    return config.fit(
        tasks.map_batches(texts, build_examples, EXAMPLES_SCHEMA), sample.count()
    )


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1, without a shuffle.

    The score depends only on the text. Null text or text with no words uses only the intercept.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_text_batches(batches, _SLICE_BYTES):
            scores = extract_word_features(batch["text"]).probabilities(
                broadcast_weights.value
            )
            yield {"doc_id": batch["doc_id"], "score": scores}

    texts = documents.select("doc_id", tasks.text_or_empty())
    return tasks.map_batches(texts, score_batches, "doc_id long, score double")


def extract_word_features(texts: pa.Array) -> SparseRows:
    words = Words.of_texts(texts)
    shapes = _word_shapes(words.distinct).dictionary_encode()
    shape_hashes = ~hash_words(shapes.dictionary)[shapes.indices.to_numpy()][
        words.codes
    ]
    non_empty_rows = np.flatnonzero(np.diff(words.offsets))
    starts_run = is_run_start(words.codes)
    starts_run[words.offsets[non_empty_rows]] = True
    sequences = hash_words(words.distinct)[words.codes], shape_hashes + starts_run
    ngrams = (
        ngram_hashes(hashes, words.offsets, n)
        for hashes in sequences
        for n in NGRAM_LENGTHS
    )
    start_tokens = non_empty_rows, np.zeros(len(non_empty_rows), np.uint64)
    return SparseRows.of_hashes(chain([start_tokens], ngrams), len(texts))


def _word_shapes(words: pa.BinaryArray) -> pa.BinaryArray:
    content, offsets = to_bytes_and_offsets(words)
    char_classes = _BYTE_TO_SHAPE[content]
    keep_mask = is_run_start(char_classes)
    keep_mask[offsets[:-1]] = True
    return as_binary(char_classes[keep_mask], lengths_to_offsets(keep_mask)[offsets])
