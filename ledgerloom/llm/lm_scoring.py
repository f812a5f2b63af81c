"""Score documents with a log-bilinear language model trained on the corpus itself.

Tokens are the words of a text with A-Z lower-cased, plus an end-of-text token. The network predicts
symbols: each frequent word has a dedicated symbol, and other words share symbols by byte suffix.
A symbol's probability is split among its words in proportion to their add-one smoothed counts, and
each shared symbol reserves one pseudo-count for unseen words. Probabilities therefore sum to one
over the full vocabulary, which stays in a DataFrame: only the most frequent words (the head) are
broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)

from ledgerloom.llm import tasks
from ledgerloom.llm.groups import collect_most_frequent
from ledgerloom.llm.log_bilinear import (
    NUM_SYMBOLS,
    LogBilinear,
    build_contexts,
    initial_state,
)
from ledgerloom.llm.ragged import as_lists, lengths_to_offsets, row_sums
from ledgerloom.llm.words import Words
from ledgerloom.operators.salting import join_salted, salt, collect_salts
from ledgerloom.sources.parquet import materialize

SUFFIX_BYTES = 3
MAX_SUFFIXES = 2047
OWN_SYMBOL_MIN_COUNT = 32
MAX_HEAD_WORD_BYTES = 64

# A word outside the head is a hot key in any scoring batch where it occurs at least this often.
HOT_KEY_THRESHOLD = 16

# Share of the documents in each training phase, in sixteenths; each document is used in one phase.
# Task models are averaged after each phase, and the short first one gives them a shared warm start.
TRAINING_PHASES = (2, 14)

_TRAINING_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent words, their counts and the word-to-symbol mapping.

    Symbol ids cover the first ``own`` words, then the suffixes in ``endings``, then one fallback
    for all other suffixes.
    """

    words: pa.BinaryArray
    counts: np.ndarray
    own: int
    endings: pa.BinaryArray
    masses: np.ndarray

    def look_up(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the count of each word, or 0 if it is not in the head vocabulary."""
        indices = pc.index_in(words, value_set=self.words).fill_null(len(self.words))
        return np.append(self.counts, 0)[indices.to_numpy()]

    def symbols(self, words: pa.BinaryArray) -> np.ndarray:
        suffixes = pc.binary_reverse(
            pc.binary_slice(pc.binary_reverse(words), 0, SUFFIX_BYTES)
        )
        suffix_ids = pc.index_in(suffixes, value_set=self.endings).fill_null(
            len(self.endings)
        )
        word_ids = (
            pc.index_in(words, value_set=self.words[: self.own])
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(word_ids >= 0, word_ids, self.own + suffix_ids.to_numpy())


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has every training ``word``, as bytes, with its ``count``."""

    counts: DataFrame
    tokens: int
    distinct: int
    head: Broadcast
    state: np.ndarray


def train_language_model(
    documents: DataFrame, head_words: int = 1 << 18, seed: int = 0
) -> LanguageModel:
    """Count and train on every token in the ``text`` column, including duplicate rows.

    At most ``head_words`` words of up to ``MAX_HEAD_WORD_BYTES`` are broadcast. The weights depend
    on the seed and the input partitioning. With no training text, all tokens are out of vocabulary.
    """
    texts = documents.select(tasks.text_or_empty())
    counts = tasks.map_batches(texts, _count_words, "word binary, count long")
    counts = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    n_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    sc = documents.sparkSession.sparkContext
    head = sc.broadcast(
        _build_head_vocabulary(counts, n_tokens + vocab_size, head_words)
    )
    state = initial_state(seed)
    bounds = lengths_to_offsets(TRAINING_PHASES).tolist()
    bucket = pmod(xxhash64("text", lit(seed)), lit(bounds[-1]))
    for phase in range(len(TRAINING_PHASES)):
        phase_texts = texts.filter(bucket.between(bounds[phase], bounds[phase + 1] - 1))
        state = _train_phase(phase_texts, head, sc.broadcast(state), (seed, phase))
    return LanguageModel(counts, n_tokens, vocab_size, head, state)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities per input row.

    ``n_known`` counts the tokens seen in training. ``score`` comes from the trained model and
    ``base_score`` from an add-one smoothed unigram baseline. A null or empty text consists of only
    the end-of-text token.
    """
    scored = materialize(_score_with_head(documents, model))
    tail_counts = _lookup_tail_counts(scored, model.counts)
    tail_counts = tail_counts.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_logs"),
    )
    log_counts = col("head_logs") + coalesce("rare_logs", lit(0.0))
    log_total = float(np.log10(model.tokens + model.distinct + 1))
    return scored.join(tail_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("head_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("symbol_logs")).alias("score"),
    )


def _lookup_tail_counts(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the ``row`` and training ``count`` of each known token outside the head vocabulary.

    A tail word can still skew the join if it is too long for the head or the scored texts differ
    from the training corpus. Hot keys are salted, so the unsalted join receives only a few
    occurrences of a word from any batch.
    """
    rare = scored.select("row", explode("rare_words").alias("word")).join(
        counts, "word"
    )
    hot = scored.select("row", explode("hot_words").alias("word"), salt("row"))
    hot_counts = hot.groupBy("word").agg(collect_salts()).join(counts, "word")
    return rare.unionByName(join_salted(hot, hot_counts, ["word"]).drop("salt"))


def _tokenize(batch: pa.RecordBatch) -> Words:
    return Words.of_texts(pc.ascii_lower(batch["text"])).ended()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_text_batches(batches, 4 * tasks.SLICE_BYTES):
        tokens = _tokenize(batch)
        yield {"word": tokens.distinct, "count": np.bincount(tokens.codes)}


def _build_head_vocabulary(
    counts: DataFrame, total_mass: int, limit: int
) -> HeadVocabulary:
    fits_head = length("word") <= MAX_HEAD_WORD_BYTES
    top_words = collect_most_frequent(counts.filter(fits_head), limit)
    frequencies = top_words["count"].to_numpy()
    cutoff = frequencies[NUM_SYMBOLS - MAX_SUFFIXES - 1 :].max(
        initial=OWN_SYMBOL_MIN_COUNT - 1
    )
    dedicated_counts = frequencies[frequencies > cutoff]

    suffix_words = (
        counts.filter(~fits_head | (col("count") < int(dedicated_counts[-1])))
        if len(dedicated_counts)
        else counts
    )
    suffix = substring("word", -SUFFIX_BYTES, SUFFIX_BYTES).alias("ending")
    suffixes = suffix_words.groupBy(suffix).agg(F.sum(col("count") + 1).alias("mass"))
    suffixes = suffixes.orderBy(desc("mass"), "ending").limit(MAX_SUFFIXES)
    suffixes = suffixes.filter(col("mass") >= OWN_SYMBOL_MIN_COUNT).toArrow()

    masses = np.concatenate([dedicated_counts + 1, suffixes["mass"].to_numpy()])
    masses = np.append(masses, total_mass - masses.sum())
    masses[len(dedicated_counts) :] += 1
    return HeadVocabulary(
        top_words["word"].combine_chunks(),
        frequencies,
        len(dedicated_counts),
        suffixes["ending"].combine_chunks(),
        np.pad(masses, (0, NUM_SYMBOLS - len(masses))),
    )


def _train_phase(
    texts: DataFrame, head: Broadcast, start_state: Broadcast, seed: tuple[int, int]
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        network = LogBilinear(start_state.value.copy(), head.value.masses)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        n_tokens = 0
        for batch in tasks.slice_text_batches(batches, _TRAINING_SLICE_BYTES):
            tokens = _tokenize(batch)
            symbols = head.value.symbols(tokens.distinct)[tokens.codes]
            network.train(build_contexts(symbols, tokens.offsets), symbols, rng)
            n_tokens += len(symbols)
        if n_tokens:
            yield tasks.to_weighted_chunks(network.state, n_tokens)

    return tasks.weighted_mean(
        tasks.map_batches(texts, train_partition, tasks.ARRAY_CHUNKS_SCHEMA),
        start_state.value,
    )


def _score_with_head(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's partial scores from the head vocabulary and list its tail words."""
    head = model.head
    state = documents.sparkSession.sparkContext.broadcast(model.state)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        network = LogBilinear(state.value, head.value.masses)
        log_masses = np.log10(np.maximum(head.value.masses, 1))
        for batch in tasks.slice_text_batches(batches):
            tokens = _tokenize(batch)
            counts = head.value.look_up(tokens.distinct)
            symbols = head.value.symbols(tokens.distinct)[tokens.codes]
            log_probs = network.log_probabilities(
                build_contexts(symbols, tokens.offsets), symbols
            )
            is_hot = (
                np.bincount(tokens.codes, minlength=len(counts)) >= HOT_KEY_THRESHOLD
            )
            rare, hot = (
                _filter_tokens(tokens, (counts == 0) & mask)
                for mask in (~is_hot, is_hot)
            )
            n_tail_tokens = (
                rare.value_lengths().to_numpy() + hot.value_lengths().to_numpy()
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "symbol_logs": row_sums(
                    log_probs / np.log(10) - log_masses[symbols], tokens.offsets
                ),
                "head_known": np.diff(tokens.offsets) - n_tail_tokens,
                "head_logs": row_sums(
                    np.log10(counts + 1)[tokens.codes], tokens.offsets
                ),
                "rare_words": rare,
                "hot_words": hot,
            }

    scored = tasks.map_batches(
        documents.select("doc_id", tasks.text_or_empty()),
        score_partition,
        "doc_id long, n_tokens long, symbol_logs double, head_known long, head_logs double,"
        "rare_words array<binary>, hot_words array<binary>",
    )
    return scored.withColumn("row", monotonically_increasing_id())


def _filter_tokens(tokens: Words, word_mask: np.ndarray) -> pa.ListArray:
    """Return each text's tokens selected by ``word_mask``, a mask over the distinct words."""
    indices = np.flatnonzero(word_mask[tokens.codes])
    words = tokens.distinct.take(tokens.codes[indices])
    return as_lists(words, np.searchsorted(indices, tokens.offsets))
