"""Text statistics computed with built-in Spark expressions, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
CAPITAL_PATTERN = r"\p{Lu}"
WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text column.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols`` and ``n_capitals``: symbols and uppercase letters;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any repeated n-gram of ``WINDOW_WORDS`` words.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(CAPITAL_PATTERN)),
            "n_dup_lines": _let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_stats)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: find candidates by 32-bit hash, then compare them exactly."""

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    candidates = _entries_with_duplicate_keys(
        transform(starts, pack_hash_and_start), lambda x: shiftright(x, 32)
    )
    repeats = _entries_with_duplicate_keys(
        transform(candidates, unpack_ngram), lambda x: x["words"]
    )
    spans = transform(
        repeats, lambda x: sequence(x["start"], x["start"] + WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(spans)))
    return when(size(words) > WINDOW_WORDS, count).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key is not unique. Sorting the entries must order them by key."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return _let(sort_array(entries), filter_sorted)
