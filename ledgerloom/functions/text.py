"""Expressions for cleaning and matching string columns."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring,
    translate,
    when,
)

# The Unicode White_Space characters and U+001C to U+001F. The highest is the ideographic space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))

# Strings treated as null. Matching is exact, so a marker padded with whitespace is kept as text.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Sentinel that the legacy loader stored for missing values.
PLACEHOLDER = "nan"


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)


WHITE_SPACE_PATTERN = f"[{_escape_regex(WHITE_SPACE)}]"


def _is_white_space_at(text: Column, position: int) -> Column:
    return substring(text, position, 1).isin(*WHITE_SPACE)


def _strip_if_padded(text: Column) -> Column:
    # Few cells are padded, and trimming is several times slower than checking both ends.
    is_padded = _is_white_space_at(text, 1) | _is_white_space_at(text, -1)
    return when(is_padded, btrim(text, lit(WHITE_SPACE)))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return _strip_if_padded(text).otherwise(text)


def clean_text(cell: Column) -> Column:
    """Trim a raw cell, returning null if it is blank or a null marker.

    Keep this expression small: codegen emits it for 13 columns in one method, and the JVM does not
    JIT-compile methods larger than 8,000 bytes.
    """
    return nullif(_strip_if_padded(cell).when(~cell.isin(*NULL_MARKERS), cell), lit(""))


def has_text(cell: Column) -> Column:
    """Return whether :func:`clean_text` would be non-null, generating less code than calling it."""
    return ~is_blank(cell) & ~cell.isin(*NULL_MARKERS)


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | (ltrim(text, lit(WHITE_SPACE)) == "")


def indent_width(text: Column) -> Column:
    """Count the leading whitespace characters."""
    return length(text) - length(ltrim(text, lit(WHITE_SPACE)))


def remove_white_space(text: Column) -> Column:
    """Remove all whitespace, including internal whitespace."""
    return regexp_replace(text, WHITE_SPACE_PATTERN, "")


def unwrap(text: Column) -> Column:
    """Drop the first and last characters unconditionally, e.g. [005930] becomes 005930."""
    return substring(text, 2, length(text) - 2)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nullify_placeholder(text: Column) -> Column:
    """Replace exact matches of the legacy loader's placeholder with null."""
    return nullif(text, lit(PLACEHOLDER))


def matches_wildcards(text: Column, pattern: str) -> Column:
    """Match the whole text against a LIKE pattern (``%`` is any sequence, ``_`` is one character).

    There is no escape character, and only ASCII letters are case-insensitive. Neither Spark
    built-in fits: ``like`` is case-sensitive, and ``ilike`` also case-folds non-ASCII letters.
    """
    wildcards = {"%": ".*", "_": "."}
    regex = "".join(wildcards.get(char) or _escape_regex(char) for char in pattern)
    return text.rlike(rf"(?is)\A{regex}\z")


def character_pairs(text: Column) -> Column:
    """Return the distinct character bigrams, or an empty array for fewer than two code points."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(..))."), 1))
