"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
lower-cased; lines with an empty key are always kept. Bloom filters first rule out the vast majority
of keys, which occur in only one document. Only the remaining lines are shuffled, as the SHA-256 of
their key, to compute exact document frequencies and find each key's first occurrence.

The confirmed keys are usually few enough to broadcast, which avoids shuffling any text. Otherwise
the affected documents are joined to the line numbers to drop.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm import tasks
from ledgerloom.llm.bloom import build_duplicate_filter
from ledgerloom.llm.groups import split_by_presence
from ledgerloom.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    find_runs,
)
from ledgerloom.llm.words import Words, hash_words
from ledgerloom.operators.keys import join_on
from ledgerloom.operators.salting import join_salted, salt, collect_salts
from ledgerloom.sources.parquet import materialize

# Composite row key. Rows that match on both columns have the same lines dropped.
_ROW_KEY = ["doc_id", "text_hash"]
_CANDIDATES_SCHEMA = "doc_id long, text_hash long, key binary, lines array<int>"


@dataclass(frozen=True)
class LineRules:
    """Settings for line deduplication.

    A line is dropped if its key occurs in at least ``min_documents`` rows. With ``keep_first``, the
    first occurrence in the document with the lowest id is kept. The last two settings limit
    broadcast sizes; lowering them only makes shuffles larger.
    """

    min_documents: int = 10
    keep_first: bool = False
    max_filter_bytes: int = 128 << 20
    max_broadcast_keys: int = 1 << 19

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError("a shared line is in at least two documents")


def deduplicate_lines(
    documents: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_dropped`` per input row.

    A null or empty text counts as one empty line. Duplicate rows count as separate documents, and
    all of them keep the same lines. Null ids sort first.
    """
    return _apply_line_dedup(documents, rules).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )


def drop_shared_lines(
    documents: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Remove shared lines from ``text`` and drop the rows that become blank as a result."""
    is_unchanged = col("n_dropped") == 0
    deduped = _apply_line_dedup(documents, rules).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    text = when(is_unchanged, col("row.text")).otherwise(col("text"))
    return deduped.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _apply_line_dedup(documents: DataFrame, rules: LineRules) -> DataFrame:
    df = documents.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias(_ROW_KEY[1])
    )
    text = coalesce("row.text", lit(""))
    df = _with_dropped_lines(df.withColumn("text", text), rules)

    lines = split(text, "\n")
    line_numbers = sequence(lit(0), size(lines) - 1)
    # A per-line lookup in the dropped array would be quadratic. Instead, tag each line number with
    # a drop flag in the low bit and sort the tags back into line order.
    tags = concat(
        transform(array_except(line_numbers, "dropped"), lambda n: 2 * n.cast("long")),
        transform("dropped", lambda n: 2 * n.cast("long") + 1),
    )
    kept_lines = zip_with(
        lines, sort_array(tags), lambda line, tag: when(tag % 2 == 0, line)
    )
    return df.select(
        "row",
        "doc_id",
        when(isnull("dropped"), text)
        .otherwise(array_join(kept_lines, "\n"))
        .alias("text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _with_dropped_lines(df: DataFrame, rules: LineRules) -> DataFrame:
    """Add a ``dropped`` column with the line numbers to remove from each row, or null."""
    sc = df.sparkSession.sparkContext
    texts = df.select(*_ROW_KEY, "text")
    total_lines = texts.agg(F.sum(size(split("text", "\n")))).first()[0] or 0
    bloom = build_duplicate_filter(
        texts.select("text"), _key_hashes, total_lines, rules.max_filter_bytes
    )
    bloom = sc.broadcast(bloom)
    candidates = materialize(
        tasks.map_batches(
            texts, partial(_find_duplicate_candidates, bloom), _CANDIDATES_SCHEMA
        )
    )
    candidates = candidates.select("*", salt(*_ROW_KEY))
    key_stats = candidates.groupBy("key").agg(
        count("*").alias("holders"),
        F.min(struct(*_ROW_KEY)).alias("first"),
        collect_salts(),
    )
    row_to_keep = when(lit(rules.keep_first), col("first")).alias("keeper")
    shared_keys = key_stats.filter(col("holders") >= rules.min_documents).select(
        "key", row_to_keep, "salts"
    )
    shared_keys = materialize(shared_keys)
    if shared_keys.count() > rules.max_broadcast_keys:
        return _dropped_by_join(df, join_salted(candidates, shared_keys, ["key"]))
    rows_to_keep = {
        bytes(key): row and tuple(row)
        for key, row in shared_keys.drop("salts").collect()
    }
    return df.withColumn(
        "dropped", _dropped_by_lookup(bloom, sc.broadcast(rows_to_keep))
    )


def _dropped_by_join(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    keeps_first = struct(*_ROW_KEY).eqNullSafe(col("keeper"))
    lines = F.slice("lines", keeps_first.cast("int") + 1, size("lines"))
    lines = duplicates.select(*_ROW_KEY, explode(lines).alias("line"))
    dropped = materialize(
        lines.groupBy(*_ROW_KEY).agg(collect_set("line").alias("dropped"))
    )
    unchanged, candidates = split_by_presence(df, dropped, _ROW_KEY)
    return join_on(candidates, dropped, _ROW_KEY, "left").unionByName(
        unchanged, allowMissingColumns=True
    )


def _dropped_by_lookup(twice: Broadcast, rows_to_keep: Broadcast) -> Column:
    @arrow_udf("array<int>")
    def find_dropped_lines(
        doc_id: pa.Array, text_hash: pa.Array, text: pa.Array
    ) -> pa.Array:
        row_indices = np.arange(len(text))
        dropped = defaultdict(list)
        batch = pa.record_batch(
            [row_indices, doc_id, text_hash, text], ["place", *_ROW_KEY, "text"]
        )
        for candidates in _find_duplicate_candidates(twice, [batch]):
            for i, *row_key, key, lines in zip(
                *pa.table(candidates).to_pydict().values()
            ):
                if key in rows_to_keep.value:
                    dropped[i] += (
                        lines[1:]
                        if rows_to_keep.value[key] == tuple(row_key)
                        else lines
                    )
        return pa.array(map(dropped.get, row_indices), pa.list_(pa.int32()))

    # Mark the UDF nondeterministic so Spark does not duplicate the call into a downstream filter,
    # which would require two Python workers per task.
    return find_dropped_lines.asNondeterministic()(*_ROW_KEY, "text")


class _LineKeyIndex:
    """Index from each (text, line key) pair to the line numbers where the key occurs."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim_whitespace(lines.values).cast(pa.binary())
        encoded = Words.of_list(keys, lines.offsets.to_numpy())
        rows = row_numbers(encoded.offsets)
        pair_ids = rows * len(encoded.distinct) + encoded.codes
        non_empty = np.flatnonzero(pc.binary_length(keys).to_numpy())
        order = non_empty[np.argsort(pair_ids[non_empty], kind="stable")]
        self.starts, self.lengths = find_runs(pair_ids[order])
        self.lines = order - encoded.offsets[rows[order]]
        self.rows = rows[order[self.starts]]
        self.keys = keys.take(order[self.starts])


def _key_hashes(batch: pa.RecordBatch) -> np.ndarray:
    hashes = (
        hash_words(_LineKeyIndex(chunk["text"]).keys)
        for chunk in tasks.slice_text_batches([batch])
    )
    return np.concatenate([np.zeros(0, np.uint64), *hashes])


def _find_duplicate_candidates(
    twice: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Emit a row for each of a text's keys that the Bloom filter ``twice`` may contain.

    Each row has the input columns other than ``text``, the hashed ``key`` and its ``lines``.
    """
    for batch in tasks.slice_text_batches(batches):
        index = _LineKeyIndex(batch["text"])
        matches = np.flatnonzero(twice.value.may_hold(hash_words(index.keys)))
        lengths = index.lengths[matches]
        lines = index.lines[concat_ranges(index.starts[matches], lengths)]
        matched_rows = batch.drop_columns("text").take(index.rows[matches])
        yield dict(zip(matched_rows.column_names, matched_rows.columns)) | {
            "key": [
                hashlib.sha256(key).digest()
                for key in index.keys.take(matches).to_pylist()
            ],
            "lines": as_lists(lines, lengths_to_offsets(lengths)),
        }
