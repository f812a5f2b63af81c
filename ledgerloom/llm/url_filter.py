"""Filter URLs with explicit allow/block rules, falling back to a classifier if none matches.

The classifier is a logistic regression on hashed character n-grams of the host and of the path.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from ledgerloom.llm import tasks
from ledgerloom.llm.logistic import EXAMPLES_SCHEMA, FtrlConfig, SparseRows
from ledgerloom.llm.ragged import lengths_to_offsets
from ledgerloom.llm.words import ngram_hashes, mix_bits

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SLICE_BYTES = 1 << 18


class UrlRule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, with ``path`` as a prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def train_url_classifier(
    labelled_urls: DataFrame,
    max_examples: int = 200_000,
    config: FtrlConfig = FtrlConfig(),
) -> np.ndarray:
    """Fit classifier weights on ``url`` and its ``verdict`` label (``ALLOW`` or ``BLOCK``).

    At most ``max_examples`` rows are sampled by hash. Rows with a null or unknown verdict are
    ignored. With no training rows, the model scores every URL 0.5.
    """
    labelled_urls = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    sample = labelled_urls.orderBy(xxhash64("url"), "verdict").limit(max_examples)
    label = (col("verdict") == BLOCK).cast("int").alias("label")

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch, features in _with_features(batches):
            yield features.as_examples(batch["label"])

    urls = sample.select(label, *_host_and_path_columns())
    return config.fit(
        tasks.map_batches(urls, build_examples, EXAMPLES_SCHEMA), sample.count()
    )


def classify_urls(
    pages: DataFrame,
    weights: np.ndarray,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` per input row.

    The longest matching rule takes precedence, with ties broken by list order. If none matches, a
    page is blocked when its score, the predicted probability of ``BLOCK``, exceeds ``threshold``.
    A ``url`` that is null or lacks ``://`` has an empty host and path, and is scored by the
    intercept alone. Other columns are ignored, and no shuffle is needed.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch, features in _with_features(batches):
            input_columns = dict(zip(batch.column_names, batch.columns))
            yield input_columns | {
                "score": features.probabilities(broadcast_weights.value)
            }

    schema = "page_id long, host string, path string, score double"
    scored = tasks.map_batches(
        pages.select("page_id", *_host_and_path_columns()), score_batches, schema
    )
    predicted_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("rule", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", predicted_verdict).alias("verdict"),
        "score",
    )


def _host_and_path_columns() -> list[Column]:
    host = regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    path = regexp_extract("url", _HOST_AND_PATH_PATTERN, 2)
    return [
        coalesce(host, lit("")).alias("host"),
        coalesce(path, lit("")).alias("path"),
    ]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a struct, or null. Rules form one literal in the plan."""
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_array = array(
        *(struct(*map(lit, (rule.name, *rule))) for rule in sorted_rules)
    )
    rule_array = rule_array.cast(
        "array<struct<name: string, verdict: string, host: string, path: string>>"
    )

    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return in_domain & col("path").startswith(rule["path"])

    return get(F.filter(rule_array, matches_url), 0)


def _with_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    for input_batch in batches:
        sizes = pc.add(
            pc.binary_length(input_batch["host"]), pc.binary_length(input_batch["path"])
        )
        for batch in tasks.slice_batch(input_batch, sizes.to_numpy(), _SLICE_BYTES):
            ngrams = [
                *_character_ngrams(batch["host"], 0),
                *_character_ngrams(batch["path"], 1),
            ]
            yield batch, SparseRows.of_hashes(ngrams, batch.num_rows)


def _character_ngrams(
    url_parts: pa.Array, field_id: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash n-grams salted by field. ``#`` marks the boundaries, as no host or path contains it."""
    padded = [f"#{part.lower()}#" for part in url_parts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    hashes = mix_bits(code_points + (field_id << 32))
    offsets = lengths_to_offsets(list(map(len, padded)))
    return [ngram_hashes(hashes, offsets, n) for n in NGRAM_LENGTHS]
