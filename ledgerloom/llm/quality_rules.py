"""Reject documents that are short, repetitive, or outliers for their language and source.

Uses only built-in Spark SQL functions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, struct, when, xxhash64

from ledgerloom.llm.groups import split_by_presence
from ledgerloom.llm.robust_distance import chi_square_quantile, with_robust_distance
from ledgerloom.llm.text_statistics import text_statistics
from ledgerloom.operators.keys import anti_join
from ledgerloom.operators.salting import salt
from ledgerloom.sources.parquet import materialize

# Each feature's SQL expression and minimum scale. Log and square-root transforms make the features
# roughly normal. The minimum scale is a deviation that is acceptable in any prose, even if a cohort
# never varies that much.
FEATURES = {
    "word_length": ("ln(counts.word_chars / counts.n_words)", 0.1),
    "symbols": ("sqrt(counts.n_symbols / counts.word_chars)", 0.03),
    "capitals": ("sqrt(counts.n_capitals / counts.word_chars)", 0.06),
    "duplicate_lines": ("sqrt(counts.n_dup_lines / counts.n_words)", 0.06),
    "repeats": ("sqrt(counts.n_repeat_words / counts.n_words)", 0.2),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base quality checks and for outlier detection.

    A document fails the base checks if it has too few words, or too many inside repeated n-grams.
    Otherwise it is rejected if its distance from the robust centre of its language and source has
    a tail probability below ``false_alarms``, assuming normally distributed features.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-6


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics`` and quality check results.

    The results are ``base_failed``, ``kept`` and ``distance``, which is null if the base checks
    fail. Null text or text with no words always fails them. A null ``lang`` or ``source`` is
    treated as a distinct value. Identical texts in one language and source get the same result.
    """
    distance = sqrt(F.abs("squared_distance")).alias("distance")
    return _with_quality_verdict(documents, rules).select(
        "doc_id", "counts.*", "base_failed", "kept", distance
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    keyed_df = documents.select(*_row_key_columns(), struct("*").alias("row"))
    keys = keyed_df.drop("row").columns
    rejected = materialize(
        _with_quality_verdict(documents, rules).filter(~col("kept")).select(*keys)
    )
    accepted, maybe_rejected = split_by_presence(keyed_df, rejected, keys)
    return accepted.union(anti_join(maybe_rejected, rejected, keys)).select("row.*")


def _row_key_columns() -> list[Column]:
    """Return the columns of the composite row key. Rows with the same key get the same result."""
    cohort = struct("lang", "source").alias("cohort")
    return [col("doc_id"), cohort, xxhash64("text").alias("content")]


def _with_quality_verdict(documents: DataFrame, rules: QualityRules) -> DataFrame:
    counts = text_statistics(coalesce("text", lit(""))).alias("counts")
    stats_df = materialize(documents.select(*_row_key_columns(), counts))
    stats_df = stats_df.select("*", salt("doc_id", "content"))
    words = col("counts.n_words")
    repeated = col("counts.n_repeat_words")
    failed = (words < max(rules.min_words, 1)) | (
        100 * repeated > rules.max_repeat_percent * words
    )
    features = {
        name: when(~failed, F.expr(expr)) for name, (expr, _) in FEATURES.items()
    }
    scored_df = with_robust_distance(
        stats_df.withColumns(features),
        {name: scale for name, (_, scale) in FEATURES.items()},
    )
    is_inlier = col("squared_distance") <= chi_square_quantile(
        1 - rules.false_alarms, len(FEATURES)
    )
    return scored_df.withColumns({"base_failed": failed, "kept": ~failed & is_inlier})
