"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last preserves its input
columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerloom.llm.jaccard_join import drop_near_duplicates
from ledgerloom.llm.line_dedup import LineRules, drop_shared_lines
from ledgerloom.llm.mixing import compute_damped_weights, mix_sources
from ledgerloom.llm.pieces import encode_pieces
from ledgerloom.llm.quality_rules import filter_by_quality
from ledgerloom.llm.queries import PIECE_MODEL, read_table, tokenizer_path
from ledgerloom.operators.numbering import with_storage_row_index
from ledgerloom.sources.parquet import (
    application_scratch_path,
    short_lived_scratch,
    write_parquet,
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source."""
    return filter_by_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least ten documents, keeping the first occurrence.

    This retains one copy of heavily duplicated text. Documents left with no words are dropped.
    """
    deduplicated = drop_shared_lines(docs, LineRules(keep_first=True))
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources, including the null source, and downsample those above the mean size."""
    return mix_sources(docs, compute_damped_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, token spans and decoded text.

    ``position`` is the zero-based document index in storage order, which matches the mixing order.
    """
    indexed_docs = with_storage_row_index(docs, "position")
    model_path = tokenizer_path(PIECE_MODEL)
    return encode_pieces(
        indexed_docs, model_path, decode=True, keys=["doc_id", "position"]
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared scratch."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived_scratch(spark):
            docs = write_parquet(
                stage(spark, docs, sf_dir), application_scratch_path(spark)
            )
    return docs
