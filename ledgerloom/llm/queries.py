"""Run each operator with its default settings on the ``<table>.parquet`` files in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    sha2,
    size,
    transform,
)

from ledgerloom.llm.jaccard_join import JaccardRules, find_similar_groups
from ledgerloom.llm.line_dedup import deduplicate_lines
from ledgerloom.llm.lm_scoring import score_documents, train_language_model
from ledgerloom.llm.mixing import compute_damped_weights, build_mixing_schedule
from ledgerloom.llm.pieces import encode_pieces
from ledgerloom.llm.quality_classifier import score_quality, train_quality_classifier
from ledgerloom.llm.quality_rules import evaluate_quality
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.top_k import is_finite_vector, top_k_by_inner_product
from ledgerloom.sources.parquet import scratch_path
from ledgerloom.sources.paths import escape_glob

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(directory, name)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on six of seven folds; one is ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    model = train_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train on ``labels.quality`` with one of five folds ``held_out``, then score all documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    labels = labels.select("doc_id", col("quality").alias("label"))
    scores = score_quality(documents, train_quality_classifier(documents, labels))
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` matches for every 50th vector, flooring values to multiples of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k_by_inner_product(vectors.filter(col("vec_id") % 50 == 0), vectors, k)


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, by default to a scratch path, and return checksums."""
    target = target or scratch_path(spark)
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, target, tokenizer, end_id=2, by_word=True)
    stored = read_token_files(spark, target, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, returning per-document counts and digests."""
    deduped = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    rules = JaccardRules(words=3, similarity=0.9)
    return find_similar_groups(read_table(spark, data_dir, "documents"), rules)


def piece_round_trip_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and their decoded text."""
    model = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_table(spark, data_dir, "documents"), model, decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mixing schedule for all documents that downweights large sources."""
    documents = read_table(spark, data_dir, "documents")
    return build_mixing_schedule(documents, compute_damped_weights(documents))


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by CRC32 so other tools can reproduce it. Null ids hash as empty strings."""
    return (
        crc32(coalesce(col("doc_id").cast("string"), lit("")).cast("binary")) % n_folds
    )
