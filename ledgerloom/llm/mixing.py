"""Interleave corpus sources so that every contiguous range of the mix matches the target weights.

Each source's documents are shuffled and split into blocks. ``pfair`` assigns each block a slot,
keeping every source less than one block from its target share. Positions are computed from ids and
hashes; the text is only shuffled for the join to those positions and the final sort.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from ledgerloom.llm import tasks
from ledgerloom.llm.pfair import Shares, build_pfair_schedule
from ledgerloom.operators.keys import join_on
from ledgerloom.operators.numbering import exclusive_cumsum
from ledgerloom.sources.parquet import materialize

# Bounds the size of every collect and broadcast, each of which holds one row per source.
MAX_SOURCES = 1 << 16

Weights = Mapping[str | None, float]

_SOURCES_SCHEMA = "source string, number long, size long, blocks long, weight double"


def build_mixing_schedule(
    documents: DataFrame,
    weights: Weights,
    block_rows: int = 4,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the mixing schedule, with one row per input row and ``epoch``.

    Each row has its ``doc_id`` and ``source``, the source's ``weight``, its ``block`` within the
    source, that block's ``release``, ``deadline`` and ``slot``, and ``position``, the sort key of
    the mix. The mix ends at the first slot whose source has exhausted its ``epochs``. Rows before
    that are marked ``selected``; the rest have a null release, deadline, slot and position. A
    source's last block in an epoch may be partial, which leaves a gap in the positions.

    Weights are relative document shares on any scale and are never rounded; the key None refers to
    the null source. Empty sources are ignored, and sources without a weight are not selected.
    Duplicate rows and null ids are all scheduled. The order depends only on ids, texts and seed.
    """
    schedule = _placed(
        documents, struct("doc_id", "source"), weights, block_rows, epochs, seed
    )
    return schedule.select("identity.*", *schedule.drop("identity").columns)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_rows: int = 4,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the full rows selected by ``build_mixing_schedule``, in schedule order."""
    row = struct("*")
    # Serialise to JSON so that columns of any type can be hashed.
    content_hash = xxhash64("text", to_json(row.dropFields("text")))
    row_key = struct(xxhash64("doc_id").alias("id"), content_hash.alias("content"))
    schedule = _placed(documents, row_key, weights, block_rows, epochs, seed)
    positions = materialize(
        schedule.filter("selected").select("identity.*", "position")
    )
    df = documents.select(row_key.alias("identity"), row.alias("row"))
    # Non-null top-level keys, unlike a struct, let the deduplication and join share one shuffle.
    join_keys = ["id", "content"]
    df = (
        df.select("identity.*", "row")
        .dropDuplicates(join_keys)
        .join(positions, join_keys)
    )
    return df.orderBy("position").select("row.*")


def compute_damped_weights(
    documents: DataFrame, block_rows: int = 4, exponent: float = 0.5
) -> Weights:
    """Compute weights that downsample large sources and include smaller ones in full.

    A source with r times the mean block count, for r > 1, gets r ** exponent times the mean.
    """
    blocks = {
        name: math.ceil(size / block_rows) for name, size in _sizes(documents).items()
    }
    mean = sum(blocks.values()) / max(len(blocks), 1)
    return {
        name: min(n, round(mean * (n / mean) ** exponent)) for name, n in blocks.items()
    }


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to the smallest integers with the same ratios."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    common_denominator = math.lcm(
        *((weight / total).denominator for weight in exact_weights)
    )
    return [int(weight / total * common_denominator) for weight in exact_weights]


def _sizes(documents: DataFrame) -> dict[str | None, int]:
    sizes = (
        documents.groupBy("source")
        .count()
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; merge the small ones first"
        )
    return dict(sizes)


def _placed(
    documents: DataFrame,
    row_key: Column,
    weights: Weights,
    block_rows: int,
    epochs: int,
    seed: int,
) -> DataFrame:
    """Build the schedule. The ``row_key`` struct breaks ties and is returned as ``identity``."""
    if block_rows < 1 or epochs < 1:
        raise ValueError("block_rows and epochs must be at least 1")
    spark = documents.sparkSession
    sizes = _sizes(documents)
    shares = to_integer_shares([weights.get(name, 0) for name in sizes])
    block_counts = [math.ceil(size / block_rows) for size in sizes.values()]
    total = sum(shares)
    fractions = [share / total if share else None for share in shares]
    columns = [
        list(sizes),
        range(len(sizes)),
        list(sizes.values()),
        block_counts,
        fractions,
    ]
    sources = pa.table(columns, schema=tasks.arrow_schema(_SOURCES_SCHEMA))
    sources = broadcast(spark.createDataFrame(sources, _SOURCES_SCHEMA))
    slots = _slots_until_exhausted(sources, Shares(shares), block_counts, epochs)

    shuffle_key = xxhash64(lit(seed), "doc_id", "text").alias("lot")
    df = materialize(documents.select(row_key.alias("identity"), "source", shuffle_key))
    df = _with_random_rank(join_on(df, sources, ["source"]))
    df = df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    df = df.withColumn("block", expr(f"epoch * blocks + rank DIV {block_rows}"))
    return df.join(slots, ["number", "block"], "left").selectExpr(
        "identity",
        "epoch",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        f"slot * {block_rows} + rank % {block_rows} AS position",
        "slot IS NOT NULL AS selected",
    )


def _slots_until_exhausted(
    sources: DataFrame, shares: Shares, block_counts: Sequence[int], epochs: int
) -> DataFrame:
    """Return the slots before the first one assigned to an exhausted source.

    The missing block's deadline limits the search to roughly as many slots as there are blocks.
    """
    missing = [
        shares.block(source, epochs * block_counts[source]) for source in shares.numbers
    ]
    horizon = min((block.deadline for block in missing), default=0)
    slots = materialize(build_pfair_schedule(sources.sparkSession, shares, horizon))
    unfilled = slots.join(sources, "number").filter(
        col("block") >= epochs * col("blocks")
    )
    return slots.filter(col("slot") < (unfilled.agg(F.min("slot")).first()[0] or 0))


def _with_random_rank(df: DataFrame) -> DataFrame:
    """Add ``rank``, the row's zero-based position in a random ordering of its source.

    A source with n rows is hashed into sqrt(n) buckets, which keeps both the bucket size and the
    bucket count small.
    """
    keys = ["number", "pile"]
    df = df.withColumn("pile", pmod("lot", ceil(sqrt("size"))))
    buckets = df.groupBy(*keys).count()
    buckets = buckets.select(
        *keys, exclusive_cumsum("count", ["number"], ["pile"]).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("lot", "identity")
    )
    return df.join(buckets, keys).withColumn("rank", col("before") + row_number - 1)
