"""Helpers for starting streaming queries and replaying a static table as a stream."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.sources.parquet import (
    scratch_path,
    short_lived_scratch,
    write_partitioned,
)
from ledgerloom.sources.paths import SharedPath, escape_glob
from ledgerloom.sources.store import TableStore

NUM_DELIVERIES = 3
MAX_BATCH_BYTES = 64 << 30

_UNLIMITED_FILE_AGE = "1000000d"


def start_foreach_batch(
    stream_df: DataFrame,
    store: TableStore,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent.

    The query checkpoints under ``checkpoint_name`` in the store, so a restart resumes where it
    stopped. It polls for input every ``trigger_interval``, such as ``"5 minutes"``. Without an
    interval, it processes all available data and then terminates.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived_scratch(store.spark):
            write_batch(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_progress/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that appear under ``input_dir``, in micro-batches of bounded size.

    Moving or copying a file often preserves its modification time, so there is no file age limit.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    reader = reader.options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.parquet(escape_glob(input_dir))


def assign_delivery(file_col: str, num_deliveries: int) -> Column:
    """Assign each file to a delivery by hash, independently of dates and load order."""
    return pmod(xxhash64(file_col), lit(num_deliveries))


def replay_deliveries(
    raw_df: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Replay all filing rows into a watched folder, yielding its stream after each delivery.

    Running a job to completion on every yield backfills its table, restarting between deliveries.
    """
    spark = raw_df.sparkSession
    staging_dir, input_dir = (SharedPath(spark, scratch_path(spark)) for _ in range(2))
    deliveries_df = raw_df.withColumn(
        "delivery", assign_delivery("file_seq", num_deliveries)
    )
    write_partitioned(deliveries_df, str(staging_dir), "delivery")
    input_dir.make_folder()
    stream_df = read_parquet_stream(spark, str(input_dir), raw_df.schema)
    for delivery_id in range(num_deliveries):
        partition_dir = staging_dir / f"delivery={delivery_id}"
        if partition_dir.exists():
            partition_dir.move_to(input_dir / str(delivery_id))
        yield stream_df
