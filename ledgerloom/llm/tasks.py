"""Helpers for running NumPy and Arrow code in Spark tasks and aggregating the results."""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.parquet import application_scratch_path
from ledgerloom.sources.paths import SharedPath

# Texts are processed in slices of about this size, to bound Python worker memory.
SLICE_BYTES = 4 << 20

# Arrays are shuffled in chunks of this many elements.
CHUNK_LENGTH = 1 << 14
ARRAY_CHUNKS_SCHEMA = "start long, values binary"

Columns = dict[str, object]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

_SHIPPED_CONTEXTS: WeakSet = WeakSet()
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Send this library's code to the executors once, so that it need not be installed there."""
    with _SHIP_LOCK:
        if spark.sparkContext not in _SHIPPED_CONTEXTS:
            zip_path = SharedPath(spark, f"{application_scratch_path(spark)}.zip")
            zip_path.publish_bytes(_zip_package(Path(__file__).parents[1]))
            spark.sparkContext.addPyFile(zip_path.uri)
            _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _zip_package(package: Path) -> bytes:
    buffer = BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    return buffer.getvalue()


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield dicts of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Arrow's memory pool retains freed memory, even while the worker is idle between tasks.
        pool = pa.default_memory_pool()
        for columns in func(batches):
            yield columns
            pool.release_unused()
        pool.release_unused()

    return df.mapInArrow(_task(df.sparkSession, run, schema), schema)


def map_groups(
    df: DataFrame, group_cols: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each group. It must yield dicts of columns."""
    return df.groupBy(*group_cols).applyInArrow(
        _task(df.sparkSession, func, schema), schema
    )


def _task(spark: SparkSession, func: BatchFunction, schema: str) -> Callable:
    ship_library(spark)
    output_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return run


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, end in pairwise([*starts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to roughly ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from slice_batch(batch, pc.binary_length(batch["text"]).to_numpy(), limit)


def to_chunks(array: np.ndarray, start: int = 0) -> Columns:
    """Split an array into ``ARRAY_CHUNKS_SCHEMA`` rows offset by ``start``, for ``reduce_chunks``."""
    offsets = np.arange(0, len(array), CHUNK_LENGTH)
    values = [array[offset : offset + CHUNK_LENGTH].tobytes() for offset in offsets]
    return {"start": start + offsets, "values": values}


def reduce_chunks(
    chunks: DataFrame, reducer: np.ufunc, length: int, dtype: type
) -> np.ndarray:
    """Reduce the arrays from all tasks element-wise. Positions that no chunk covers are zero.

    Chunks are shuffled and reduced on the executors, so only one array is ever collected.
    """

    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        acc = dtype(0)
        for batch in batches:
            start = batch["start"][:1]
            for values in batch["values"].to_pylist():
                acc = reducer(acc, np.frombuffer(values, dtype))
        yield {"start": start, "values": [acc.tobytes()]}

    result = np.zeros(length, dtype)
    for start, values in map_groups(
        chunks, ["start"], reduce_group, ARRAY_CHUNKS_SCHEMA
    ).collect():
        chunk = np.frombuffer(values, dtype)
        result[start : start + len(chunk)] = chunk
    return result


def to_weighted_chunks(state: np.ndarray, weight: int) -> Columns:
    """Encode one task's weighted state and its weight as chunks for ``weighted_mean``."""
    return to_chunks(np.append(state * weight, weight).astype(np.float32))


def weighted_mean(chunks: DataFrame, default: np.ndarray) -> np.ndarray:
    """Return the weighted mean of the states from ``to_weighted_chunks``, or ``default`` if none."""
    total = reduce_chunks(chunks, np.add, len(default) + 1, np.float32)
    return total[:-1] / total[-1] if total[-1] else default
