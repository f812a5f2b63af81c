"""Read a warehouse from the SQLite file written by the legacy loader."""

import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.schemas import LEGACY_SCHEMAS
from ledgerloom.sources.parquet import empty_dataframe

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDS_PER_TASK = 1_000_000
MAX_TASKS = 4_096
_ROWS_PER_BATCH = 10_000


def read_sqlite(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the seven tables of a database file, which must be mounted at ``path`` on every executor.

    Each task opens the file read-only and fetches its own id range. The file must not be modified
    during the read. SQLite mixes integers, floats and text in one amount column, so amounts are
    returned as strings.
    """
    if not Path(path).is_file():
        raise FileNotFoundError(f"no database at {path}")
    uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    return {name: _read_table(spark, uri, name) for name in LEGACY_SCHEMAS}


def _read_table(spark: SparkSession, uri: str, name: str) -> DataFrame:
    schema = LEGACY_SCHEMAS[name]
    table = name.replace("_", "")
    with closing(sqlite3.connect(uri, uri=True)) as conn:
        bounds_query = (
            f"SELECT (SELECT min(id) FROM {table}), (SELECT max(id) FROM {table})"
        )
        min_id, max_id = conn.execute(bounds_query).fetchone()
    if min_id is None:
        return empty_dataframe(spark, schema)

    width = max(IDS_PER_TASK, (max_id - min_id) // MAX_TASKS + 1)
    starts_df = spark.range(
        min_id, max_id + 1, width, numPartitions=(max_id - min_id) // width + 1
    )
    query = f"SELECT {', '.join(schema.names)} FROM {table} WHERE id >= ? AND id < ?"
    return starts_df.mapInArrow(
        partial(_fetch_batches, uri, query, width, to_arrow_schema(schema)), schema
    )


def _fetch_batches(
    uri: str,
    query: str,
    width: int,
    schema: pa.Schema,
    starts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(sqlite3.connect(uri, uri=True)) as conn:
        for start in (start for batch in starts for start in batch["id"].to_pylist()):
            cursor = conn.execute(query, (start, start + width))
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                yield pa.record_batch(
                    list(map(_to_arrow_array, zip(*rows), schema.types)), schema=schema
                )


def _to_arrow_array(values: tuple, kind: pa.DataType) -> pa.Array:
    if kind == pa.string():
        # Python's str() preserves full float precision, whereas a SQLite cast keeps only 15 digits.
        values = tuple(None if value is None else str(value) for value in values)
    return pa.array(values, kind)
