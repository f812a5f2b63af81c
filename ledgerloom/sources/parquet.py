"""Parquet table I/O and scratch space for reused intermediate results."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.paths import SharedPath, escape_glob

# A task that writes more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_UNSORTED_WRITES: Counter[SparkSession] = Counter()
_CONFIG_LOCK = Lock()

_APPLICATION_FOLDERS: dict[str, str] = {}
_SCOPED_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(location))


def write_parquet(df: DataFrame, location: str | None = None) -> DataFrame:
    """Write a new table, by default to scratch space, and return a DataFrame that reads it back.

    Fails if the table already exists.
    """
    location = str(location or scratch_path(df.sparkSession))
    df.write.parquet(location)
    return read_parquet(df.sparkSession, location, df.schema)


def get_storage_codec(spark: SparkSession) -> str:
    """Return the compression codec for permanent tables: Zstandard, unless configured otherwise.

    Spark's default, Snappy, does poorly on the ids and digits that make up most of a statement.
    """
    return spark.conf.get(_CODEC_SETTING, "zstd")


def write_partitioned(
    df: DataFrame, location: str, partition_by: str, codec: str | None = None
) -> None:
    """Write a new table partitioned by one column.

    Each task keeps one file open per partition. By default Spark would first sort all of the
    task's rows, which takes many times their stored size in memory or spills to disk.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.partitionBy(partition_by).parquet(location, compression=codec)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers until the last active write finishes.

    Spark only supports this setting per session, so it is reference counted. A user-configured
    value is left unchanged.
    """
    with _CONFIG_LOCK:
        is_managed = (
            spark in _UNSORTED_WRITES
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if is_managed:
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _UNSORTED_WRITES[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _CONFIG_LOCK:
                _UNSORTED_WRITES[spark] -= 1
                if not _UNSORTED_WRITES[spark]:
                    del _UNSORTED_WRITES[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and write it to shared storage, where it survives executor loss.

    This truncates the lineage and gives the optimizer accurate size statistics for later joins.
    """
    return write_parquet(df)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.range(1).select().to(schema.toNullable()).limit(0)


def scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``, removed when the application ends."""
    return f"{_current_scratch_folder(spark)}/{uuid.uuid4().hex}"


def application_scratch_path(spark: SparkSession) -> str:
    """Like :func:`scratch_path`, but the path outlives any :func:`short_lived_scratch` block."""
    return f"{application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that streams can run indefinitely."""
    with SharedPath(spark, _current_scratch_folder(spark)).passing_folder() as folder:
        token = _SCOPED_SCRATCH_FOLDER.set(str(folder))
        try:
            yield
        finally:
            _SCOPED_SCRATCH_FOLDER.reset(token)


def application_folder(spark: SparkSession) -> SharedPath:
    """This application's own folder under ``spark.checkpoint.dir``, removed when it ends."""
    parent = _checkpoint_folder(spark)
    if parent not in _APPLICATION_FOLDERS:
        folder = SharedPath(spark, parent).make_temporary_folder("ledgerloom")
        _APPLICATION_FOLDERS[parent] = str(folder)
    return SharedPath(spark, _APPLICATION_FOLDERS[parent])


def _current_scratch_folder(spark: SparkSession) -> str:
    return _SCOPED_SCRATCH_FOLDER.get() or str(application_folder(spark))


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    # In local mode, the driver and executors share a file system.
    return f"file:{tempfile.gettempdir()}"
