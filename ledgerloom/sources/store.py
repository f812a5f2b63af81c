"""A store of Parquet tables with atomic multi-table commits.

A load writes to nine tables, and Parquet has no transactions. Each write therefore goes to a new
folder, and a small manifest, written last, lists the folders that make up each table::

    <root>/<table>/write=<id>/...
    <root>/_manifests/<version>.json

Readers use the latest manifest, so they never see partial output from a failed job. Files are never
overwritten or deleted, so a job can replace a table that it is still reading. A store supports one
writer at a time. Only the latest manifest is needed, so older ones may be pruned.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.types import StructType

from ledgerloom.sources.parquet import (
    empty_dataframe,
    scratch_path,
    get_storage_codec,
    write_partitioned,
)
from ledgerloom.sources.paths import SharedPath, escape_glob

# Spark writes empty strings and nulls to the same partition. This sentinel keeps them distinct.
_EMPTY_PARTITION = "__EMPTY_TEXT__"

Transform = Callable[[DataFrame], DataFrame]


class MissingTable(KeyError):
    """Raised when the requested table does not exist in the store."""

    def __str__(self) -> str:
        return self.args[0]


class MissingManifestError(FileNotFoundError):
    """Raised when a store has committed table data but no manifest."""


@dataclass(frozen=True)
class _TableMetadata:
    """A table's manifest entry. ``highest_id`` covers only the first ``measured`` folders."""

    schema: dict
    partition_by: str | None
    folders: list[str]
    highest_id: int | None = None
    measured: int = 0


class Snapshot(Mapping[str, DataFrame]):
    """The tables of a store at one version, isolated from later commits."""

    def __init__(
        self, store: "TableStore", version: int, tables: Mapping[str, _TableMetadata]
    ):
        self.store = store
        self.version = version
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTable(f"{self.store.root} has no table {name}")
        return self._read(name, self._tables[name].folders)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's data folders."""
        return [
            f"{self.store.root}/{name}/{folder}"
            for folder in self._tables[name].folders
        ]

    def partitions(self, name: str, partition_values: Collection[str]) -> DataFrame:
        """Read the given partitions without listing the others, or all rows if unpartitioned.

        The values must be usable as folder names without escaping.
        """
        return self._read(name, self._folders_of(name, partition_values))

    def _folders_of(self, name: str, partition_values: Collection[str]) -> list[str]:
        table = self._tables[name]
        partition_dirs = {
            "",
            *(f"{table.partition_by}={value}" for value in partition_values),
        }
        return [
            folder
            for folder in table.folders
            if _get_partition_dir(folder) in partition_dirs
        ]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        table = self._tables[name]
        base_path = f"{self.store.root}/{name}"
        schema = StructType.fromJson(table.schema)
        if not folders:
            return empty_dataframe(self.store.spark, schema)
        df = (
            self.store.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(escape_glob(f"{base_path}/{folder}") for folder in folders))
            .select(*schema.names)
        )
        if partition_col := table.partition_by:
            df = df.withColumn(
                partition_col, _replace_value(partition_col, _EMPTY_PARTITION, "")
            )
        return df


class Transaction(Snapshot):
    """Staged writes that are visible only to this transaction until :meth:`commit`."""

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table."""
        if name in self:
            raise FileExistsError(f"{self.store.root} already has {name}")
        self._tables[name] = _TableMetadata(schema.jsonValue(), partition_by, [])

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to a table, creating it if it does not exist.

        An existing table keeps its partitioning. New columns are merged into its schema and are
        null in existing rows.
        """
        if name not in self:
            self.replace(name, df, partition_by)
            return
        table = self._tables[name]
        schema = _merge_schemas(StructType.fromJson(table.schema), df.schema)
        folders = table.folders + self._write(name, df, table.partition_by)
        self._tables[name] = replace(table, schema=schema.jsonValue(), folders=folders)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table, keeping its partitioning unless ``partition_by`` is given."""
        if name in self:
            partition_by = partition_by or self._tables[name].partition_by
        folders = self._write(name, df, partition_by)
        self._tables[name] = _TableMetadata(
            df.schema.jsonValue(), partition_by, folders
        )

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        old_folders = self._tables[name].folders if name in self else []
        self.replace(name, df, partition_by)
        table = self._tables[name]
        written_dirs = set(map(_get_partition_dir, table.folders))
        retained = [
            folder
            for folder in old_folders
            if _get_partition_dir(folder) not in written_dirs
        ]
        self._tables[name] = replace(table, folders=retained + table.folders)

    def rewrite(
        self, name: str, transform: Transform, partition_values: Collection[str]
    ) -> None:
        """Rewrite the given :meth:`partitions` with ``transform`` applied, if the table exists."""
        if name in self:
            self._rewrite(name, self._folders_of(name, partition_values), transform)

    def consolidate(
        self, name: str, max_writes: int = 1, transform: Transform = lambda df: df
    ) -> None:
        """Compact only the partitions that span more than ``max_writes`` writes."""
        folders = self._tables[name].folders
        write_counts = Counter(map(_get_partition_dir, folders))
        self._rewrite(
            name,
            [f for f in folders if write_counts[_get_partition_dir(f)] > max_writes],
            transform,
        )

    def highest_id(self, name: str) -> int:
        """Return the table's maximum ``id``, or 0. It is cached, so each folder is scanned once."""
        if name not in self:
            return 0
        table = self._tables[name]
        if unscanned_folders := table.folders[table.measured :]:
            max_id_expr = greatest(F.max("id"), lit(table.highest_id))
            max_id = self._read(name, unscanned_folders).agg(max_id_expr).first()[0]
            self._tables[name] = replace(
                table, highest_id=max_id, measured=len(table.folders)
            )
        return self._tables[name].highest_id or 0

    def truncate(self, name: str) -> None:
        """Remove all rows from a table, keeping its schema."""
        table = self._tables[name]
        self._tables[name] = _TableMetadata(table.schema, table.partition_by, [])

    def commit(self) -> Snapshot:
        """Publish all writes atomically. Fails if another writer has committed in the meantime."""
        manifest = {name: asdict(table) for name, table in sorted(self._tables.items())}
        self.store.manifest(self.version + 1).publish_text(json.dumps(manifest))
        return Snapshot(self.store, self.version + 1, self._tables)

    def _rewrite(self, name: str, folders: list[str], transform: Transform) -> None:
        if folders:
            table, replaced = self._tables[name], set(folders)
            retained = [folder for folder in table.folders if folder not in replaced]
            new_folders = self._write(
                name, transform(self._read(name, folders)), table.partition_by
            )
            self._tables[name] = _TableMetadata(
                table.schema, table.partition_by, retained + new_folders
            )

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        if not self.version:
            self.store.mark_as_new()
        folder = f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        location = f"{self.store.root}/{name}/{folder}"
        codec = get_storage_codec(df.sparkSession)
        if not partition_by:
            df.write.parquet(location, compression=codec)
            return [folder]
        encoded_df = df.withColumn(
            partition_by, _replace_value(partition_by, "", _EMPTY_PARTITION)
        )
        write_partitioned(encoded_df, location, partition_by, codec)
        partition_paths = SharedPath(self.store.spark, location).children(
            f"{partition_by}="
        )
        return [f"{folder}/{path.name}" for path in partition_paths]


class TableStore:
    """Versioned tables under one root folder, which defaults to a scratch location."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root or scratch_path(spark))
        self._marking = Lock()

    def manifest(self, version: int) -> SharedPath:
        return self.root / f"_manifests/{version:010d}.json"

    def mark_as_new(self) -> None:
        """Write an empty version 0 manifest, so data with no manifest can be treated as an error."""
        with self._marking:
            if not self.manifest(0).exists():
                self.manifest(0).publish_text("{}")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. A store with no commits is at version 0."""
        return Snapshot(self, *self._latest())

    def begin(self) -> Transaction:
        """Begin a transaction on top of the latest commit."""
        return Transaction(self, *self._latest())

    def create_if_absent(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create the table if it does not exist, so it can be read before any rows are written."""
        txn = self.begin()
        if name not in txn:
            txn.create(name, schema, partition_by)
            txn.commit()

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by overwrites and uncommitted writes.

        They are safe to delete while no job is writing to the store or reading an older version.
        """
        snapshot = self.snapshot()
        referenced = {folder for name in snapshot for folder in snapshot.folders(name)}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table_dir in self.root.children():
            for write_dir in table_dir.children("write="):
                paths = (
                    write_dir.children()
                    if str(write_dir) in referenced_parents
                    else [write_dir]
                )
                candidates += [str(path) for path in paths if "=" in path.name]
        return [folder for folder in candidates if folder not in referenced]

    def _latest(self) -> tuple[int, dict[str, _TableMetadata]]:
        if manifest_path := self.root.last_match("_manifests/*.json"):
            manifest = json.loads(manifest_path.read_text())
            tables = {name: _TableMetadata(**table) for name, table in manifest.items()}
            return int(manifest_path.name.removesuffix(".json")), tables
        if self.root.last_match("[a-z]*/write=v*"):
            raise MissingManifestError(
                f"{self.root} has table data, but its manifests are gone"
            )
        return 0, {}


def create_empty_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Return a new store for a job that must start empty. Fails if the store has any commits."""
    store = TableStore(spark, root)
    if store.snapshot().version:
        raise FileExistsError(f"{store.root} already has tables")
    return store


def _get_partition_dir(folder: str) -> str:
    return folder.partition("/")[2]


def _replace_value(column: str, old: str, new: str) -> Column:
    return when(col(column) == old, new).otherwise(col(column))


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for field in incoming:
        if (
            field.name in existing.names
            and field.dataType != existing[field.name].dataType
        ):
            raise TypeError(
                f"column {field.name} is stored as {existing[field.name].dataType.simpleString()}, "
                f"not as {field.dataType.simpleString()}"
            )
    return StructType(
        existing.fields
        + [field for field in incoming if field.name not in existing.names]
    )
