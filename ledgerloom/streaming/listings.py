"""A streaming source that emits an archive's file listing whenever it changes.

Spark's file source would skip names starting with ``_`` or a dot, and files with old timestamps.
"""

import hashlib
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from ledgerloom.sources.chunks import LISTING_SCHEMA, list_files

# Pickle this module by value so Spark's workers don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArchiveListingSource(DataSource):
    """File listing source. Options: ``root`` (URI), ``folders`` (JSON list of top-level folders)."""

    @classmethod
    def name(cls) -> str:
        return "archive_listings"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["root"], json.loads(self.options["folders"]))


class _ListingReader(DataSourceStreamReader):
    """Offsets hold a digest of each folder's paths. A micro-batch lists the folders that changed."""

    def __init__(self, root: str, folders: list[str]):
        self._root, self._folders = root, folders

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {folder: self._digest(folder) for folder in self._folders}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(folder) for folder in end if start.get(folder) != end[folder]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield list_files(self._root, partition.value)

    def _digest(self, folder: str) -> str:
        paths = sorted(list_files(self._root, folder)["path"].to_pylist())
        return hashlib.sha256(json.dumps(paths).encode()).hexdigest()
