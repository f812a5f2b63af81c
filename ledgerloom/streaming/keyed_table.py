"""A merge-on-read table with one current row per key, used as a sink for streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.dealing import PARTITION_ID_COL, repartition_for_write
from ledgerloom.operators.keys import last_per_key
from ledgerloom.sources.parquet import materialize, short_lived_scratch
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.runner import start_foreach_batch

PARTITION_COL = "part"

_WRITE_VERSION_COL = "written_in"


@dataclass(frozen=True)
class KeyedTable:
    """The table ``name`` in a store, where the current row for each key is the last by ``order``.

    The most recent write breaks ties, and always wins if there is no ``order``. Upserts are
    append-only, so their cost depends on the batch size rather than the table size. Rows are
    deduplicated on read. ``part`` is an expression over the key used to partition a large table.
    Each partition is compacted independently once it spans more than ``max_writes`` writes.
    """

    store: TableStore
    name: str
    key: Sequence[str]
    order: Sequence[str] = ()
    max_writes: int = 32
    part: Column | None = None

    def follow(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting a stream of rows. The table is readable as soon as this returns."""
        self.store.create_if_absent(
            self.name, self._stamped(stream_df, 0).schema, self._partition_by
        )
        return start_foreach_batch(
            stream_df, self.store, self.name, self.upsert, trigger_interval
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Retrying the most recent batch is idempotent."""
        txn = self.store.begin()
        df = self._stamped(df, txn.version + 1)
        with short_lived_scratch(self.store.spark):
            if self.part is not None:
                df = self._current(materialize(df))
            elif self.order:
                df = self._current(df)
            txn.append(self.name, df, self._partition_by)
        txn.consolidate(self.name, self.max_writes, self._current)
        txn.commit()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self.store.snapshot()[self.name]).drop(
            _WRITE_VERSION_COL, PARTITION_COL
        )

    @property
    def _partition_by(self) -> str | None:
        return None if self.part is None else PARTITION_COL

    def _current(self, df: DataFrame) -> DataFrame:
        order_cols = [*self.order, _WRITE_VERSION_COL]
        if self.part is None:
            return last_per_key(df, self.key, order_cols)
        repartitioned_df = repartition_for_write(df, PARTITION_COL, self.key)
        return last_per_key(
            repartitioned_df, [*self.key, PARTITION_ID_COL], order_cols
        ).drop(PARTITION_ID_COL)

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        df = df.withColumn(_WRITE_VERSION_COL, lit(version).cast("bigint"))
        return df if self.part is None else df.withColumn(PARTITION_COL, self.part)
