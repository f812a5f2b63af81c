"""Incrementally load filing files into the warehouse as they arrive."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.jobs import job
from ledgerloom.plans.loader import load_files
from ledgerloom.plans.warehouse import create_tables, exclude_loaded_files
from ledgerloom.reports.contents import report_totals
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.parquet import materialize, scratch_path
from ledgerloom.sources.paths import SharedPath
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import open_tables
from ledgerloom.sources.unpack import unpack_archive
from ledgerloom.streaming.listings import ArchiveListingSource
from ledgerloom.streaming.runner import assign_delivery, start_foreach_batch

MAX_FILES_PER_LOAD = 10_000


def watch_archive(
    archive: Archive,
    store: TableStore,
    trigger_interval: str | None = None,
    max_files: int = MAX_FILES_PER_LOAD,
) -> StreamingQuery:
    """Start loading the files that appear in an archive's statement folders, regardless of age.

    Files must appear atomically: write to a name that does not end in ``.txt``, then rename. A
    backlog is committed in loads of up to ``max_files``. If a micro-batch is replayed after a
    failure, the load log prevents its files from being loaded twice.
    """

    def load_batch(listing_df: DataFrame) -> None:
        new_files_df = exclude_loaded_files(
            archive.selected(listing_df), store.snapshot()
        )
        ordered_files_df = materialize(archive.in_load_order(materialize(new_files_df)))
        for start_seq in range(1, ordered_files_df.count() + 1, max_files):
            files_df = ordered_files_df.filter(
                col("file_seq").between(start_seq, start_seq + max_files - 1)
            )
            load_files(store, archive, files=files_df)

    archive.spark.dataSource.register(ArchiveListingSource)
    reader = archive.spark.readStream.format(ArchiveListingSource.name())
    stream_df = reader.options(
        root=archive.uri, folders=json.dumps(archive.folders)
    ).load()
    create_tables(store)
    return start_foreach_batch(
        stream_df, store, "archive-listings", load_batch, trigger_interval
    )


@job
def stream_load_archive(
    spark: SparkSession, data_dir: str, target: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Load a packed archive through a watched folder, restarting the query after each delivery."""
    lines_df = open_tables(spark, data_dir)["archive_lines"]
    input_dir = SharedPath(spark, scratch_path(spark))
    input_dir.make_folder()
    store = TableStore(spark, target)
    for delivery_id in range(deliveries):
        unpack_archive(
            lines_df.filter(assign_delivery("source_file", deliveries) == delivery_id),
            str(input_dir),
        )
        watch_archive(
            Archive(spark, str(input_dir), unpacked=True), store
        ).awaitTermination()
    return report_totals(store.snapshot()).drop("report_id")
