"""Jobs that load all warehouse tables and report on the stored results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    try_sum,
)

from ledgerloom.functions.periods import year_of_file
from ledgerloom.jobs import job
from ledgerloom.plans.loader import Load, LoadRefused, load_files, load_rows
from ledgerloom.plans.warehouse import LOAD_LOG, reset, table_sizes, create_working_copy
from ledgerloom.reports.contents import items_with_lineage, report_totals
from ledgerloom.reports.statements import statement_history
from ledgerloom.sources.archive import open_archive
from ledgerloom.sources.store import TableStore, create_empty_store
from ledgerloom.sources.tables import read_filing_rows

# Changes in equity, notes, and consolidated changes in equity: not part of the default load.
EQUITY_FOLDERS = ("자본변동표", "주석", "자본변동표-연결")


@job
def load_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load an archive into a warehouse and return each item joined to the rows it references."""
    snapshot = load_files(TableStore(spark, target), open_archive(spark, data_dir))
    return items_with_lineage(snapshot)


@job
def load_and_show_statements(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load an archive and return each listed company's stored statement lines by date."""
    return statement_history(
        load_files(TableStore(spark, target), open_archive(spark, data_dir))
    )


@job
def load_selected_statements(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folders: Sequence[str] = EQUITY_FOLDERS,
) -> DataFrame:
    """Load ``folders`` instead of the eight default folders and return item totals per report."""
    snapshot = load_files(
        TableStore(spark, target), open_archive(spark, data_dir, folders)
    )
    return report_totals(snapshot).drop("files")


@job
def validate_before_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load an archive only if every record is valid, and return a per-file summary."""
    archive = open_archive(spark, data_dir)
    summary_columns = (
        "source_file",
        "year",
        "records",
        "accepted",
        "rejected",
        "first_rejected_row",
    )
    try:
        snapshot = load_files(TableStore(spark, target), archive, strict=True)
    except LoadRefused as error:
        return error.files.select(
            *summary_columns, lit(0).cast("bigint").alias("items_stored")
        )
    item_counts = (
        snapshot["report_item"]
        .groupBy("source_file")
        .agg(count("*").alias("items_stored"))
    )
    files = snapshot[LOAD_LOG].select(*summary_columns)
    return files.join(item_counts, "source_file", "left").fillna(0, "items_stored")


@job
def load_increment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally load filings into a copy of the warehouse and count the inserts per table.

    The load runs twice to show that it is idempotent: the second run finds every file in the load
    log and must insert nothing.
    """
    store = create_working_copy(spark, data_dir, target)
    raw_df = read_filing_rows(spark, data_dir)
    sizes = table_sizes(
        start=store.snapshot(),
        first=load_rows(store, raw_df),
        second=load_rows(store, raw_df),
    )
    run_stats = [
        struct(
            lit(run).alias("run"),
            "table_name",
            col(f"rows_{before}").alias("rows_before"),
            (col(f"rows_{after}") - col(f"rows_{before}")).alias("rows_inserted"),
            col(f"rows_{after}").alias("rows_after"),
            col(f"max_id_{after}").alias("max_id"),
        )
        for run, before, after in [(1, "start", "first"), (2, "first", "second")]
    ]
    return sizes.select(inline(array(*run_stats)))


@job
def reset_and_reload(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    delete_all_records: bool = True,
) -> DataFrame:
    """Truncate a copy of the warehouse, reload the archive, and return row counts for each step.

    If ``delete_all_records`` is false, nothing is deleted and the archive is loaded incrementally.
    """
    store = create_working_copy(spark, data_dir, target)
    before = store.snapshot()
    after_reset = reset(store) if delete_all_records else before
    after_load = load_files(store, open_archive(spark, data_dir))
    sizes = table_sizes(before=before, after_reset=after_reset, after_load=after_load)
    return sizes.select(
        "table_name", "rows_before", "rows_after_reset", "rows_after_load"
    )


@job
def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    from_year: str = "2022",
) -> DataFrame:
    """Simulate recovery from a failed load to show that each file is stored exactly once.

    Files before ``from_year`` are loaded first. A load of the remaining files writes companies and
    reports but no items, and is never committed. The next load starts from the committed state.
    """
    store = create_empty_store(spark, target)
    raw_df = read_filing_rows(spark, data_dir)
    first_snapshot = load_rows(
        store, raw_df.filter(year_of_file(col("source_file")) < from_year)
    )
    interrupted_load = Load(store.begin(), raw_df)
    interrupted_load.write(
        ["market", "sector", "report_type", "corporation", "report", LOAD_LOG]
    )
    final_snapshot = load_rows(store, raw_df)

    items_by_file = final_snapshot["report_item"].groupBy("source_file", "year")
    totals = items_by_file.agg(
        count("*").alias("items"),
        count_distinct("report").alias("reports"),
        try_sum("amount").alias("amount_sum"),
    )
    in_first_run = (col("load_id") == first_snapshot.version).alias("in_first_run")
    logged_files = final_snapshot[LOAD_LOG].select("source_file", in_first_run)
    return totals.join(logged_files, "source_file").select(
        "source_file", "year", "in_first_run", "items", "reports", "amount_sum"
    )
