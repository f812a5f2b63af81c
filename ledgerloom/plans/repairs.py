"""Table repairs. Each writes new files and commits at the end, so a failure causes no data loss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from ledgerloom.functions.text import PLACEHOLDER, nullify_placeholder
from ledgerloom.jobs import job
from ledgerloom.operators.keys import with_hash_join_hint, join_on, select_for_join
from ledgerloom.plans.warehouse import create_working_copy
from ledgerloom.schemas import WAREHOUSE_SCHEMAS
from ledgerloom.session import run_concurrently
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.store import Snapshot, TableStore
from ledgerloom.sources.tables import (
    Tables,
    has_text_amounts,
    open_tables,
    with_typed_amounts,
)

_ITEM_TEXT_COLUMNS = ("currency", "account_code", "account_name")


class RepairFailedError(RuntimeError):
    """Raised when a repair fails validation. The warehouse is left unchanged."""


def update_where(
    store: TableStore,
    table_name: str,
    condition: Column,
    assignments: Mapping[str, Column],
) -> Snapshot:
    """Update columns in the rows of a stored table that match ``condition``, like SQL ``UPDATE``."""
    txn = store.begin()
    table = txn[table_name]
    if table.filter(condition).isEmpty():
        return store.snapshot()
    column_types = dict(table.dtypes)
    updated_columns = {
        column: when(condition, value.cast(column_types[column])).otherwise(col(column))
        for column, value in assignments.items()
    }
    txn.replace(table_name, table.withColumns(updated_columns))
    return txn.commit()


def clear_placeholder_amounts(store: TableStore) -> Snapshot:
    """Replace amounts that are exactly ``nan`` with null. No-op if amounts are already typed."""
    snapshot = store.snapshot()
    if not has_text_amounts(snapshot["report_item"]):
        return snapshot
    is_placeholder = col("amount") == PLACEHOLDER
    return update_where(store, "report_item", is_placeholder, {"amount": lit(None)})


def repeated_items(items: DataFrame) -> DataFrame:
    """Return exact duplicate items within each report, with the first item's id as ``kept_id``."""
    line_columns = [
        name
        for name in (*_ITEM_TEXT_COLUMNS, "amount", "amount_raw")
        if name in items.columns
    ]
    dedup_key = ["report", *line_columns]
    items_with_report = items.filter(col("report").isNotNull()).select("id", *dedup_key)
    duplicate_groups = (
        items_with_report.groupBy(*dedup_key)
        .agg(F.min("id").alias("kept_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = join_on(items_with_report, duplicate_groups, dedup_key).filter(
        col("id") != col("kept_id")
    )
    return duplicates.select("id", "report", "kept_id")


def delete_repeated_items(store: TableStore) -> DataFrame:
    """Delete and return the duplicates found by :func:`repeated_items`."""
    txn = store.begin()
    items = txn["report_item"]
    duplicates = materialize(repeated_items(items))
    if duplicate_count := duplicates.count():
        txn.replace("report_item", items.join(duplicates, "id", "left_anti"))
        _check_row_count(txn["report_item"], items.count() - duplicate_count)
        txn.commit()
    return duplicates


def build_typed_items(tables: Tables) -> DataFrame:
    """Convert line items to the current schema, with typed amounts, nulls and the report's year."""
    items = with_typed_amounts(tables["report_item"]).drop("year")
    items = items.withColumns(
        {name: nullify_placeholder(col(name)) for name in _ITEM_TEXT_COLUMNS}
    )
    report_years = select_for_join(tables["report"], "report", "year")
    items_with_year = items.join(
        with_hash_join_hint(report_years, report_years.count()), "report", "left"
    )
    return items_with_year.to(WAREHOUSE_SCHEMAS["report_item"])


def migrate_items(source: Tables, store: TableStore) -> Snapshot:
    """Overwrite the store's items with :func:`build_typed_items` output, partitioned by year.

    Pass the store's own snapshot as ``source`` to migrate it in place.
    """
    txn = store.begin()
    txn.replace("report_item", build_typed_items(source), partition_by="year")
    _check_row_count(txn["report_item"], source["report_item"].count())
    return txn.commit()


def merge_small_files(store: TableStore) -> Snapshot:
    """Compact every table fragmented by multiple writes, such as from a long-running stream."""
    txn = store.begin()
    run_concurrently(store.spark, txn.consolidate, txn)
    return txn.commit()


def _check_row_count(df: DataFrame, expected: int) -> None:
    if (actual := df.count()) != expected:
        raise RepairFailedError(f"wrote {actual} items instead of {expected}")


@job
def repair_missing_amounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``nan`` placeholder amounts with null in a copy of the line items."""
    store = create_working_copy(spark, data_dir, target, ["report_item"])
    return clear_placeholder_amounts(store)["report_item"]


@job
def remove_reloaded_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete duplicates caused by reloaded or reissued files from a copy of the line items."""
    return delete_repeated_items(
        create_working_copy(spark, data_dir, target, ["report_item"])
    )


@job
def migrate_legacy_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Migrate legacy line items to a typed table with exact amounts and nulls for placeholders."""
    items = migrate_items(open_tables(spark, data_dir), TableStore(spark, target))[
        "report_item"
    ]
    return items.select(
        "id", "report", "year", *_ITEM_TEXT_COLUMNS, "amount", "amount_raw"
    )


@job
def update_rows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = "report",
    column: str = "date",
    value: str = "NULL",
    where: str = "date = 'nan'",
) -> DataFrame:
    """Update a column in a copy of a table using SQL expressions.

    By default, sets ``nan`` report dates to null.
    """
    store = create_working_copy(spark, data_dir, target, [table])
    return update_where(store, table, expr(where), {column: expr(value)})[table]
