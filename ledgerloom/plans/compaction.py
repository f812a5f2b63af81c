"""Deduplicate the statement types, companies and reports left by the legacy loader."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from ledgerloom.jobs import job
from ledgerloom.operators.keys import with_group_aggregates
from ledgerloom.plans.repairs import RepairFailedError
from ledgerloom.plans.warehouse import create_working_copy
from ledgerloom.quality.constraints import find_dangling_references
from ledgerloom.schemas import REPORT_KEY
from ledgerloom.session import run_concurrently
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.store import TableStore


def merge_duplicates(store: TableStore) -> DataFrame:
    """Keep the lowest id for each natural key and remap all foreign keys to it.

    Types and companies with a null name are never merged. Reports are merged last, because merging
    their companies and types can create new duplicates. Returns the ``id`` and ``survivor`` id of
    each removed report.
    """
    snapshot, txn = store.snapshot(), store.begin()
    has_name = col("name").isNotNull()
    type_id_map = _map_duplicates_to_survivors(
        snapshot["report_type"].filter(has_name), ["name"]
    )
    company_id_map = _map_duplicates_to_survivors(
        snapshot["corporation"].filter(has_name), ["name", "sector"]
    )
    reports = _repointed(
        snapshot["report"], report_type=type_id_map, corporation=company_id_map
    )
    report_id_map = _map_duplicates_to_survivors(reports, REPORT_KEY)
    if all(id_map.isEmpty() for id_map in (type_id_map, company_id_map, report_id_map)):
        return report_id_map

    compacted = {
        "report_type": snapshot["report_type"].join(type_id_map, "id", "left_anti"),
        "corporation": snapshot["corporation"].join(company_id_map, "id", "left_anti"),
        "report": reports.join(report_id_map, "id", "left_anti"),
        "stock_code": _repointed(snapshot["stock_code"], corporation=company_id_map),
    }
    if not report_id_map.isEmpty():
        compacted["report_item"] = _repointed(
            snapshot["report_item"], report=report_id_map
        )
    run_concurrently(
        store.spark, lambda name: txn.replace(name, compacted[name]), compacted
    )
    if (
        not find_dangling_references(txn)
        .subtract(find_dangling_references(snapshot))
        .isEmpty()
    ):
        raise RepairFailedError("merging duplicates would leave references dangling")
    txn.commit()
    return report_id_map


def _map_duplicates_to_survivors(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Map each duplicate row's ``id`` to its ``survivor``, the lowest id with the same key."""
    with_survivor = with_group_aggregates(df, key, survivor=F.min("id"))
    return materialize(
        with_survivor.filter(col("id") != col("survivor")).select("id", "survivor")
    )


def _repointed(df: DataFrame, **id_maps: DataFrame) -> DataFrame:
    remapped = df
    for column, id_map in id_maps.items():
        remapped = remapped.join(id_map.withColumnRenamed("id", column), column, "left")
        remapped = remapped.withColumn(column, coalesce("survivor", column)).drop(
            "survivor"
        )
    return remapped.select(*df.columns)


@job
def compact_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge duplicates in a copy of the warehouse and return the remaining reports."""
    table_names = ("report_type", "corporation", "stock_code", "report", "report_item")
    store = create_working_copy(spark, data_dir, target, table_names)
    report_id_map = merge_duplicates(store)
    tables = store.snapshot()
    merge_counts = report_id_map.groupBy(col("survivor").alias("id")).agg(
        (count("*") + 1).alias("merged_reports")
    )
    item_counts = tables["report_item"].groupBy(col("report").alias("id")).count()
    return (
        tables["report"]
        .select("id", *REPORT_KEY)
        .join(merge_counts, "id", "left")
        .join(item_counts.withColumnRenamed("count", "items"), "id", "left")
        .fillna({"merged_reports": 1, "items": 0})
    )
