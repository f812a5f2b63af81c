"""Tests that repairs and merges are idempotent and atomic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, raise_error

from ledgerloom.plans import compaction
from ledgerloom.plans.current_lines import CURRENT_LINES, merge_delivery
from ledgerloom.plans.repairs import (
    RepairFailedError,
    clear_placeholder_amounts,
    delete_repeated_items,
    migrate_items,
    update_where,
)
from ledgerloom.plans.warehouse import create_working_copy
from ledgerloom.quality.accounting import balance_differences
from tests.support import make_raw_df, rows_of


@pytest.fixture
def warehouse(spark, awkward_dir):
    return create_working_copy(spark, awkward_dir, None)


def _collect_snapshot_rows(store) -> dict[str, list[tuple]]:
    return {name: rows_of(df) for name, df in store.snapshot().items()}


@pytest.mark.parametrize(
    "repair",
    [clear_placeholder_amounts, delete_repeated_items, compaction.merge_duplicates],
)
def test_repair_is_idempotent(warehouse, repair):
    original = _collect_snapshot_rows(warehouse)
    repair(warehouse)
    repaired = _collect_snapshot_rows(warehouse)
    version = warehouse.snapshot().version
    repair(warehouse)
    assert _collect_snapshot_rows(warehouse) == repaired != original
    assert warehouse.snapshot().version == version


def test_failed_update_leaves_rows_unchanged(warehouse):
    before = _collect_snapshot_rows(warehouse)
    with pytest.raises(Exception, match="stopped"):
        failing_assignments = {"amount": raise_error("stopped")}
        update_where(warehouse, "report_item", expr("id = 600"), failing_assignments)
    assert _collect_snapshot_rows(warehouse) == before


def test_merge_violating_referential_integrity_is_not_committed(warehouse, monkeypatch):
    version = warehouse.snapshot().version
    monkeypatch.setattr(compaction, "_repointed", lambda df, **id_mappings: df)
    with pytest.raises(RepairFailedError):
        compaction.merge_duplicates(warehouse)
    assert warehouse.snapshot().version == version


def test_migration_partitions_items_by_year_and_preserves_results(warehouse):
    before = warehouse.snapshot()
    after = migrate_items(before, warehouse)
    assert (
        sum(folder.endswith("/year=2019") for folder in after.folders("report_item"))
        == 1
    )
    expected_df, actual_df = (
        balance_differences(tables["report_item"]) for tables in (before, after)
    )
    assert rows_of(actual_df) == rows_of(expected_df)


@pytest.mark.parametrize("deliveries", [[{1, 2}, {3}, {3}], [{3}, {2}, {1, 3}]])
def test_merge_keeps_latest_version_regardless_of_delivery_order(
    spark, store, deliveries
):
    restatement = {"file_seq": 3, "received_at": datetime(2023, 1, 1), "amount": "5"}
    other_year = {"file_seq": 2, "source_file": "2020.txt"}
    raw_df = make_raw_df(
        spark,
        {},
        {"account_code": "dropped"},
        {"corp_name": "Beta"},
        other_year,
        restatement,
        restatement,
    )
    for file_seqs in deliveries:
        merged = merge_delivery(store, raw_df.filter(col("file_seq").isin(file_seqs)))
    assert rows_of(merged[CURRENT_LINES], "row_no", "amount", "versions") == [
        (3, 1000, 1),
        (4, 1000, 1),
        (5, 5, 2),
        (6, 5, 2),
    ]
