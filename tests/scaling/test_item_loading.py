import pytest
from pyspark.sql.functions import col

from ledgerloom.feed.cleaning import HEADER_HASH
from ledgerloom.plans.loader import load_rows
from tests.support import make_raw_df, rows_of


def test_load_shuffles_items_once_and_validates_only_headers(
    spark, store, written_plans
):
    rows = [
        {"period_end": None},
        {"market": None},
        {"corp_name": "Beta"},
        {"period_end": ""},
    ]
    items_df = load_rows(store, make_raw_df(spark, *rows))["report_item"]
    assert rows_of(items_df, "id", "row_no", "report") == [
        (1, 1, 1),
        (2, 3, 2),
        (3, 4, 1),
    ]
    plan_after_scan, scan_node, _ = written_plans["report_item"].partition(
        "LocalTableScan"
    )
    assert scan_node and plan_after_scan.count("- Exchange") == 1
    assert "SortMergeJoin" not in plan_after_scan


def test_header_hash_collision_fails_load(spark, store, monkeypatch):
    def with_colliding_hash(raw_df):
        return raw_df.withColumn(HEADER_HASH, col("file_seq"))

    for module in ("feed.cleaning", "plans.normalize"):
        monkeypatch.setattr(f"ledgerloom.{module}.with_head_hash", with_colliding_hash)
    with pytest.raises(Exception, match="cannot tell the heads"):
        load_rows(store, make_raw_df(spark, {}, {"corp_name": "Beta"}))
    assert not store.snapshot().version
