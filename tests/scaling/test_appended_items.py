from ledgerloom.plans.dimensions import fact_report_item
from ledgerloom.portable_sql import portable_sql
from tests.support import diff_tables, run_sql


def test_multi_task_item_append_shuffles_once(
    spark, awkward_dir, monkeypatch, written_plans
):
    monkeypatch.setattr("ledgerloom.operators.dealing.ROWS_PER_TASK", 100)
    appended = fact_report_item(spark, awkward_dir).toArrow()
    assert (
        diff_tables(appended, run_sql(portable_sql("fact_report_item"), awkward_dir))
        == ""
    )
    plan_after_scan = written_plans["report_item"].partition("FileScan")[0]
    assert plan_after_scan.count("- Exchange") == 1
    assert "SortMergeJoin" not in plan_after_scan
