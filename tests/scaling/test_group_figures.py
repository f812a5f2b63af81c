from ledgerloom.analytics.ratios import consolidated_vs_separate
from ledgerloom.portable_sql import portable_sql
from tests.support import diff_tables, get_physical_plan, run_sql


def test_scope_comparison_parallelism_scales_with_item_count(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("ledgerloom.operators.dealing.ROWS_PER_TASK", 50)
    monkeypatch.setattr("ledgerloom.operators.keys.BROADCAST_ROWS", 0)
    comparison_df = consolidated_vs_separate(spark, awkward_dir)
    plan = get_physical_plan(comparison_df)
    assert "ShuffledHashJoin [report#" in plan
    assert plan.count("Exchange hashpartitioning(corporation") == 1
    assert comparison_df.rdd.getNumPartitions() > 10
    expected = run_sql(portable_sql("consolidated_vs_separate"), awkward_dir)
    assert diff_tables(comparison_df.toArrow(), expected) == ""
