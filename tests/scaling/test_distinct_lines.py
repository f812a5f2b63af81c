from pyspark.sql.functions import spark_partition_id

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.operators import dealing
from ledgerloom.streaming.lines import (
    DISTINCT_LINES,
    LINE_KEY,
    append_new_lines,
    statement_partition,
)
from tests.support import make_raw_df, rows_of

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_deduplicates_and_appends_new_lines_with_one_shuffle(
    spark, store, written_plans
):
    lines_df = accepted_rows(make_raw_df(spark, {}, {}, {"period_end": None})).select(
        *LINE_KEY
    )
    schema = lines_df.withColumn("part", statement_partition()).schema
    store.create_if_absent(DISTINCT_LINES, schema, "part")
    for batch_df in (
        lines_df.limit(0),
        lines_df.filter("period_end IS NULL"),
        lines_df,
    ):
        append_new_lines(store, batch_df)
    assert rows_of(store.snapshot()[DISTINCT_LINES], "period_end") == [
        (None,),
        ("2021-12-31",),
    ]
    plan = written_plans[DISTINCT_LINES]
    assert plan.count("Exchange shufflepartitionid") == 1
    assert "SortMergeJoin" not in plan and "hashpartitioning(corp_name" not in plan


def test_repartition_splits_large_partition_and_colocates_keys(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1000)
    df = spark.range(10_000).selectExpr(
        "id DIV 2 AS key", "IF(id < 1000, 'a', NULL) AS part"
    )
    repartitioned_df = dealing.repartition_for_write(df, "part", ["key"]).withColumn(
        "at", spark_partition_id()
    )
    assignments = set(rows_of(repartitioned_df, "at", "part", "key"))
    assert len(assignments) == 5000
    assert all(
        400 < sum(partition_id == task for partition_id, _, _ in assignments) < 600
        for task in range(10)
    )
    assert len({partition_id for partition_id, part, _ in assignments if part}) == 1
