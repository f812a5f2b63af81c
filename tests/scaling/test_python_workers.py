from ledgerloom.llm.line_dedup import LineRules, drop_shared_lines
from tests.support import get_physical_plan, rows_of


def test_drop_shared_lines_uses_one_python_worker_per_task(spark):
    texts = [(1, "menu\nfirst"), (2, "menu"), (3, "other")]
    documents_df = spark.createDataFrame(texts, "doc_id long, text string")
    deduplicated_df = drop_shared_lines(documents_df, LineRules(min_documents=2))
    assert get_physical_plan(deduplicated_df).count("ArrowEvalPython") == 1
    assert rows_of(deduplicated_df) == [(1, "first"), (3, "other")]
