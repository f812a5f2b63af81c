import pytest

from ledgerloom.operators import keys
from ledgerloom.plans.repairs import build_typed_items
from tests.support import make_df, get_physical_plan, rows_of


@pytest.mark.parametrize(
    ("broadcast_rows", "hashed_rows", "join"),
    [(1, 1, "BroadcastHashJoin"), (0, 1, "ShuffledHashJoin"), (0, 0, "SortMergeJoin")],
)
def test_uses_hash_join_when_reports_fit_in_memory(
    spark, monkeypatch, broadcast_rows, hashed_rows, join
):
    monkeypatch.setattr(keys, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(keys, "HASHED_ROWS", hashed_rows)
    items_df = make_df(
        spark,
        "report_item",
        [{"id": 1, "report": 7}, {"id": 2, "report": 8}, {"id": 3}],
    )
    reports_df = make_df(spark, "report", [{"id": 7, "year": "2019"}])
    typed_df = build_typed_items({"report_item": items_df, "report": reports_df})
    assert join in get_physical_plan(typed_df)
    assert rows_of(typed_df, "id", "year") == [(1, "2019"), (2, None), (3, None)]
