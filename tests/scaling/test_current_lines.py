from ledgerloom.plans.current_lines import CURRENT_LINES, merge_delivery
from tests.support import make_raw_df, rows_of


def test_merge_uses_one_join_and_no_sort(spark, store, written_plans):
    beta = {"corp_name": "Beta", "file_seq": 2}
    merge_delivery(
        store,
        make_raw_df(spark, {}, beta, {"corp_name": "Gamma"}),
        lasting_numbers=True,
    )
    redelivered_and_late_df = make_raw_df(
        spark, {"amount": "5"}, beta | {"file_seq": 1, "amount": "6"}
    )
    merged = merge_delivery(store, redelivered_and_late_df, lasting_numbers=True)
    assert rows_of(merged[CURRENT_LINES], "corp_name", "amount", "versions") == [
        ("Alpha", 5, 1),
        ("Beta", 1000, 2),
        ("Gamma", 1000, 1),
    ]
    plan = written_plans[CURRENT_LINES]
    assert plan.count("Join ") == 1 and "Sort" not in plan
