from ledgerloom.feed.history import find_restatements
from tests.support import get_physical_plan, make_raw_df, rows_of


def test_find_restatements_avoids_sort_merge_join(spark):
    restatements_df = find_restatements(
        make_raw_df(spark, {}, {"file_seq": 2, "amount": "5"})
    )
    assert "SortMergeJoin" not in get_physical_plan(restatements_df)
    assert rows_of(restatements_df, "old_amount", "new_amount") == [(1000, 5)]
