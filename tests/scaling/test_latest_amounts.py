from ledgerloom.streaming.lines import select_coded_lines, latest_amounts
from tests.support import make_raw_df, rows_of


def test_upsert_shuffles_batch_once(spark, store, written_plans):
    table = latest_amounts(store)
    table.upsert(select_coded_lines(make_raw_df(spark, {}, {"amount": "2"})))
    assert rows_of(table.read(), "row_no", "amount") == [(2, 2)]
    assert written_plans[table.name].count("- Exchange") == 1
