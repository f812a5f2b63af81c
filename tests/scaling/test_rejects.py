from ledgerloom.feed.cleaning import (
    get_all_headers,
    rejected_rows,
    rejected_rows_from_headers,
)
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import read_filing_rows
from tests.support import get_physical_plan, rows_of


def test_finds_rejected_rows_by_header_without_validating_every_row(spark, awkward_dir):
    raw_df = read_filing_rows(spark, awkward_dir)
    rejected_df = rejected_rows_from_headers(
        raw_df, materialize(get_all_headers(raw_df))
    )
    after_join, _, before_join = get_physical_plan(rejected_df).partition(
        "BroadcastHashJoin"
    )
    assert "RLIKE" in after_join and before_join and "RLIKE" not in before_join
    assert rows_of(rejected_df) == rows_of(rejected_rows(raw_df)) != []
