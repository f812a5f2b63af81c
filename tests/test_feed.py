"""Example-based tests for the most error-prone feed transformations."""

from datetime import date, datetime

from ledgerloom.feed.history import (
    assets_as_known,
    build_listing_history,
    find_restatements,
)
from ledgerloom.feed.outlines import derive_subtotals
from ledgerloom.quality.files import find_duplicate_files
from tests.support import make_raw_df, rows_of


def test_missing_subtotals_roll_up_unless_a_child_amount_is_unknown(spark):
    outline = [
        ("Heading", None),
        (" Assets", None),
        ("  Current", None),
        ("   Cash", "1"),
        ("   Stock", "2"),
        ("    Unexplained detail", None),
        ("  Land", "4"),
        (" Liabilities", None),
        ("  Loans", "8"),
        ("  Unknown", None),
    ]
    raw_df = make_raw_df(
        spark, *({"account_name": name, "amount": amount} for name, amount in outline)
    )
    subtotals_df = derive_subtotals(raw_df)
    assert rows_of(subtotals_df, "row_no", "derived_amount", "levels") == [
        (2, 7, 2),
        (3, 3, 1),
    ]


def test_restatements_compare_consecutive_versions(spark):
    versions = [
        {"a": "1,000", "b": "1"},
        {"a": "1000.0", "c": "2"},
        {"a": "5", "c": "2"},
    ]
    rows = [
        {"file_seq": file_seq, "account_code": code, "amount": amount}
        for file_seq, version in enumerate(versions)
        for code, amount in version.items()
    ]
    changes_df = find_restatements(make_raw_df(spark, *rows))
    assert rows_of(changes_df, "version_no", "account_code", "change") == [
        (2, "b", "removed"),
        (2, "c", "added"),
        (3, "a", "changed"),
    ]


def test_reverting_to_previous_name_starts_new_validity_interval(spark):
    names_by_year = {2018: "Alpha", 2019: "Alpha", 2020: "Beta", 2021: "Alpha"}
    rows = (
        {"period_end": f"{year}-12-31", "corp_name": name}
        for year, name in names_by_year.items()
    )
    history_df = build_listing_history(make_raw_df(spark, *rows))
    assert rows_of(
        history_df.selectExpr("year(valid_from)", "year(valid_to)", "corp_name")
    ) == [
        (2018, 2020, "Alpha"),
        (2020, 2021, "Beta"),
        (2021, None, "Alpha"),
    ]


def test_late_arriving_filing_does_not_override_newer_period(spark):
    raw_df = make_raw_df(
        spark,
        {
            "period_end": "2021-03-31",
            "received_at": datetime(2021, 9, 30, 23, 59),
            "amount": "2",
        },
        {
            "period_end": "2020-12-31",
            "received_at": datetime(2021, 10, 1),
            "amount": "1",
        },
    )
    assets_df = assets_as_known(raw_df, 2021, 2021)
    assert rows_of(assets_df, "as_of", "assets") == [
        (date(2021, 9, 30), 2),
        (date(2021, 12, 31), 2),
    ]


def test_files_with_same_value_in_different_columns_are_not_duplicates(spark):
    original = {"currency": "x", "account_code": None}
    swapped = {"currency": None, "account_code": "x"}
    rows = (
        cells | {"file_seq": file_seq}
        for file_seq, cells in enumerate([original, swapped, original])
    )
    assert rows_of(find_duplicate_files(make_raw_df(spark, *rows))) == [(2, 0, 1)]
