"""Tests for mapping custom accounts to the chart of accounts."""

import pytest

from ledgerloom.matching.chart import build_chart_of_accounts, harmonize_custom_accounts
from tests.support import make_raw_df, rows_of

CURRENT_ASSETS = ("std_CurrentAssets", "Current assets", "10,000")

# Synthetic balance sheets keyed by ticker. Each line item is (code, label, amount).
BALANCE_SHEETS = {
    "1": [
        CURRENT_ASSETS,
        ("std_Cash", " Cash", "500"),
        ("own_deposit_1", " Rental deposit", "1,000"),
        ("own_other_asset_1", " Other", "10"),
        ("std_Equity", "Equity", "900"),
        ("own_other_equity", " Other", "10"),
    ],
    "2": [
        CURRENT_ASSETS,
        ("std_Cash", " Cash", "500"),
        ("own_deposit_2", " Rental deposits", "1,500"),
        ("own_tiny_deposit", " Rental deposit tax", "1"),
        (None, " Uncoded", None),
    ],
    "3": [
        ("own_current", "1. Current assets", "4,000"),
        ("own_cash", "   C a s h(주3)", "70"),
        ("own_other_asset_3", "   OTHER", None),
    ],
}


@pytest.fixture(scope="module")
def chart(spark):
    rows = [
        {
            "stock_code": f"[{ticker}]",
            "account_code": code,
            "account_name": label,
            "amount": amount,
        }
        for ticker, sheet in BALANCE_SHEETS.items()
        for code, label, amount in sheet
    ]
    accounts_df = build_chart_of_accounts(make_raw_df(spark, *rows))
    return dict(rows_of(accounts_df, "account_code", "chart_account"))


def test_chart_contains_all_custom_accounts(chart):
    codes = [code for sheet in BALANCE_SHEETS.values() for code, _, _ in sheet if code]
    assert set(chart) == {code for code in codes if code.startswith("own_")}


def test_custom_code_maps_to_matching_standard_account(chart):
    assert (chart["own_current"], chart["own_cash"]) == (
        "std_CurrentAssets",
        "std_Cash",
    )


def test_identical_labels_merge_only_under_same_parent(chart):
    assert (
        chart["own_other_asset_1"]
        == chart["own_other_asset_3"]
        != chart["own_other_equity"]
    )


def test_similar_labels_merge_only_with_similar_magnitudes(chart):
    assert chart["own_deposit_1"] == chart["own_deposit_2"] != chart["own_tiny_deposit"]


def test_malformed_hierarchies_yield_one_row_per_account(spark, awkward_dir):
    rows = harmonize_custom_accounts(spark, awkward_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) > 0
    assert all(row.chart_account and row.chart_label for row in rows)
