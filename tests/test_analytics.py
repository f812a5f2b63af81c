"""Test the analytics jobs against hand-calculated results for four synthetic companies."""

from datetime import datetime

import pytest
from pytest import approx

from ledgerloom.analytics.ratios import financial_ratios
from ledgerloom.analytics.sectors import market_sector_totals, sector_leaders
from ledgerloom.analytics.trends import account_growth, quarterly_flows
from ledgerloom.functions.periods import REPORT_KINDS
from ledgerloom.matching.names import renamed_companies
from ledgerloom.quality.accounting import cash_roll_forward
from ledgerloom.quality.fiscal_calendar import filing_delays
from tests.support import filings, rows_of, write_tables

# Company, year, quarter and amounts. Alpha skipped 2017, and Beta filed 2019 twice.
REPORTS = [
    (1, 2016, 4, {"Revenue": 50}),
    (1, 2018, 1, {"Revenue": 90}),
    (
        1,
        2018,
        4,
        {
            "Revenue": 400,
            "NetIncome": -40,
            "Assets": 500,
            "Equity": 100,
            "CashAtEnd": 30,
        },
    ),
    (1, 2019, 1, {"Revenue": 120}),
    (1, 2019, 2, {"Revenue": 250}),
    (1, 2019, 4, {"Revenue": 600, "OperatingIncome": 90, "NetIncome": -30}),
    (1, 2019, 4, {"Assets": 800, "Liabilities": 600, "Equity": 200}),
    (1, 2019, 4, {"CurrentAssets": 300, "CurrentLiabilities": 0}),
    (1, 2019, 4, {"CashAtStart": 32, "NetCashChange": 10, "CashAtEnd": 45}),
    (
        1,
        2019,
        4,
        {"OperatingCashFlow": 50, "InvestingCashFlow": -35, "FinancingCashFlow": -5},
    ),
    (2, 2019, 4, {"Revenue": 200}),
    (2, 2019, 4, {"Revenue": 999}),
    (3, 2019, 4, {"Revenue": 70}),
    (4, 2019, 4, {"Revenue": 200}),
]


def _make_table_rows(columns: str, rows: list[tuple]) -> list[dict]:
    return [
        dict(zip(["id", *columns.split()], (n, *row)))
        for n, row in enumerate(rows, start=1)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    headers = [
        (company, str(year), REPORT_KINDS[quarter - 1], 1)
        for company, year, quarter, _ in REPORTS
    ]
    items = [
        (report_id, "KRW", f"std_{account}", str(amount))
        for report_id, (*_, amounts) in enumerate(REPORTS, start=1)
        for account, amount in amounts.items()
    ]
    tickers = [("000100", 1, 1), ("000101", 2, 1), ("000200", 2, 2), ("000300", 1, 3)]
    return write_tables(
        tmp_path_factory.mktemp("companies"),
        market=_make_table_rows("name", [("MAIN",), ("GROWTH",)]),
        sector=_make_table_rows("code name", [(11, "Steel"), (22, "Pharma")]),
        report_type=_make_table_rows("name", [("재무상태표",)]),
        corporation=_make_table_rows(
            "name sector", [("Alpha", 1), ("Beta", 1), ("Gamma", 2), ("Beta2", 1)]
        ),
        stock_code=_make_table_rows("code market corporation", tickers),
        report=_make_table_rows("corporation year quarter report_type", headers),
        report_item=_make_table_rows("report currency account_code amount", items),
        filing_rows=filings(
            {},
            {"file_seq": 2, "received_at": datetime(2023, 1, 1)},
            {"period_end": "2021-09-30"},
            {"period_end": "unknown"},
            *[
                {
                    "corp_name": "Beta2",
                    "stock_code": "[000200]",
                    "period_end": "2021-11-01",
                }
            ]
            * 2,
        ),
    )


def test_ratios_require_positive_denominator_and_prior_year_equity(spark, data_dir):
    assert rows_of(financial_ratios(spark, data_dir)) == [
        (1, "2018", "separate", None, -0.1, None, None, None),
        (1, "2019", "separate", 0.15, -0.05, 3.0, None, -0.2),
    ]


def test_derives_quarterly_and_ttm_amounts_from_ytd(spark, data_dir):
    flows_df = quarterly_flows(spark, data_dir).filter(
        "corporation = 1 AND year = '2019'"
    )
    revenue_df = flows_df.filter("account_code = 'std_Revenue'")
    assert rows_of(revenue_df, "quarter_no", "quarter_amount", "trailing_amount") == [
        (1, 120, 430),
        (2, 130, None),
        (4, None, 600),
    ]


def test_growth_is_positive_for_reduced_loss_and_requires_consecutive_years(
    spark, data_dir
):
    growth_df = account_growth(spark, data_dir).dropna(subset="previous_amount")
    assert rows_of(growth_df, "year", "quarter_no", "account_code", "growth") == [
        ("2019", 1, "std_Revenue", approx(1 / 3)),
        ("2019", 4, "std_Assets", 0.6),
        ("2019", 4, "std_CashAtEnd", 0.5),
        ("2019", 4, "std_Equity", 1.0),
        ("2019", 4, "std_NetIncome", 0.25),
        ("2019", 4, "std_Revenue", 0.5),
    ]


def test_sector_leaders_break_ties_by_id_and_report_concentration(spark, data_dir):
    leaders_df = sector_leaders(spark, data_dir).filter("year = '2019'")
    assert rows_of(
        leaders_df, "sector_code", "position", "corp_name", "share", "concentration"
    ) == [
        (11, 1, "Alpha", 0.6, approx(0.44)),
        (11, 2, "Beta", 0.2, approx(0.44)),
        (11, 3, "Beta2", 0.2, approx(0.44)),
        (22, 1, "Gamma", 1.0, 1.0),
    ]


def test_totals_count_multi_ticker_companies_once_and_exclude_those_without_ticker(
    spark, data_dir
):
    totals_df = market_sector_totals(spark, data_dir).filter("year = '2019'")
    assert rows_of(totals_df.drop("year")) == [
        ("market", "GROWTH", None, 1, 200),
        ("market", "MAIN", None, 2, 670),
        ("market_sector", "GROWTH", 11, 1, 200),
        ("market_sector", "MAIN", 11, 1, 600),
        ("market_sector", "MAIN", 22, 1, 70),
        ("sector", None, 11, 2, 800),
        ("sector", None, 22, 1, 70),
        ("total", None, None, 3, 870),
    ]


def test_cash_roll_forward_reports_reconciliation_gaps(spark, data_dir):
    cash_df = cash_roll_forward(spark, data_dir)
    assert rows_of(cash_df, "year", "opening_gap", "activity_gap", "closing_gap") == [
        ("2018", None, None, None),
        ("2019", 2, 0, 3),
    ]


def test_filing_delays_use_first_receipt_and_treat_120_days_as_on_time(spark, data_dir):
    assert rows_of(filing_delays(spark, data_dir)) == [
        ("Alpha", 3, 1, 1, (60 + 152) / 2, 152),
        ("Beta2", 1, 0, 0, 120.0, 120),
    ]


def test_matches_company_without_ticker_to_former_name(spark, data_dir):
    assert rows_of(renamed_companies(spark, data_dir)) == [
        (4, "Beta2", "000200", 2, "Beta", 2)
    ]
