"""Test the sort order, options and query plans of the reports."""

import re

import pytest

from ledgerloom.analytics.figures import pivot_annual_figures
from ledgerloom.feed.cleaning import accepted_rows, clean_rows
from ledgerloom.reports import statements
from ledgerloom.reports.accounts import preview_relabelling
from ledgerloom.reports.adhoc import warehouse_sql
from ledgerloom.reports.companies import companies_by_sector
from ledgerloom.sources.tables import open_tables, read_filing_rows
from tests.support import configured, rows_of, sample_dir


def _get_query_plan(df, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [statements.company_statements, statements.all_company_statements]
)
def test_lines_are_sorted_by_date_with_nulls_first(spark, awkward_dir, job):
    dates = [row.date for row in job(spark, awkward_dir).collect()]
    assert dates[0] is None
    assert dates == sorted(dates, key=lambda date: date or "")


def test_sector_report_sorts_by_code_point_and_supports_korean_headings(
    spark, awkward_dir
):
    report_df = companies_by_sector(spark, awkward_dir, korean_headings=True)
    sectors = [row[0] for row in report_df.collect()]
    assert report_df.columns == ["업종", "회사"]
    assert sectors == sorted(sectors)


def test_company_statements_are_unchanged_when_prefetch_limit_is_exceeded(
    spark, awkward_dir, monkeypatch
):
    expected = rows_of(statements.company_statements(spark, awkward_dir))
    monkeypatch.setattr(statements, "MAX_PREFETCHED_HEADERS", 1)
    assert rows_of(statements.company_statements(spark, awkward_dir)) == expected


@pytest.mark.parametrize("name", ["stock_code", "STOCK_CODE", "StockCode"])
def test_sql_accepts_table_name_case_variants(spark, awkward_dir, name):
    assert rows_of(
        warehouse_sql(spark, awkward_dir, f"SELECT count(*) FROM {name}")
    ) == [(12,)]


def test_null_replacement_clears_label(spark, awkward_dir):
    preview_df = preview_relabelling(spark, awkward_dir, "nan", None)
    assert rows_of(preview_df, "account_name", "new_name") == [("nan", None)]


def test_company_report_id_filter_is_pushed_down_to_item_scan(spark, capsys):
    plan = _get_query_plan(
        statements.company_statements(spark, sample_dir("sf0.001")), capsys
    )
    assert re.search(r"PushedFilters: .*In\(report, ", plan)


def test_annual_figures_push_down_filters_and_prune_columns(spark, capsys):
    revenue_df = pivot_annual_figures(
        open_tables(spark, sample_dir("sf0.001")), revenue="std_Revenue"
    )
    plan = _get_query_plan(revenue_df, capsys)
    assert "EqualTo(currency,KRW)" in plan
    assert "EqualTo(account_code,std_Revenue)" in plan
    assert "account_name" not in plan


@pytest.mark.parametrize("clean", [clean_rows, accepted_rows])
def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, capsys, clean):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = _get_query_plan(
            clean(read_filing_rows(spark, sample_dir("sf0.001"))), capsys, "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
