"""Tests that approximate aggregates stay within their error bounds."""

from collections import defaultdict

import pytest

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.feed.profiles import (
    PERCENTILES,
    approx_amount_quantiles,
    approx_column_cardinality,
    estimate_cardinalities,
)
from ledgerloom.schemas import CELL_COLUMNS
from ledgerloom.sources.tables import read_filing_rows
from tests.support import make_raw_df, rows_of, sample_dir


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def test_cardinality_estimates_are_within_three_percent(spark, data_dir):
    values = defaultdict(list)
    for row in read_filing_rows(spark, data_dir).toArrow().to_pylist():
        for column in CELL_COLUMNS:
            for period in ("all", str(row["received_at"].year)):
                values[column, period] += [] if row[column] is None else [row[column]]

    estimates = rows_of(approx_column_cardinality(spark, data_dir))
    assert [estimate[:2] for estimate in estimates] == sorted(values)
    for column, period, non_null_count, distinct_estimate in estimates:
        assert non_null_count == len(values[column, period])
        assert distinct_estimate == pytest.approx(
            len(set(values[column, period])), rel=0.03
        )


def test_empty_or_all_null_column_has_zero_cardinality(spark):
    for raw_df in (make_raw_df(spark), make_raw_df(spark, {"amount": None})):
        estimates_df = estimate_cardinalities(raw_df).filter("column_name = 'amount'")
        assert set(rows_of(estimates_df, "non_null_rows", "distinct_estimate")) == {
            (0, 0)
        }


def test_percentile_rank_error_is_within_half_a_point(spark, data_dir):
    groups = defaultdict(list)
    for row in accepted_rows(read_filing_rows(spark, data_dir)).toArrow().to_pylist():
        if row["amount"] is not None and (row["account_code"] or "").startswith("std_"):
            groups[row["account_code"], row["currency"]].append(float(row["amount"]))

    estimates = approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups) * len(PERCENTILES)
    for code, currency, percentile, count, estimate in estimates:
        amounts = groups[code, currency]
        assert count == len(amounts)
        assert estimate in amounts
        assert (
            100 * sum(amount < estimate for amount in amounts) / count
            <= percentile + 0.5
        )
        assert (
            100 * sum(amount <= estimate for amount in amounts) / count
            >= percentile - 0.5
        )
