"""Test the models on held-out data and on synthetic companies with known expected results."""

import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.models.account_codes import (
    compute_votes,
    predict_account_codes,
    predict_codes,
    train_code_model,
)
from ledgerloom.models.anomalies import anomalous_statements, score_report_anomalies
from ledgerloom.models.features import compute_asset_ratios
from ledgerloom.models.losses import predict_loss_risk, predict_next_year_loss
from ledgerloom.models.peers import (
    CLUSTER_FEATURE_ACCOUNTS,
    cluster_financial_peers,
    predict_sectors,
    peer_clusters,
    predict_sector,
)
from ledgerloom.models.revenue import forecast_annual_revenue, forecast_revenue
from ledgerloom.sources.tables import open_tables
from tests.support import make_df, rows_of, sample_dir

HALF = "반기보고서"
ANNUAL = "사업보고서"


@pytest.fixture(scope="module")
def sample(spark):
    return open_tables(spark, sample_dir("sf0.01"))


def _build_warehouse(spark, reports: list[tuple[int, int, str, dict]]):
    """Build single-sector tables from (company, year, report period, amounts by account) tuples."""
    rows_by_table = {
        "sector": [{"id": 1, "code": 11}],
        "report_type": [{"id": 1, "name": "재무상태표"}],
        "corporation": [
            {"id": n, "sector": 1} for n in {report[0] for report in reports}
        ],
        "report": [
            {
                "id": i,
                "corporation": company,
                "year": str(year),
                "quarter": period,
                "report_type": 1,
            }
            for i, (company, year, period, _) in enumerate(reports)
        ],
    }
    items = [
        (i, *item) for i, report in enumerate(reports) for item in report[3].items()
    ]
    rows_by_table["report_item"] = [
        {
            "id": i,
            "report": report_id,
            "currency": "KRW",
            "account_code": f"std_{name}",
            "amount": str(amount),
        }
        for i, (report_id, name, amount) in enumerate(items)
    ]
    return {name: make_df(spark, name, rows) for name, rows in rows_by_table.items()}


def _exclude_reports(tables, condition: str):
    return {**tables, "report": tables["report"].filter(f"NOT ({condition})")}


def test_sector_prediction_beats_majority_class_baseline(sample):
    rows = predict_sectors(sample, 2019).collect()
    majority_count = max(Counter(row.sector_code for row in rows).values())
    correct_count = sum(row.sector_code == row.predicted_sector_code for row in rows)
    assert len(rows) >= 40
    assert (correct_count - majority_count) / len(rows) >= 0.4


def test_sector_training_excludes_prediction_year(spark):
    low_debt = {"Assets": 10, "Liabilities": 1}
    high_debt = {"Assets": 10, "Liabilities": 9}
    reports = [
        (1, 2018, ANNUAL, low_debt),
        *((n, 2019, ANNUAL, high_debt) for n in range(2, 9)),
    ]
    companies = [{"id": n, "sector": min(n, 2)} for n in range(1, 9)]
    tables = _build_warehouse(spark, reports) | {
        "sector": make_df(
            spark, "sector", [{"id": 1, "code": 11}, {"id": 2, "code": 22}]
        ),
        "corporation": make_df(spark, "corporation", companies),
    }
    assert rows_of(predict_sectors(tables, 2019)) == [(n, 22, 11) for n in range(2, 9)]


def test_single_training_sector_is_always_predicted(spark):
    tables = _build_warehouse(
        spark, [(1, year, ANNUAL, {"Assets": 5}) for year in (2018, 2019)]
    )
    assert rows_of(predict_sectors(tables, 2019)) == [(1, 11, 11)]
    assert rows_of(predict_sectors(tables, 2018)) == [(1, 11, None)]


def test_clusters_converge_with_low_within_cluster_variance(spark, sample):
    features_df = compute_asset_ratios(sample, CLUSTER_FEATURE_ACCOUNTS).dropna()
    clusters_df = peer_clusters(spark, sample_dir("sf0.01"))
    rows = features_df.join(clusters_df, ["corporation", "year"]).collect()
    features = np.array(
        [[row[code] for code in CLUSTER_FEATURE_ACCOUNTS] for row in rows]
    )
    cluster_ids = np.array([row.cluster for row in rows])
    centroids = np.array([features[cluster_ids == i].mean(axis=0) for i in range(8)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(rows) == features_df.count()
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= total_sum_of_squares / 3


def test_clustering_handles_fewer_points_than_clusters(spark):
    amounts = {
        code.removeprefix("std_"): 1
        for code in ("std_Assets", *CLUSTER_FEATURE_ACCOUNTS)
    }
    tables = _build_warehouse(spark, [(1, 2019, ANNUAL, amounts)])
    assert rows_of(cluster_financial_peers(tables)) == [(1, "2019", 0)]


def test_loss_risk_is_small_but_nonzero_without_historical_losses(spark):
    reports = [
        (1, year, ANNUAL, {"Assets": 9, "NetIncome": 1}) for year in range(2010, 2019)
    ]
    assert rows_of(predict_loss_risk(_build_warehouse(spark, reports), 2018)) == [
        (1, 0.1, None)
    ]


def test_constant_revenue_is_forecast_exactly(spark):
    reports = [
        (company, year, period, {"Revenue": revenue})
        for company in range(15)
        for year in range(2016, 2020)
        for period, revenue in [(HALF, 50), (ANNUAL, 100)]
    ]
    forecasts = forecast_revenue(_build_warehouse(spark, reports), 2019).collect()
    assert [row.forecast for row in forecasts] == pytest.approx([100] * 15)


def test_loss_risk_meets_auc_threshold_without_target_leakage(sample):
    rows = rows_of(predict_loss_risk(sample, 2018))
    pos_scores, neg_scores = (
        [score for _, score, is_loss in rows if is_loss is label]
        for label in (True, False)
    )
    assert (
        statistics.mean(pos > neg for pos in pos_scores for neg in neg_scores) >= 0.75
    )

    as_of_rows = rows_of(
        predict_loss_risk(_exclude_reports(sample, "year = '2019'"), 2018)
    )
    assert [row[1] for row in as_of_rows] == pytest.approx(
        [row[1] for row in rows], abs=1e-6
    )


def test_forecast_beats_prior_year_baseline_and_ignores_data_after_half_year(sample):
    forecasts_df = forecast_revenue(sample, 2019)
    labeled_rows = forecasts_df.filter("actual_revenue > 0").collect()

    def compute_median_relative_error(column: str) -> float:
        return statistics.median(
            abs(float(r[column]) / float(r.actual_revenue) - 1) for r in labeled_rows
        )

    assert (
        compute_median_relative_error("forecast")
        < compute_median_relative_error("previous_revenue") / 2
    )

    after_half_year = "year = '2019' AND quarter IN ('3분기보고서', '사업보고서')"
    as_of_df = forecast_revenue(_exclude_reports(sample, after_half_year), 2019)
    assert [r[-1] for r in rows_of(as_of_df)] == pytest.approx(
        [r[-1] for r in rows_of(forecasts_df)]
    )


def test_forecast_changes_smoothly_with_training_set_size(spark):
    def run_forecast(num_examples: int) -> float:
        history = [(2017, ANNUAL, 100), (2018, HALF, 50), (2018, ANNUAL, 120)]
        reports = [(n, *report) for n in range(num_examples) for report in history]
        reports += [(-1, 2018, ANNUAL, 100), (-1, 2019, HALF, 50)]
        tables = _build_warehouse(
            spark, [(*key, {"Revenue": revenue}) for *key, revenue in reports]
        )
        return forecast_revenue(tables, 2019).first().forecast

    assert list(map(run_forecast, (0, 19, 20))) == pytest.approx(
        [100, 100 * 1.2 ** (19 / 39), 100 * 1.2**0.5]
    )


def test_half_year_unit_error_does_not_inflate_forecast(spark):
    history = [(2018, HALF, 40), (2018, ANNUAL, 100), (2019, HALF, 44_000)]
    tables = _build_warehouse(
        spark,
        [(1, year, period, {"Revenue": revenue}) for year, period, revenue in history],
    )
    assert forecast_revenue(tables, 2019).first().forecast == pytest.approx(110)


def test_account_code_prediction_generalizes_to_unseen_labels(spark, sample):
    training_rows = (
        sample["report_item"].filter(col("account_code").startswith("std_")).collect()
    )
    codes, labels = (
        {row[column] for row in training_rows}
        for column in ("account_code", "account_name")
    )
    predictions_df = predict_account_codes(spark, sample_dir("sf0.01"))
    filings_df = accepted_rows(sample["filing_rows"]).filter(
        col("account_code").isin(codes)
    )
    rows = filings_df.join(predictions_df, ["statement_type", "account_name"]).collect()
    unseen_rows = [row for row in rows if row.account_name not in labels]
    assert (
        statistics.mean(row.predicted_code == row.account_code for row in rows) >= 0.97
    )
    assert (
        statistics.mean(row.predicted_code == row.account_code for row in unseen_rows)
        >= 0.9
    )


def test_candidate_codes_are_bounded_and_unknown_labels_get_most_frequent_code(spark):
    names = [f"계정{chr(0xAC00 + n % 50)}{chr(0xB000 + n // 50)}" for n in range(2000)]
    items = [
        {
            "id": item_id,
            "report": 0,
            "account_code": f"std_{n}",
            "account_name": names[n],
        }
        for item_id, n in enumerate([*range(2000), 7])
    ]
    tables = _build_warehouse(spark, [(1, 2019, ANNUAL, {})])
    model = train_code_model(
        tables | {"report_item": make_df(spark, "report_item", items)}
    )
    rows = [*(("재무상태표", name) for name in names), ("unheard of", "zzz")]
    labels_df = spark.createDataFrame(rows, ["statement_type", "account_name"])
    assert compute_votes(labels_df, model).count() < 10 * len(names)
    predicted_codes = dict(
        predict_codes(labels_df, model).drop("statement_type").collect()
    )
    assert predicted_codes == {name: f"std_{n}" for n, name in enumerate(names)} | {
        "zzz": "std_7"
    }


def test_first_report_is_scored_against_sector_and_unscored_without_peers(spark):
    peer_reports = [
        (n, year, ANNUAL, {"Assets": 1000 + n})
        for n in range(1, 5)
        for year in (2018, 2019)
    ]
    first_report = (9, 2019, ANNUAL, {"Assets": 1_000_000})
    top_anomaly = (
        score_report_anomalies(_build_warehouse(spark, [first_report, *peer_reports]))
        .orderBy("rank")
        .first()
    )
    assert (top_anomaly.report, top_anomaly.own_z > 10) == (0, True)
    assert rows_of(
        score_report_anomalies(_build_warehouse(spark, [first_report])), "rank", "score"
    ) == [(1, None)]


def test_predicted_account_codes_are_deterministic_and_standard(spark, awkward_dir):
    first_run, second_run = (
        rows_of(predict_account_codes(spark, awkward_dir)) for _ in range(2)
    )
    assert first_run == second_run
    assert all(code.startswith("std_") for _, _, code in first_run)


def test_injected_anomalies_rank_first_with_expected_indicator(spark):
    def make_balance_sheet(assets: int, liabilities: int) -> dict:
        return {
            "Assets": assets,
            "Liabilities": liabilities,
            "Equity": assets - liabilities,
        }

    normal_reports = [
        (
            company,
            year,
            ANNUAL,
            make_balance_sheet(1000 * company + year, 400 * company + year // 2),
        )
        for company in range(1, 7)
        for year in range(2010, 2019)
    ]
    wrong_unit = (1, 2019, ANNUAL, make_balance_sheet(3_019_000, 1_409_000))
    debt_spike = (2, 2019, ANNUAL, make_balance_sheet(4019, 4000))
    ranked_df = score_report_anomalies(
        _build_warehouse(spark, [wrong_unit, debt_spike, *normal_reports])
    )
    rows = rows_of(ranked_df, "rank", "report", "indicator", "score")
    assert [row[:3] for row in rows[:2]] == [
        (1, 0, "log_assets"),
        (2, 1, "liabilities_to_assets"),
    ]
    assert [row[0] for row in rows] == list(range(1, len(normal_reports) + 3))
    assert rows[2][3] < 3


@pytest.mark.parametrize(
    "job",
    [
        predict_sector,
        peer_clusters,
        predict_next_year_loss,
        forecast_annual_revenue,
        anomalous_statements,
    ],
)
def test_outputs_are_finite_for_sparse_and_corrupt_input(spark, awkward_dir, job):
    values = [value for row in job(spark, awkward_dir).collect() for value in row]
    assert np.isfinite([value for value in values if isinstance(value, float)]).all()
