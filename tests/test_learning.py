"""Tests for model quality on held-out days and for data leakage."""

from __future__ import annotations

from datetime import timedelta
from math import isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.functions.columns import holds
from daybook.learning.forecast import forecast_volumes
from daybook.learning.outliers import unusual_operations
from daybook.learning.risk import RiskModel, score_since
from daybook.learning.segments import segment_payers
from daybook.queries import learning
from daybook.queries.learning import FIRST_FORECAST_DAY, FIRST_SCORED_DAY
from daybook.queries.learning_sql import (
    OPERATIONS_TO_SCORE,
    PAYER_BEHAVIOUR,
    FORECAST_WEEK_VOLUMES,
)
from daybook.sources.snapshot import Snapshot
from tests.builders import DAY, LOGICAL_DATE, parse_timestamp, make_df, payment
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def compute_auc(scores):
    positive = [row.risk for row in scores if row.charged_back]
    negative = sorted(row.risk for row in scores if not row.charged_back)
    assert min(len(positive), len(negative)) >= 200
    doubled_ranks = np.searchsorted(negative, positive) + np.searchsorted(
        negative, positive, "right"
    )
    return doubled_ranks.mean() / 2 / len(negative)


def test_risk_model_meets_holdout_auc_without_label_leakage(spark, large, tmp_path):
    scores_df = learning.chargeback_risk_scores(spark, large)
    assert_matches_sql(scores_df.drop("risk"), large, OPERATIONS_TO_SCORE)
    assert compute_auc(scores_df.collect()) >= 0.75

    is_holdout = F.col("transaction_dt") >= F.lit(FIRST_SCORED_DAY)
    staged_df = Snapshot(spark, large).staged_transactions
    masked_df = staged_df.filter(
        ~holds(is_holdout & (F.col("status") == "chargeback"))
    ).repartition(5)
    RiskModel.train(masked_df, FIRST_SCORED_DAY).save(str(tmp_path))
    rescored_df = score_since(
        RiskModel.load(spark, str(tmp_path)), masked_df, FIRST_SCORED_DAY
    )
    assert_same_rows(rescored_df.drop("charged_back"), scores_df.drop("charged_back"))


def test_risk_is_valid_probability_for_edge_case_rows(spark, awkward):
    scores_df = learning.chargeback_risk_scores(spark, awkward).filter(
        "risk BETWEEN 0 AND 1"
    )
    assert_matches_sql(scores_df.drop("risk"), awkward, OPERATIONS_TO_SCORE)


@pytest.mark.parametrize("statuses", [[], ["done"], ["done", "chargeback"]])
def test_risk_is_constant_without_both_classes(spark, tmp_path, statuses):
    holdout_rows = [
        payment("a", "2022-11-01", amount=None),
        payment("b", "2022-11-01", country=None),
    ]
    df = make_df(
        spark,
        [*(payment("known", status=status) for status in statuses), *holdout_rows],
    )
    RiskModel.train(df, LOGICAL_DATE).save(str(tmp_path))
    scores = score_since(
        RiskModel.load(spark, str(tmp_path)), df, LOGICAL_DATE
    ).collect()
    assert [row.risk for row in scores] == [float("chargeback" in statuses)] * 2


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_form_compact_clusters(spark, data_root, size):
    payers_df = learning.payer_segments(spark, str(data_root / size))
    assert_matches_sql(payers_df.drop("segment"), data_root / size, PAYER_BEHAVIOUR)
    data = np.array(payers_df.collect())
    features, segments = np.c_[np.log(data[:, 1:4]), data[:, 4]], data[:, 5].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (features**2).sum()


def test_segments_are_independent_of_partitioning(spark, data_root):
    staged_df = Snapshot(spark, str(data_root / "sf0.01")).staged_transactions
    assert_same_rows(
        segment_payers(staged_df), segment_payers(staged_df.repartition(7))
    )


def test_payers_with_identical_features_share_one_segment(spark):
    rows = [
        payment(f"{payer} {i}", payer=payer) for payer in range(1, 9) for i in range(3)
    ]
    assert [row.segment for row in segment_payers(make_df(spark, rows)).collect()] == [
        0
    ] * 8


def test_one_segment_per_payer_profile_when_fewer_profiles_than_segments(spark):
    rows = [payment(str(i), payer=i % 8 + 1) for i in range(12)]
    actual = (
        segment_payers(make_df(spark, rows))
        .select("operations", "segment")
        .distinct()
        .collect()
    )
    assert len(actual) == len({row.segment for row in actual}) == 2


def test_forecast_is_accurate_without_data_leakage(spark, large):
    forecast_df = learning.daily_volume_forecast(spark, large)
    assert_matches_sql(forecast_df.drop("forecast"), large, FORECAST_WEEK_VOLUMES)
    actual, forecast = np.array(forecast_df.select("actual", "forecast").collect()).T
    assert (
        actual.sum() >= 5000 and np.abs(actual - forecast).sum() <= 0.18 * actual.sum()
    )
    source_df = Snapshot(spark, large).source_transactions
    history_df = source_df.filter(F.col("transaction_dt") < F.lit(FIRST_FORECAST_DAY))
    history_only_forecast_df = forecast_volumes(history_df, FIRST_FORECAST_DAY)
    assert_same_rows(
        history_only_forecast_df.drop("actual"), forecast_df.drop("actual")
    )


def run_forecast(spark, volumes_by_age, **kwargs):
    rows = [
        payment(f"{age} {i}", parse_timestamp("12:00") - timedelta(days=age))
        for age, volume in volumes_by_age.items()
        for i in range(volume)
    ]
    forecast_rows = (
        forecast_volumes(make_df(spark, rows), DAY, **kwargs).orderBy("day").collect()
    )
    return [row.forecast for row in forecast_rows]


def test_forecast_is_robust_to_single_spike_and_outage(spark):
    volumes = {age: 10 if age % 7 else 20 for age in range(1, 43)} | {3: 200, 9: 0}
    assert run_forecast(spark, volumes) == pytest.approx([20, 10, 10, 10, 10, 10, 10])


def test_forecast_is_robust_to_isolated_old_rows(spark):
    recent_volumes = {age: 10 for age in range(1, 15)}
    assert run_forecast(spark, recent_volumes | {365: 1, 700_000: 1}) == pytest.approx(
        [10] * 7
    )
    assert run_forecast(spark, {1: 10, 2: 10, 368: 1}) == pytest.approx([10] * 7)


def test_forecast_uses_full_history(spark):
    volumes = {age: 10 if age <= 42 else 4 for age in range(1, 141)}
    assert run_forecast(spark, volumes) == pytest.approx([10] * 7)
    assert run_forecast(spark, volumes, half_life=1000) == pytest.approx([4] * 7)


def test_forecast_is_zero_for_weekday_with_no_volume(spark):
    volumes = {age: 10 for age in range(1, 30) if age % 7}
    assert run_forecast(spark, volumes) == pytest.approx([0, *[10] * 6])


def test_forecast_is_finite_for_sparse_history(spark, awkward):
    forecast_df = learning.daily_volume_forecast(spark, awkward)
    assert_matches_sql(forecast_df.drop("forecast"), awkward, FORECAST_WEEK_VOLUMES)
    assert all(
        isfinite(row.forecast) and row.forecast >= 0 for row in forecast_df.collect()
    )
    assert not forecast_df.filter("forecast > 0").isEmpty()


def test_outliers_are_detected_per_payer(spark):
    baseline_rows = [payment(str(i), amount=90 + i) for i in range(60)]
    other_rows = [payment(f"rich {i}", payer=2, amount=50_000) for i in range(10)]
    other_rows += [
        payment("newcomer", payer=3, amount=10**9),
        payment("blank", amount=0, country=None),
    ]
    other_rows += [
        payment(f"busy {i}", payer=4, currency=400 if i > 3 else 410)
        for i in range(400)
    ]
    outlier_rows = [
        payment("large", amount=-50_000),
        payment("large", "12:01", amount=-50_000),
        payment("abroad", currency=410, country="ostrevia"),
    ]
    actual_df = unusual_operations(
        make_df(spark, baseline_rows + other_rows + outlier_rows)
    )
    assert_same_rows(
        actual_df.select("operation_id", "reasons"),
        [("large", "large_amount"), ("abroad", "rare_currency,rare_country")],
    )


def test_outlier_rate_is_low_enough_for_review(spark, large):
    done_count = (
        Snapshot(spark, large).staged_transactions.filter("status = 'done'").count()
    )
    assert 0 < learning.unusual_operations(spark, large).count() < 0.03 * done_count


@pytest.mark.parametrize(
    "query",
    [
        learning.chargeback_risk_scores,
        learning.payer_segments,
        learning.daily_volume_forecast,
        learning.unusual_operations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
