"""Tests that models beat simple baselines on held-out data without target leakage."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersieve.models.payment_failure import score_recent_payments
from ordersieve.models.quality_anomalies import PROBLEM_COUNTERS, score_batches
from ordersieve.models.volume_forecast import forecast_latest_day
from ordersieve.operators.snapshots import parse_snapshots
from ordersieve.plans.gauges.queries import quality_anomaly_scores
from ordersieve.plans.inputs import read_archived_orders, read_clean_archive
from ordersieve.plans.payments.queries import payment_failure_model
from ordersieve.plans.sales.queries import order_volume_forecast
from tests.builders import archive, at, make_df, order
from tests.results import assert_same_rows, collect_rows

HOUR = 3600
DAY = 24 * HOUR


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def roc_auc(labels, scores):
    positive_count = labels.sum()
    return (scores.rank()[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def test_failure_model_beats_overall_and_per_method_baselines(spark, medium_data):
    columns = "arrived_at", "payment_method", "payment_status"
    clean_pdf = read_clean_archive(spark, medium_data, *columns).toArrow().to_pandas()
    latest_arrival = (
        read_archived_orders(spark, medium_data).toArrow().to_pandas().arrived_at.max()
    )
    is_holdout = clean_pdf.arrived_at >= latest_arrival - np.timedelta64(72, "h")
    train_labels = clean_pdf[~is_holdout].payment_status == "FAILED"
    rate_by_method = train_labels.groupby(clean_pdf.payment_method).mean()

    scores = payment_failure_model(spark, medium_data).toArrow().to_pandas()
    assert sorted(scores.event_id) == sorted(clean_pdf[is_holdout].event_id)
    scored = scores.merge(clean_pdf, on="event_id")
    assert (scored.failed == (scored.payment_status == "FAILED")).all()
    method_baseline = scored.payment_method.map(rate_by_method).fillna(
        train_labels.mean()
    )
    predictions = scored.failure_probability
    assert log_loss(scored.failed, predictions) < 0.9 * log_loss(
        scored.failed, train_labels.mean()
    )
    assert (
        roc_auc(scored.failed, predictions)
        > roc_auc(scored.failed, method_baseline) + 0.02
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_data):
    orders = read_archived_orders(spark, awkward_data)
    flipped_status = F.expr(
        "CASE WHEN arrived_at < '2025-03-05T00:00:00Z' THEN payment_status "
        "ELSE decode(payment_status, 'FAILED', 'SUCCESS', 'SUCCESS', 'FAILED', payment_status) END"
    )
    before, after = (
        dict(collect_rows(score_recent_payments(df), "event_id", "failure_probability"))
        for df in (orders, orders.withColumn("payment_status", flipped_status))
    )
    assert len(set(before.values())) > 10 and all(0 <= p <= 1 for p in before.values())
    assert after == pytest.approx(before, abs=1e-9)


def test_failure_probability_defaults_to_half_without_training_data(spark):
    assert collect_rows(score_recent_payments(archive(spark, order()))) == [
        ("EVT-1", False, 0.5)
    ]


def test_volume_forecast_beats_mean_baseline(spark, medium_data):
    messages = read_archived_orders(spark, medium_data).distinct().toArrow().to_pandas()
    day = messages.arrived_at.dt.floor("D")
    train = messages[day < day.max()]
    holdout = messages[day == day.max()]
    baseline = train.product_category.value_counts() / (24 * (day.nunique() - 1))
    actual = holdout.groupby(
        [holdout.arrived_at.dt.floor("h"), "product_category"]
    ).size()

    result = order_volume_forecast(spark, medium_data).toArrow().to_pandas()
    forecast_keys = list(zip(result.hour_start, result.product_category))
    assert len(forecast_keys) == len(set(forecast_keys)) == 24 * len(baseline)
    assert list(result.actual_count) == [actual.get(key, 0) for key in forecast_keys]
    forecast_error = ((result.forecast_count - result.actual_count) ** 2).sum()
    baseline_error = (
        (result.product_category.map(baseline) - result.actual_count) ** 2
    ).sum()
    assert forecast_error < 0.5 * baseline_error


def test_volume_forecast_ignores_historical_spike_and_target_day(spark):
    def make_orders(day, hour, count):
        return [order(arrived_at=at(day * DAY + hour * HOUR))] * count

    hourly_orders = [
        make_orders(day, hour, hour + 1) for day in range(1, 5) for hour in range(3)
    ]
    baseline_orders = [row for hour in hourly_orders for row in hour]
    result = forecast_latest_day(
        archive(
            spark, *baseline_orders, *make_orders(4, 1, 500), *make_orders(5, 0, 77)
        )
    )
    nonzero_forecasts = result.where("forecast_count > 0").select(
        "actual_count", F.round("forecast_count", 6)
    )
    assert_same_rows(nonzero_forecasts, [(77, 1.0), (0, 2.0), (0, 3.0)])


def test_volume_forecast_is_finite_for_sparse_and_edge_case_history(
    spark, awkward_data
):
    sparse_orders = archive(
        spark, *[order(arrived_at=at(day * (DAY + HOUR))) for day in range(5)]
    )
    for orders in (sparse_orders, read_archived_orders(spark, awkward_data)):
        forecasts = [
            value
            for (value,) in collect_rows(forecast_latest_day(orders), "forecast_count")
        ]
        assert sum(forecasts) > 0 and all(0 <= value < math.inf for value in forecasts)


def test_anomaly_detection_uses_per_monitor_baselines(spark):
    """A 20% bad record rate is anomalous for one monitor but normal for the other."""
    rng = np.random.default_rng(11)
    snapshots = []
    for monitor, baseline_rate in (("tidy", 0.02), ("messy", 0.2)):
        for batch_id in range(400):
            is_incident = 100 <= batch_id < 120
            batch_size = 300 if is_incident else int(rng.choice([5, 50, 500]))
            counters = {
                name: int(rng.binomial(batch_size, baseline_rate))
                for name in PROBLEM_COUNTERS
            }
            if is_incident:
                counters["bad_record_count"] = batch_size // 5
            body = json.dumps({"raw_record_count": batch_size, **counters})
            metadata = {
                "monitor": monitor,
                "batch_id": batch_id,
                "written_at": at(batch_id),
            }
            snapshots.append({"snapshot_id": len(snapshots), **metadata, "body": body})

    scores = score_batches(
        parse_snapshots(make_df(spark, "metric_snapshots", snapshots * 2))
    )
    flagged = set(
        collect_rows(
            scores.where("is_anomaly"), "monitor", "batch_id", "leading_counter"
        )
    )
    incidents = {("tidy", batch_id, "bad_record_count") for batch_id in range(100, 120)}
    assert scores.count() == len(snapshots)
    assert incidents <= flagged and len(flagged - incidents) <= 2


def test_anomaly_scores_are_finite_for_edge_case_counters(spark, awkward_data):
    scores = collect_rows(quality_anomaly_scores(spark, awkward_data), "anomaly_score")
    assert scores and all(0 <= score < math.inf for (score,) in scores)
