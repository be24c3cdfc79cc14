"""Tests for the overall health status of a monitored stream."""

import math
from datetime import UTC

import pytest

from ordersieve.operators.health import evaluate_stream_health
from ordersieve.plans.gauges.queries import dashboard_health_status
from ordersieve.sources.dataset import read_table
from tests.builders import at, make_df
from tests.results import assert_same_rows, collect_rows


def make_scrape_records(monitor, get_readings, seconds=range(0, 601, 5)):
    return [
        {
            "monitor": monitor,
            "metric": metric,
            "scraped_at": at(second),
            "reading": reading,
        }
        for second in seconds
        for metric, reading in get_readings(second).items()
    ]


def moving(second, bad=0.01, late=0.1):
    record_count = 1000.0 + second
    ratios = {"raw_record_count": 1, "bad_record_count": bad, "late_event_count": late}
    return {metric: ratio * record_count for metric, ratio in ratios.items()}


def test_reports_each_status_with_its_reason(spark):
    samples = [
        *make_scrape_records("fine", moving),
        *make_scrape_records(
            "recovered",
            lambda second: moving(second, bad=0.9 if second <= 300 else 0.01),
        ),
        *make_scrape_records(
            "warned", lambda second: moving(second, bad=0.06, late=0.3)
        ),
        *make_scrape_records(
            "critical", lambda second: moving(second, bad=0.2, late=0.3)
        ),
        *make_scrape_records(
            "frozen", lambda second: moving(min(second, 540), bad=0.2)
        ),
        *make_scrape_records("pausing", lambda second: moving(min(second, 545))),
        *make_scrape_records(
            "failing", lambda second: moving(second if second < 540 else math.nan)
        ),
        *make_scrape_records("gone", moving, seconds=[0, 5]),
        *make_scrape_records("never up", lambda second: {"raw_record_count": None}),
    ]
    health = evaluate_stream_health(
        make_df(spark, "gauge_samples", samples + samples[::3])
    )
    assert_same_rows(
        health.select("monitor", "status", "reason"),
        [
            ("fine", "HEALTHY", None),
            ("recovered", "HEALTHY", None),
            ("warned", "WARNING", "bad_data_pct,late_pct"),
            ("critical", "CRITICAL", "bad_data_pct"),
            ("frozen", "STALLED", "gauges_frozen"),
            ("pausing", "HEALTHY", None),
            ("failing", "DOWN", "no_successful_scrape"),
            ("gone", "DOWN", "no_successful_scrape"),
            ("never up", "DOWN", "no_successful_scrape"),
        ],
    )
    warning_df = health.filter("monitor = 'warned'")
    assert collect_rows(warning_df, "bad_data_pct", "late_pct") == [
        pytest.approx((6.0, 30.0))
    ]


def test_status_ignores_one_skewed_clock_and_respects_as_of(spark):
    future_samples = make_scrape_records(
        "b", lambda second: {"raw_record_count": math.nan}, seconds=[720, 10**8]
    )
    samples = make_df(
        spark,
        "gauge_samples",
        [
            *make_scrape_records("a", moving),
            *make_scrape_records("b", moving),
            *future_samples,
        ],
    )
    assert (
        collect_rows(evaluate_stream_health(samples), "status", "as_of")
        == [("HEALTHY", at(600))] * 2
    )
    later_health = evaluate_stream_health(samples, as_of=at(661).replace(tzinfo=UTC))
    assert collect_rows(later_health, "status") == [("DOWN",)] * 2


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_every_monitor_has_exactly_one_status(spark, request, data):
    data_dir = request.getfixturevalue(data)
    monitors = read_table(spark, data_dir, "gauge_samples").select("monitor").distinct()
    health = dashboard_health_status(spark, data_dir).dropna(subset="status")
    assert_same_rows(health.select("monitor"), collect_rows(monitors))
