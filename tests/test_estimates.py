"""Tests that estimates stay within their error bounds, using exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ordersieve.operators.estimates import PERCENTILES, find_heavy_hitters
from ordersieve.plans.cleaning.queries import approx_lateness_quantiles
from ordersieve.plans.identity import queries
from ordersieve.plans.inputs import (
    read_archived_orders,
    read_recorded_messages,
    read_recorded_orders,
)
from ordersieve.streaming.monitor import UniqueIdEstimates
from tests.results import collect_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimates, id_rows):
    """Assert that `estimates` holds the exact row count, then approximate distinct counts per ID column."""
    exact_counts = [len(set(ids) - {None}) for ids in zip(*id_rows)]
    assert estimates[0] == len(id_rows)
    assert estimates[1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def assert_heavy_hitters_within_tolerance(heavy_hitters, counts):
    total = counts.total()
    assert {value for value, n in counts.items() if n >= 0.01 * total} <= {
        r[0] for r in heavy_hitters
    }
    for value, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert counts[value] >= 0.005 * total
        assert abs(estimate - counts[value]) <= 0.0025 * total


def test_heavy_customers_within_tolerance(spark, data_dir):
    customers = collect_rows(read_archived_orders(spark, data_dir), "customer_id")
    counts = Counter(customer for (customer,) in customers if customer is not None)
    assert_heavy_hitters_within_tolerance(
        collect_rows(queries.approx_heavy_customers(spark, data_dir)), counts
    )


def test_heavy_hitters_at_thresholds_when_cardinality_exceeds_sketch_capacity(spark):
    value_col = F.expr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 201 = 1 THEN 'just too rare' "
        "WHEN id > 150000 THEN 'late flood' ELSE string(id) END"
    )
    df = spark.range(200_000).select(value_col.alias("value"))
    counts = Counter(value for (value,) in collect_rows(df))
    assert_heavy_hitters_within_tolerance(
        collect_rows(find_heavy_hitters(df, "value")), counts
    )


def test_lateness_quantiles_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    orders_df = read_archived_orders(spark, data_dir).dropna(subset="event_time")
    for method, event_time, arrived_at in collect_rows(
        orders_df, "payment_method", "event_time", "arrived_at"
    ):
        delays[method].append((arrived_at - event_time).total_seconds())
    quantiles = collect_rows(approx_lateness_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in quantiles) == {
        (m, p): 1 for m in delays for p in PERCENTILES
    }
    for method, percentile, row_count, delay in quantiles:
        sorted_delays = sorted(delays[method])
        min_rank = bisect_left(sorted_delays, delay - 1e-4) + 1
        max_rank = bisect_right(sorted_delays, delay + 1e-4)
        tolerance = 0.001 * row_count + 1
        assert row_count == len(sorted_delays) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row_count * percentile / 100 <= max_rank + tolerance
        )


def test_rolling_7_day_distinct_counts_within_tolerance(spark, data_dir):
    ids_by_day = defaultdict(list)
    columns = "arrived_at", "event_id", "order_id", "customer_id"
    for arrived_at, *ids in collect_rows(
        read_archived_orders(spark, data_dir), *columns
    ):
        ids_by_day[arrived_at.date()].append(ids)
    rows = collect_rows(queries.approx_rolling_unique_ids(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(ids_by_day)
    for last_day, *estimates in rows:
        window_ids = [
            ids
            for offset in range(7)
            for ids in ids_by_day.get(last_day - timedelta(offset), [])
        ]
        assert_counts_are_close(estimates, window_ids)


def test_streaming_distinct_counts_with_single_and_multiple_micro_batches(
    spark, tmp_path, data_dir
):
    ids_by_window = defaultdict(list)
    columns = "arrived_at", "event_id", "order_id"
    for arrived_at, *ids in collect_rows(
        read_recorded_orders(spark, data_dir), *columns
    ):
        ids_by_window[
            arrived_at.replace(
                minute=arrived_at.minute // 10 * 10, second=0, microsecond=0
            )
        ].append(ids)
        ids_by_window[None].append(ids)
    replayed_job = UniqueIdEstimates(spark, str(tmp_path)).replay(
        read_recorded_messages(spark, data_dir)
    )
    for result_df in (
        queries.stream_approx_unique_ids(spark, data_dir),
        replayed_job.result(),
    ):
        rows = collect_rows(result_df)
        assert Counter(row[0] for row in rows) == dict.fromkeys(ids_by_window, 1)
        for window_start, *estimates in rows:
            assert_counts_are_close(estimates, ids_by_window[window_start])
