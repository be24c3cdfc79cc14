"""Tests for time and money expressions."""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordersieve.functions import times
from ordersieve.functions.money import money_sum
from ordersieve.functions.numbers import floor_div
from tests.results import collect_rows


def create_single_column_df(spark, values, data_type):
    return spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))


def test_time_functions_use_utc_before_epoch_and_across_dst(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 30), datetime(2025, 3, 9, 2, 30, 15)]
    results = create_single_column_df(
        spark, timestamps, pa.timestamp("us", "UTC")
    ).select(
        times.utc_date("x"),
        times.utc_hour("x"),
        times.floor_timestamp("x", times.HOUR),
        times.format_utc_timestamp("x"),
        times.shift_timestamp("x", times.DAY),
    )
    assert collect_rows(results) == [
        (
            date(t.year, t.month, t.day),
            t.hour,
            t.replace(minute=0, second=0),
            str(t),
            t + timedelta(days=1),
        )
        for t in timestamps
    ]


def test_floor_div_is_exact_beyond_double_precision(spark):
    numbers = [-8, -7, -1, 0, 6, 7, 10**18 - 1]
    quotients = create_single_column_df(spark, numbers, pa.int64()).select(
        floor_div(F.col("x"), 7)
    )
    assert collect_rows(quotients) == [(number // 7,) for number in numbers]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.004, 0.004], 0.01),
        ([1e15, 0.01, -1e15], 0.01),
        ([1e25, 1e25], 2e25),
        ([1e32, 5.0], 1e32),
        ([9e31, 9e31], 1.8e32),
        ([1e300, 0.01, -1e300], 0.01),
        ([2.0, math.nan, math.inf, -math.inf, None], 2.0),
        ([math.nan, None], None),
    ],
)
def test_money_sum_is_exact_and_rounds_half_up_to_cents(spark, amounts, total):
    assert collect_rows(
        create_single_column_df(spark, amounts, pa.float64()).agg(money_sum("x"))
    ) == [(total,)]
