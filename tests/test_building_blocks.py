"""Tests for skew-resistant joins, chunked scans and connected components against brute force."""

from contextlib import ExitStack
from random import Random
from threading import Barrier

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordersieve.functions.numbers import floor_div
from ordersieve.operators.components import connected_components
from ordersieve.operators.sequences import with_next_position, with_run_number
from ordersieve.operators.skew import join_broadcast_or_salted, with_group_aggregates
from ordersieve.session import defaults
from ordersieve.streaming.sinks import run_writes_concurrently
from tests.results import assert_same_rows, collect_rows

ROW_COUNT = 30_000
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows have key 0, with AQE and auto-broadcast disabled."""
    with defaults(spark, SHUFFLE_JOIN_SETTINGS):
        yield spark.range(ROW_COUNT).withColumn(
            "key", F.expr("if(id % 2 = 0, 0, id % 5000)")
        )


@pytest.fixture(scope="module")
def series(spark):
    rng = Random(3)
    rows = [
        {"key": key, "position": position, "value": rng.choice([1, 1, 1, 2])}
        for key, length in (("a", 300), ("b", 20), ("c", 1))
        for position in rng.sample(range(-200, 400), length)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def largest_task_share(df):
    return (
        max(
            n
            for (n,) in collect_rows(
                df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        / ROW_COUNT
    )


def test_group_aggregates_match_window_without_partition_skew(skewed):
    joined_df = with_group_aggregates(
        skewed, ["key"], [F.max("id").alias("top")], spread_by="id"
    )
    expected_df = skewed.select(
        "key", "id", F.max("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(joined_df, collect_rows(expected_df))
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize(
    ("limit", "strategy"), [(2**20, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(skewed, capsys, limit, strategy):
    lookup_df = skewed.select("key", (-F.col("key")).alias("label")).distinct()
    joined_df = join_broadcast_or_salted(
        skewed, lookup_df, ["key"], spread_by="id", max_broadcast_bytes=limit
    )
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key")))
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("widths", [[1], [7], [4, 16, 64], [10_000]])
def test_next_position_is_independent_of_chunk_width(series, widths):
    next_position = F.lead("position").over(
        Window.partitionBy("key").orderBy("position")
    )
    chunked_df = with_next_position(series, ["key"], "position", widths)
    assert_same_rows(chunked_df, collect_rows(series.select("*", next_position)))


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_run_numbers_are_independent_of_chunk_width(series, width):
    expected, state_by_key = [], {}
    for key, position, value in sorted(collect_rows(series)):
        last_value, run_no = state_by_key.get(key, (value, 1))
        state_by_key[key] = value, run_no + (value != last_value)
        expected.append((key, position, *state_by_key[key]))
    chunk = floor_div(F.col("position"), width)
    numbered_df = with_run_number(
        series, ["key"], ["position"], chunk, "value", lambda a, b: a != b
    )
    assert_same_rows(numbered_df, expected)


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    nodes = [f"n{number}" for number in Random(5).sample(range(10_000), 700)]
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star * 2],
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("alone", "alone"),
    ]
    edge_table = pa.table(list(zip(*edges)), names=["a", "b"])
    components_df = connected_components(spark.createDataFrame(edge_table), "a", "b")
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert_same_rows(components_df, expected)


def test_config_default_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(defaults(spark, {key: "7"}))
        with defaults(spark, {key: "7"}):
            outer_stack.close()
            assert spark.conf.get(key, None) == "7"
    assert spark.conf.get(key, None) is None


def test_concurrent_writes_inherit_job_group_and_finish_before_error_is_raised(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)
    job_groups = []

    def fail():
        barrier.wait()
        raise RuntimeError("made to fail")

    def write():
        barrier.wait()
        spark.range(9).count()
        job_groups.append(sc.getLocalProperty("spark.jobGroup.id"))

    sc.setLocalProperty("spark.jobGroup.id", "caller")
    try:
        with pytest.raises(RuntimeError, match="made to fail"):
            run_writes_concurrently(spark, [fail, write])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["caller"]
