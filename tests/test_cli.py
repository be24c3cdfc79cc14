"""End-to-end CLI tests, from publishing orders to maintaining the downstream tables."""

import json

import pytest

from ordersieve.cli import main as cli
from ordersieve.maintenance.quarantine import read_quarantine
from ordersieve.plans.catalog import PLANS
from ordersieve.sources.dataset import table_path
from tests.builders import archive, messages, order
from tests.results import assert_same_rows


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Return a CLI runner that uses the test SparkSession and expands `@` to `tmp_path`."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def read(spark, tmp_path):
    return lambda name, *columns: spark.read.parquet(str(tmp_path / name)).select(
        *columns
    )


@pytest.fixture(autouse=True)
def orders(spark, tmp_path):
    rows = [
        order("a"),
        order("a"),
        order("b", payment_status="PENDING"),
        order("c", quantity=0),
    ]
    archive(spark, *rows).drop("event_time").write.parquet(str(tmp_path / "orders"))


def test_analytics_and_monitor_jobs_consume_published_orders(run, read, tmp_path):
    run("publish @orders --files @topic")
    run(
        "stream analytics --files @topic --output @out --available-now --statuses SUCCESS PENDING"
    )
    assert_same_rows(read("out/clean_table", "event_id"), [("a",), ("b",)])
    assert_same_rows(read("out/quarantine_table", "event_id"), [("c",)])

    run(
        "stream monitor --files @topic --output @monitor --available-now --start earliest"
    )
    counters = json.loads((tmp_path / "monitor" / "metrics.json").read_text())
    assert (counters["raw_record_count"], counters["duplicate_events_count"]) == (4, 1)


def test_build_merge_and_repair_tables(spark, run, read, tmp_path):
    messages(spark, [order("a"), order("d")]).write.parquet(str(tmp_path / "news"))
    run("split --orders @orders --valid @valid --quarantine @quarantine")
    run("rebuild-clean --orders @orders --clean @clean")
    run("merge-clean --orders @news --clean @clean")
    run("recheck --quarantine @quarantine --clean @clean --statuses SUCCESS PENDING")
    run("compact --quarantine @quarantine --compacted @compacted")
    run("rebuild-sales --orders @orders --sales @sales")
    run("restate-sales --orders @news --sales @sales")

    expected_origins = [("a", "archive"), ("d", "topic"), ("b", "quarantine")]
    assert_same_rows(read("clean", "event_id", "origin"), expected_origins)
    compacted_df = read_quarantine(spark, str(tmp_path / "compacted"))
    assert_same_rows(compacted_df.select("event_id"), [("c",)])
    assert_same_rows(
        read("sales/daily_sales", "orders_count", "total_sales"), [(2, 50.0)]
    )


def test_recheck_accepts_stopped_job_tables_but_rejects_file_sink_output(run, read):
    run("publish @orders --files @topic")
    run("stream analytics --files @topic --output @out --available-now")
    run("merge-clean --orders @out/clean_table --clean @clean")
    run(
        "recheck --quarantine @out/quarantine_table --clean @clean --statuses SUCCESS PENDING"
    )
    assert_same_rows(
        read("clean", "event_id", "origin"), [("a", "topic"), ("b", "quarantine")]
    )

    run("stream quarantine --files @topic --output @sink --available-now")
    with pytest.raises(ValueError, match="not a versioned table"):
        run("recheck --quarantine @sink/quarantine --clean @clean")


def test_list_and_run_plans(run, read, small_data, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    run(f"run resend_delay_histogram --data {small_data} --output @result")
    assert read("result", "copies").count() == 7


def test_invalid_options_exit_with_error_message(run, small_data, capsys):
    with pytest.raises(SystemExit):
        run("stream analytics --json-lines @landing --output @out")
    assert "only `ingest`" in capsys.readouterr().err
    rules_path = table_path(small_data, "quality_rules")
    with pytest.raises(SystemExit):
        run(
            f"rebuild-clean --orders @orders --clean @clean --rule-set {rules_path} unknown"
        )
    assert "no rule set 'unknown'" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "option"),
    [
        ("monitor", "--rule-set @rules routing"),
        ("tap", "--max-lead 0"),
        ("order-status", "--statuses SUCCESS"),
        ("analytics", "--clock wall"),
        ("quarantine", "--console"),
    ],
)
def test_job_rejects_unsupported_option(run, capsys, job, option):
    with pytest.raises(SystemExit):
        run(f"stream {job} --files @topic --output @out {option}")
    assert f"cannot use {option.split()[0]}" in capsys.readouterr().err


def test_monitors_support_wall_clock_lateness(run, read, tmp_path):
    run("publish @orders --files @topic")
    for job in "monitor", "consumer-lag":
        run(
            f"stream {job} --files @topic --output @{job} --finish --start earliest --clock wall"
        )
    assert (
        json.loads((tmp_path / "monitor" / "metrics.json").read_text())[
            "late_event_count"
        ]
        == 4
    )
    lag_df = read(
        "consumer-lag/consumer_lag", "late_on_arrival_count", "late_by_lag_count"
    )
    assert_same_rows(lag_df, [(0, 4)])
