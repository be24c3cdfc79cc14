"""Analyze counter snapshots and scraped gauges across quality monitors."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.maintenance.metrics import load_snapshots
from ordersieve.models.quality_anomalies import score_batches
from ordersieve.operators import gauges, snapshots
from ordersieve.operators.health import evaluate_stream_health
from ordersieve.operators.snapshots import parse_snapshots
from ordersieve.sources.dataset import read_table
from ordersieve.sources.workspace import create_workspace


def export_latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's latest readable snapshot as nine named gauges."""
    return snapshots.get_latest_gauges(
        parse_snapshots(_read_snapshots(spark, data_dir))
    )


def load_metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load counter snapshots into a typed history table, handling monitor restarts and retries."""
    workspace = create_workspace(spark, "snapshots")
    return load_snapshots(
        _read_snapshots(spark, data_dir),
        f"{workspace}/history",
        f"{workspace}/unreadable",
    )


def gauge_series_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the five-second gauge series that a dashboard would have shown."""
    return snapshots.build_gauge_series(
        parse_snapshots(_read_snapshots(spark, data_dir))
    )


def snapshots_missed_by_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches and bad records in snapshots overwritten before being scraped."""
    return snapshots.count_unscraped_snapshots(
        parse_snapshots(_read_snapshots(spark, data_dir))
    )


def quality_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch by how far its counter distribution deviates from its monitor's baseline."""
    return score_batches(parse_snapshots(_read_snapshots(spark, data_dir)))


def gauge_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample five-second gauge samples to one row per minute for long-term trends."""
    return gauges.downsample(_read_samples(spark, data_dir))


def gauge_scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a monitor could not be scraped and its dashboard had no data."""
    return gauges.find_scrape_gaps(_read_samples(spark, data_dir))


def gauge_stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gauges stale for a minute or more, the only sign that a monitor or its input stopped."""
    return gauges.find_stale_runs(_read_samples(spark, data_dir))


def bad_data_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a monitor's bad record rate stayed above five percent."""
    return gauges.find_high_bad_data_episodes(_read_samples(spark, data_dir))


def dashboard_health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored stream's health status, with the reason and supporting metrics."""
    return evaluate_stream_health(_read_samples(spark, data_dir))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_snapshots")


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gauge_samples")
