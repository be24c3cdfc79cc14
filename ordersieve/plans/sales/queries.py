"""Batch and streaming query plans for revenue and order volume."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.maintenance.clean_table import DailySales
from ordersieve.models.volume_forecast import forecast_latest_day
from ordersieve.operators import sales
from ordersieve.operators.dedup import clean_orders
from ordersieve.plans.inputs import (
    read_archived_orders,
    read_raw_archive,
    read_clean_archive,
    read_recorded_messages,
    read_recorded_orders,
    open_recorded_topic,
)
from ordersieve.sources.workspace import create_workspace
from ordersieve.streaming.analytics import ORDERS_PER_MINUTE, OrderAnalytics
from ordersieve.streaming.clean_sales import CleanSales, SlidingSales
from ordersieve.streaming.raw_sales import (
    ClosedWindowSales,
    RawCategorySales,
    RawSalesHistory,
    RawWindowedSales,
)


def backfill_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category, city and failed-payment reports from clean archived orders."""
    clean_df = read_clean_archive(spark, data_dir, *sales.get_required_columns())
    return sales.format_report_totals(sales.compute_report_totals(clean_df))


def backfill_raw_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per category over all archived rows, matching the unvalidated stream."""
    return sales.sum_revenue_by(read_raw_archive(spark, data_dir), "product_category")


def backfill_raw_minute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per minute and category over all archived rows with an event time."""
    return sales.compute_windowed_revenue(
        read_archived_orders(spark, data_dir), "product_category"
    )


def top_cities_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten cities by revenue from clean orders."""
    clean_df = read_clean_archive(
        spark, data_dir, "event_time", "shipping_city", "total_amount"
    )
    return sales.get_top_cities_per_day(clean_df)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of clean revenue by date, category and city, with all subtotals."""
    dimensions = "event_time", "product_category", "shipping_city"
    measures = "quantity", "total_amount", "payment_status"
    return sales.build_revenue_cube(
        read_clean_archive(spark, data_dir, *dimensions, *measures)
    )


def orders_per_minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clean orders per minute with the preceding 15 minutes to show spikes and drops."""
    return sales.compute_minute_trend(read_clean_archive(spark, data_dir, "event_time"))


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's raw revenue from invalid rows, duplicates and failed payments."""
    return sales.compute_revenue_breakdown(read_archived_orders(spark, data_dir))


def minute_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much later deliveries revise a minute's raw category revenue."""
    return sales.find_minute_revisions(read_archived_orders(spark, data_dir))


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's hourly message counts per category to show spikes and drops."""
    return forecast_latest_day(read_raw_archive(spark, data_dir))


def restate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily category sales from the archive, then merge the topic's new and late orders.

    Only dates with new events are rewritten, and events are never double-counted.
    """
    daily_sales = DailySales(spark, create_workspace(spark, "daily-sales"))
    daily_sales.rebuild(read_clean_archive(spark, data_dir, *DailySales.COLUMNS))
    daily_sales.restate(
        clean_orders(read_recorded_orders(spark, data_dir), DailySales.COLUMNS)
    )
    return daily_sales.totals.read()


def stream_raw_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue per category over the unvalidated stream."""
    job = RawCategorySales(spark, create_workspace(spark, "raw-sales"))
    return job.run(open_recorded_topic(spark, data_dir)).result()


def stream_raw_minute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue per event-time minute and category over the unvalidated stream."""
    job = RawWindowedSales(spark, create_workspace(spark, "raw-sales"))
    return job.run(open_recorded_topic(spark, data_dir)).result()


def stream_closed_minute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit raw category revenue once per one-minute window as it closes, with bounded state."""
    job = ClosedWindowSales(spark, create_workspace(spark, "closed-sales"))
    return job.replay(read_recorded_messages(spark, data_dir)).result()


def stream_running_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of running raw revenue per category after each delivery."""
    job = RawSalesHistory(spark, create_workspace(spark, "sales-history"))
    return job.replay(read_recorded_messages(spark, data_dir)).result()


def stream_clean_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue per category over the validated, deduplicated stream."""
    return _running_report(spark, data_dir, sales.CATEGORY_SALES)


def stream_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue per shipping city over the validated, deduplicated stream."""
    return _running_report(spark, data_dir, sales.CITY_SALES)


def stream_failed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running failed-payment counts per method over the validated, deduplicated stream."""
    return _running_report(spark, data_dir, sales.FAILED_PAYMENTS)


def stream_orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean order events per minute, emitting each window once when it closes."""
    job = OrderAnalytics(
        spark, create_workspace(spark, "minutes"), outputs=(ORDERS_PER_MINUTE,)
    )
    job.replay(read_recorded_messages(spark, data_dir)).finish()
    return job.minutes.closed.read().drop("closed_after_batch_id")


def stream_idle_minute_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per minute, closing windows as soon as the topic is idle.

    Each row includes the delivery after which its window closed.
    """
    workspace_dir = create_workspace(spark, "minutes")
    job = OrderAnalytics(
        spark, workspace_dir, outputs=(ORDERS_PER_MINUTE,), close_when_idle=True
    )
    return job.replay(read_recorded_messages(spark, data_dir)).minutes.closed.read()


def stream_sliding_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clean revenue per category in five-minute windows that slide every minute."""
    job = SlidingSales(spark, create_workspace(spark, "sliding-sales"))
    return job.replay(read_recorded_messages(spark, data_dir)).result()


def _running_report(
    spark: SparkSession, data_dir: str, report: sales.Report
) -> DataFrame:
    job = CleanSales(spark, create_workspace(spark, "clean-sales"), reports=(report,))
    return job.replay(read_recorded_messages(spark, data_dir)).totals.read(report)
