"""Revenue and order count aggregations.

Revenue is the sum of `total_amount` regardless of payment status, so failed payments are included
unless a column states otherwise. Duplicate and invalid rows are included if present in the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.money import (
    to_exact_amount,
    exact_sum,
    money_sum,
    round_to_cents,
)
from ordersieve.functions.rules import ORDER_RULES, Rule
from ordersieve.functions.times import (
    MINUTE,
    floor_timestamp,
    format_interval,
    period_index,
    period_start,
    utc_date,
)
from ordersieve.operators.dedup import clean_orders
from ordersieve.operators.validation import with_bad_record_flag
from ordersieve.schema import FAILED, SUCCESS


@dataclass(frozen=True)
class RevenueReport:
    """Revenue grouped by `key`, with `figure` as the output column name."""

    name: str
    key: str
    figure: str

    figure_type = "double"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key, "total_amount"

    def applies(self) -> Column:
        return F.lit(True)

    def contribution(self) -> Column:
        return to_exact_amount("total_amount")


@dataclass(frozen=True)
class FailureReport:
    """Failed payment counts grouped by `key`; groups with no failures are omitted."""

    name: str
    key: str
    figure: str

    figure_type = "long"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key, "payment_status"

    def applies(self) -> Column:
        return F.col("payment_status") == FAILED

    def contribution(self) -> Column:
        return to_exact_amount(F.lit(1))


Report = RevenueReport | FailureReport

CATEGORY_SALES = RevenueReport("category_sales", "product_category", "total_sales")
CITY_SALES = RevenueReport("city_sales", "shipping_city", "city_sales")
FAILED_PAYMENTS = FailureReport("failed_payments", "payment_method", "count")
SALES_REPORTS = (CATEGORY_SALES, CITY_SALES, FAILED_PAYMENTS)


def get_required_columns(reports: Sequence[Report] = SALES_REPORTS) -> list[str]:
    """Return the order columns required by `reports`."""
    return list(
        dict.fromkeys(column for report in reports for column in report.columns)
    )


def sum_revenue_by(
    orders: DataFrame, key: str, alias: str = "total_sales"
) -> DataFrame:
    """Sum revenue by `key`; null keys form their own group."""
    return orders.groupBy(key).agg(money_sum("total_amount").alias(alias))


def compute_report_totals(
    orders: DataFrame,
    reports: Sequence[Report] = SALES_REPORTS,
    previous_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute `output_name`, `group_key` and `total` for all reports in one pass and one shuffle.

    Totals are exact, so `previous_totals` can be merged in without accumulating rounding error.
    """
    report_structs = [
        F.struct(
            F.lit(report.name).alias("output_name"),
            F.col(report.key).alias("group_key"),
            report.contribution().alias("total"),
            report.applies().alias("applies"),
        )
        for report in reports
    ]
    amounts = (
        orders.select(F.inline(F.array(*report_structs)))
        .filter("applies")
        .drop("applies")
    )
    if previous_totals is not None:
        amounts = previous_totals.unionByName(amounts)
    return amounts.groupBy("output_name", "group_key").agg(
        exact_sum("total").alias("total")
    )


def format_report_totals(totals: DataFrame) -> DataFrame:
    """Round each total from `compute_report_totals` to cents and return it as `figure`."""
    return totals.select(
        "output_name", "group_key", round_to_cents("total").alias("figure")
    )


def extract_report(totals: DataFrame, report: Report) -> DataFrame:
    """Extract one report from `compute_report_totals` output, using the report's column names."""
    return totals.filter(F.col("output_name") == report.name).select(
        F.col("group_key").alias(report.key),
        round_to_cents("total").cast(report.figure_type).alias(report.figure),
    )


def aggregate_by_window(
    orders: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    size: timedelta = MINUTE,
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate by `keys` and epoch-aligned `event_time` window.

    `window_start` is inclusive and `window_end` exclusive. Null event times are excluded.
    """
    window = F.window(
        "event_time", format_interval(size), format_interval(slide or size)
    )
    grouped = orders.groupBy(window, *keys).agg(*aggregates)
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *grouped.columns[1:],
    )


def compute_windowed_revenue(
    orders: DataFrame, key: str, size: timedelta = MINUTE
) -> DataFrame:
    """Sum revenue by tumbling window and `key`."""
    return aggregate_by_window(
        orders, [key], [money_sum("total_amount").alias("total_sales")], size
    )


def count_orders_per_window(orders: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Count order events (not distinct orders) per tumbling window."""
    return aggregate_by_window(orders, [], [F.count("*").alias("orders_count")], size)


def compute_minute_trend(orders: DataFrame, baseline_minutes: int = 15) -> DataFrame:
    """Count orders per non-empty minute, with the previous minute's count and a trailing average.

    Each minute's count is exploded onto the following minutes to avoid sorting the series.
    """
    minute_counts = orders.groupBy(
        period_index("event_time", MINUTE).alias("minute")
    ).count()
    lag_offsets = F.explode(F.sequence(F.lit(0), F.lit(baseline_minutes))).alias("age")
    age = F.col("age")

    def count_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        minute_counts.select("*", lag_offsets)
        .groupBy(period_start(F.col("minute") + age, MINUTE).alias("window_start"))
        .agg(
            count_orders_if(age == 0).alias("orders_count"),
            count_orders_if(age == 1).alias("previous_count"),
            (count_orders_if(age > 0) / baseline_minutes).alias("baseline"),
        )
        .filter(F.col("orders_count") > 0)
    )


def get_top_cities_per_day(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cities by revenue for each event date, breaking ties by ascending name.

    Each task keeps only its local top `limit` cities per date before the final ranking.
    """
    city_totals = orders.groupBy(
        utc_date("event_time").alias("event_date"), "shipping_city"
    ).agg(
        F.count("*").alias("orders_count"),
        money_sum("total_amount").alias("city_sales"),
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc_nulls_last("city_sales"), "shipping_city"
    )
    return city_totals.select(
        "event_date",
        F.row_number().over(rank_window).alias("city_rank"),
        "shipping_city",
        "orders_count",
        "city_sales",
    ).filter(F.col("city_rank") <= limit)


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Build a sales cube by event date, category and city; a null dimension marks a subtotal.

    Orders are pre-aggregated at the finest grain, so only those rows expand to eight grouping sets.
    """
    dimensions = ("event_date", "product_category", "shipping_city")
    paid_amount = F.when(F.col("payment_status") == SUCCESS, F.col("amount"))
    pre_aggregated = (
        orders.withColumns(
            {
                "event_date": utc_date("event_time"),
                "amount": to_exact_amount("total_amount"),
            }
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("orders_count"),
            F.sum("quantity").alias("units"),
            exact_sum("amount").alias("total"),
            exact_sum(paid_amount).alias("paid"),
        )
    )
    return pre_aggregated.cube(*dimensions).agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("units").alias("units"),
        round_to_cents(exact_sum("total"), default=0.0).alias("total_sales"),
        round_to_cents(exact_sum("paid"), default=0.0).alias("paid_sales"),
    )


def compute_revenue_breakdown(
    orders: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Break down raw revenue per category into invalid, duplicate and clean revenue.

    Duplicate revenue is computed as valid revenue minus clean revenue, which avoids joining
    each row back to the first occurrence of its event.
    """
    amount = F.col("amount")
    is_bad_record = F.col("is_bad_record")
    raw_amounts = (
        with_bad_record_flag(orders, rules)
        .withColumn("amount", to_exact_amount("total_amount"))
        .groupBy("product_category", is_bad_record)
        .agg(exact_sum(amount).alias("amount"))
        .select(
            "product_category",
            amount.alias("raw_sales"),
            F.when(is_bad_record, amount).alias("invalid_sales"),
            F.when(~is_bad_record, amount).alias("duplicate_sales"),
        )
    )
    clean_amounts = (
        clean_orders(
            orders, ("product_category", "total_amount", "payment_status"), rules
        )
        .withColumn("amount", to_exact_amount("total_amount"))
        .select(
            "product_category",
            to_exact_amount(-F.col("total_amount")).alias("duplicate_sales"),
            amount.alias("clean_sales"),
            F.when(F.col("payment_status") == FAILED, amount).alias("failed_sales"),
        )
    )
    combined = raw_amounts.unionByName(clean_amounts, allowMissingColumns=True)
    return combined.groupBy("product_category").agg(
        *[
            round_to_cents(exact_sum(name), default=0.0).alias(name)
            for name in combined.columns[1:]
        ]
    )


def find_minute_revisions(orders: DataFrame) -> DataFrame:
    """Return initial and final revenue for each minute and category revised by a later batch."""
    group_keys = ("window_start", "product_category")
    batch_sales = (
        orders.filter(F.isnotnull("event_time"))
        .withColumn("window_start", floor_timestamp("event_time", MINUTE))
        .groupBy(*group_keys, "batch_id")
        .agg(exact_sum(to_exact_amount("total_amount")).alias("sales"))
    )
    return (
        batch_sales.groupBy(*group_keys)
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            (F.count("*") - 1).alias("revisions"),
            round_to_cents(F.min_by("sales", "batch_id")).alias("first_sales"),
            round_to_cents(exact_sum("sales")).alias("final_sales"),
        )
        .filter(F.col("revisions") > 0)
    )
