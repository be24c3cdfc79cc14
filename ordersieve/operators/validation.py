"""Validate orders against rules and split them into valid and quarantined records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.rules import (
    ORDER_RULES,
    Rule,
    any_check_fails,
    failed_rule_names,
)
from ordersieve.functions.times import utc_date


class ValidationSplit(NamedTuple):
    """Valid and quarantined records; each input row is in exactly one of the two."""

    valid: DataFrame
    quarantine: DataFrame


def with_bad_record_flag(
    orders: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Add a non-null `is_bad_record` flag that is true if the row fails any rule."""
    return orders.withColumn("is_bad_record", any_check_fails(rules))


def with_rule_results(
    orders: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Add a boolean column named after each rule that is true if the row fails that rule."""
    return orders.withColumns({rule.name: rule.fires() for rule in rules})


def with_rejection_reasons(
    orders: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Add `reasons`, the comma-separated names of the failed rules."""
    return orders.withColumn("reasons", failed_rule_names(rules))


def split(validated: DataFrame) -> ValidationSplit:
    """Split rows by `is_bad_record`. Only the quarantine output keeps that column."""
    is_bad = F.col("is_bad_record")
    return ValidationSplit(
        validated.filter(~is_bad).drop("is_bad_record"), validated.filter(is_bad)
    )


def filter_valid_orders(
    orders: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Return the orders that pass all rules, including duplicates."""
    return orders.filter(~any_check_fails(rules))


def filter_rejected_orders(
    orders: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Return the orders that fail any rule, with the `is_bad_record` flag."""
    return with_bad_record_flag(orders, rules).filter("is_bad_record")


def summarize_daily_rejections(
    orders: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Count rejections by arrival date and set of failed rules, with their share of daily rows."""
    reason_counts = (
        with_rejection_reasons(orders, rules)
        .groupBy(utc_date("arrived_at").alias("arrival_date"), "reasons")
        .agg(F.count("*").alias("row_count"), F.min("msg_offset").alias("first_offset"))
    )
    daily_row_count = F.sum("row_count").over(Window.partitionBy("arrival_date"))
    return reason_counts.select(
        "arrival_date",
        "reasons",
        "row_count",
        (100 * F.col("row_count") / daily_row_count).alias("share_pct"),
        "first_offset",
    ).filter(F.col("reasons") != "")
