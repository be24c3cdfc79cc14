"""Batch deduplication. For streams, see `streaming.dedup`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.rules import ORDER_RULES, Rule
from ordersieve.operators.validation import filter_valid_orders
from ordersieve.schema import ORDER_COLUMNS


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str] = ("event_id",),
    order: Column | str = "msg_offset",
) -> DataFrame:
    """Keep the row with the lowest `order` for each key. Tied rows must be exact duplicates.

    Uses an aggregate instead of a ranking window: partial aggregation drops duplicates before
    the shuffle, so even a hot key shuffles only one row per task.
    """
    values = F.struct(*[column for column in df.columns if column not in keys])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(values, order).alias("first"))
        .select(*keys, "first.*")
    )


def clean_orders(
    orders: DataFrame,
    columns: Sequence[str] = ORDER_COLUMNS,
    rules: Sequence[Rule] = ORDER_RULES,
) -> DataFrame:
    """Return `event_id`, `msg_offset` and `columns` from each event's first valid row.

    Validation runs before deduplication, so an invalid duplicate never displaces a valid row.
    All requested columns are shuffled, so pass only those you need.
    """
    output_columns = dict.fromkeys(("event_id", "msg_offset", *columns))
    return deduplicate_by_key(
        filter_valid_orders(orders, rules).select(*output_columns)
    )


def deduplicate_messages(archive: DataFrame, *columns: str) -> DataFrame:
    """Return `msg_offset` and `columns` once per message, even if it was archived repeatedly.

    Rows with the same offset are duplicates, so only the requested columns need to be shuffled.
    """
    return archive.select("msg_offset", *columns).distinct()
