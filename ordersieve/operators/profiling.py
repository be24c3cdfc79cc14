"""Data profiling for quality issues that the validation rules do not classify or detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ordersieve.functions.numbers import is_finite
from ordersieve.functions.payloads import decode_utf8, json_value_types
from ordersieve.functions.times import utc_date
from ordersieve.schema import ORDER_FIELDS, ORDER_PAYLOAD

NUMERIC_FIELDS = tuple(
    f.name for f in ORDER_PAYLOAD if isinstance(f.dataType, NumericType)
)
AMOUNT_TOLERANCE = 0.005


def profile_fields_by_day(orders: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and max length per arrival date and field.

    Rows are pre-aggregated by value, so each value is measured once and no field is a hot key.
    """

    def build_field_struct(field: str) -> Column:
        value, null_value = F.col(field), F.lit(None)
        text, number = (
            (null_value, value) if field in NUMERIC_FIELDS else (value, null_value)
        )
        return F.struct(
            F.lit(field).alias("field_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    value_counts = (
        orders.withColumn("arrival_date", utc_date("arrived_at"))
        .select(
            "arrival_date", F.inline(F.array(*map(build_field_struct, ORDER_FIELDS)))
        )
        .groupBy("arrival_date", "field_name", "text", "number")
        .count()
    )
    is_null = F.isnull("text") & F.isnull("number")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy("arrival_date", "field_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_rows_where(F.trim("text") == "").alias("blank_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.length("text")).alias("max_length"),
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Compare the top-level keys and JSON types that producers send with the order schema.

    Payloads that are not JSON objects are grouped into one row with a null `field_name`.
    """
    key_types = F.map_entries(json_value_types(decode_utf8(F.col("payload"))))
    unreadable_entry = F.struct(
        F.lit(None).alias("key"), F.lit("unreadable").alias("value")
    )
    entries = F.inline(F.coalesce(key_types, F.array(unreadable_entry))).alias(
        "field_name", "json_type"
    )
    key_stats = (
        messages.select("arrived_at", entries)
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    field = F.col("field_name")
    declared_type = F.when(field.isin(*NUMERIC_FIELDS), "number").otherwise("string")
    schema_status = (
        F.when(field.isNull(), "unreadable")
        .when(~field.isin(*ORDER_FIELDS), "unknown_key")
        .when(F.col("json_type").isin(F.lit("null"), declared_type), "expected")
        .otherwise("wrong_type")
    )
    return key_stats.select(
        field,
        "json_type",
        schema_status.alias("verdict"),
        "message_count",
        "first_seen",
        "last_seen",
    )


def find_amount_errors(
    orders: DataFrame, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Find orders with a non-finite amount or price, or an amount that is not quantity * price."""
    expected_amount = F.when(
        is_finite("unit_price"), F.col("quantity") * F.col("unit_price")
    )
    error_type = F.when(
        ~is_finite("unit_price") | ~is_finite("total_amount"), "not_finite"
    ).when(F.abs(F.col("total_amount") - expected_amount) > tolerance, "mismatch")
    return orders.select(
        "event_id",
        "order_id",
        "quantity",
        "unit_price",
        "total_amount",
        expected_amount.alias("expected_amount"),
        error_type.alias("problem"),
    ).filter(F.isnotnull("problem"))
