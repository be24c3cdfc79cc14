"""Stateless jobs that process each message independently and append it to a table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StringType

from ordersieve.functions.payloads import decode_utf8
from ordersieve.functions.rules import ORDER_RULES, Rule
from ordersieve.operators.validation import (
    filter_rejected_orders,
    with_rejection_reasons,
    with_bad_record_flag,
)
from ordersieve.operators.wire import decode_payloads, parse_orders
from ordersieve.schema import ENVELOPE, ORDER, QUARANTINED_ORDER, build_schema
from ordersieve.sources.tables import VersionedTable
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.sinks import for_each_batch, to_files

PAYLOAD_TEXT = build_schema(ENVELOPE, value=StringType())
VALIDATED_ORDER = build_schema(ORDER, is_bad_record=BooleanType())
REJECT_WITH_REASONS = build_schema(
    ENVELOPE, event_id=StringType(), reasons=StringType(), payload=StringType()
)


class PayloadTap(StreamJob):
    """Append every raw payload to a table as text; a console previews each micro-batch."""

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.output("payloads"), PAYLOAD_TEXT)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"payloads": for_each_batch(decode_payloads(messages), self._append)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _append(self, payloads: DataFrame, batch_number: int) -> None:
        self.show(
            "payloads",
            batch_number,
            self.table.append(payloads, batch_number).select("value"),
        )


@dataclass(kw_only=True)
class ValidatedIngest(StreamJob):
    """Store every message as a typed order with an `is_bad_record` flag."""

    rules: Sequence[Rule] = ORDER_RULES

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        validated = with_bad_record_flag(parse_orders(messages), self.rules).select(
            *VALIDATED_ORDER.names
        )
        return {"orders": to_files(validated, self.output("orders"))}

    def result(self) -> DataFrame:
        return self.spark.read.schema(VALIDATED_ORDER).parquet(self.output("orders"))


@dataclass(kw_only=True)
class Quarantine(StreamJob):
    """Write every invalid message to a Parquet table, including duplicate and late ones."""

    rules: Sequence[Rule] = ORDER_RULES

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        rejected = filter_rejected_orders(parse_orders(messages), self.rules)
        return {"quarantine": to_files(rejected, self.output("quarantine"))}

    def result(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINED_ORDER).parquet(
            self.output("quarantine")
        )


@dataclass(kw_only=True)
class QuarantineWithReasons(StreamJob):
    """Write rejected messages as JSON lines, with their payload and the rules they failed.

    An unparseable payload leaves only nulls in a typed table; keeping its text allows repair.
    """

    rules: Sequence[Rule] = ORDER_RULES

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        rejected = filter_rejected_orders(
            parse_orders(messages, keep_payload=True), self.rules
        )
        rejected_with_reasons = (
            with_rejection_reasons(rejected, self.rules)
            .withColumn("payload", decode_utf8(F.col("payload")))
            .select(*REJECT_WITH_REASONS.names)
        )
        return {
            "rejects": to_files(rejected_with_reasons, self.output("rejects"), "json")
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(REJECT_WITH_REASONS).json(self.output("rejects"))
