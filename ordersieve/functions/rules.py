"""Declarative validation rules.

A check is a predicate that flags invalid rows; a rule is a named group of one or more checks.
Checks return true or false, never null, so rules can be combined, negated and counted safely.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersieve.functions.times import micros, micros_between
from ordersieve.schema import FAILED, ORDER_COLUMNS, SUCCESS

SETTLED_STATUSES = (SUCCESS, FAILED)
ALLOWED_LATENESS = timedelta(minutes=2)


class Check(Protocol):
    """Interface for a row-level validation check."""

    def fires(self) -> Column:
        """Return true for rows that fail the check and false otherwise."""


def _false_if_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


@dataclass(frozen=True)
class Required:
    """Flags null values. Empty strings pass."""

    field: str

    def fires(self) -> Column:
        return F.isnull(self.field)


@dataclass(frozen=True)
class Positive:
    """Flags zero and negative values. Null and NaN pass."""

    field: str

    def fires(self) -> Column:
        return _false_if_null(F.col(self.field) <= 0)


@dataclass(frozen=True)
class OneOf:
    """Flags strings with no exact match in `allowed`. Nulls pass."""

    field: str
    allowed: tuple[str, ...]

    def fires(self) -> Column:
        return F.isnotnull(self.field) & ~F.col(self.field).isin(*self.allowed)


@dataclass(frozen=True)
class Timely:
    """Flags late events, whose `event_time` is more than `tolerance` behind `clock`.

    `clock` is a SQL expression. Arrival time gives the same result on replay as in the live
    run; "current_timestamp()" also includes consumer lag.
    """

    clock: str = "arrived_at"
    tolerance: timedelta = ALLOWED_LATENESS

    def fires(self) -> Column:
        delay = micros_between("event_time", F.expr(self.clock))
        return _false_if_null(delay > micros(self.tolerance))


@dataclass(frozen=True)
class Rule:
    """A named validation rule that fails when any of its checks fails."""

    name: str
    checks: tuple[Check, ...]

    def fires(self) -> Column:
        return any_check_fails(self.checks)


def any_check_fails(checks: Iterable[Check]) -> Column:
    """Return whether any of the checks or rules fails, or false if there are none."""
    return reduce(or_, (check.fires() for check in checks), F.lit(False))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of failed rules, in order. Empty for a valid row."""
    return F.concat_ws(",", *[F.when(rule.fires(), rule.name) for rule in rules])


_REQUIRED_FIELD_CHECKS = tuple(
    Required(column) for column in ORDER_COLUMNS if column != "event_type"
)
MISSING_FIELD = Rule("missing_field", _REQUIRED_FIELD_CHECKS)


def build_order_rules(
    allowed_statuses: Iterable[str] = SETTLED_STATUSES,
) -> tuple[Rule, ...]:
    """Build the validation rules that an order must pass to avoid quarantine."""
    return (
        MISSING_FIELD,
        Rule("bad_quantity", (Positive("quantity"),)),
        Rule("bad_unit_price", (Positive("unit_price"),)),
        Rule("bad_total_amount", (Positive("total_amount"),)),
        Rule("bad_status", (OneOf("payment_status", tuple(allowed_statuses)),)),
    )


def build_monitor_flags(
    allowed_statuses: Iterable[str] = SETTLED_STATUSES,
    clock: str = "arrived_at",
    tolerance: timedelta = ALLOWED_LATENESS,
) -> tuple[Rule, ...]:
    """Build the five independent flags counted by the quality monitor.

    These differ from the quarantine rules: `is_bad_record` only means that a required field is
    missing, and the sign of the unit price is not checked.
    """
    return (
        Rule("is_bad_record", _REQUIRED_FIELD_CHECKS),
        Rule("is_invalid_total_amount", (Positive("total_amount"),)),
        Rule("is_invalid_quantity", (Positive("quantity"),)),
        Rule(
            "is_invalid_payment_status",
            (OneOf("payment_status", tuple(allowed_statuses)),),
        ),
        Rule("is_late_event", (Timely(clock, tolerance),)),
    )


ORDER_RULES = build_order_rules()
MONITOR_FLAGS = build_monitor_flags()
