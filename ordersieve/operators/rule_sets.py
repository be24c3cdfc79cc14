"""Rule sets defined in a table, one check per row, instead of in code."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ordersieve.functions.rules import (
    Check,
    OneOf,
    Positive,
    Required,
    Rule,
    any_check_fails,
)
from ordersieve.schema import ORDER

# Each rule adds an expression to the query plan, so cap the rules per pass to limit plan size.
RULES_PER_PASS = 256

_VIOLATIONS_TYPE = (
    "array<struct<rule_set:string,rule_name:string,"
    "checked_rows:bigint,violations:bigint,set_violations:bigint>>"
)


def load_rule_sets(rule_table: DataFrame) -> dict[str, tuple[Rule, ...]]:
    """Load the table's rule sets, keyed by name, for use with any operator or job.

    Rows that share `rule_set` and `rule_name` form one rule. A check of an unknown kind, or on
    a field that does not exist or has the wrong type, is skipped; its rule is still returned.
    """
    checks: dict[str, dict[str, list[Check | None]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for row in rule_table.orderBy("rule_id").toLocalIterator():
        checks[row.rule_set][row.rule_name].append(_parse_check(row))
    return {
        rule_set: tuple(
            Rule(name, _merge_checks(rule_checks))
            for name, rule_checks in rules.items()
        )
        for rule_set, rules in checks.items()
    }


def _parse_check(row: Row) -> Check | None:
    if row.field_name not in ORDER.names:
        return None
    field_type = ORDER[row.field_name].dataType
    if row.kind == "required":
        return Required(row.field_name)
    if row.kind == "positive" and isinstance(field_type, NumericType):
        return Positive(row.field_name)
    if row.kind == "one_of" and isinstance(field_type, StringType):
        return OneOf(
            row.field_name, tuple(v for v in row.allowed or () if v is not None)
        )
    return None


def _merge_checks(checks: Iterable[Check | None]) -> tuple[Check, ...]:
    """Merge `checks` into an equivalent set with at most one check per kind and field."""
    merged: dict[object, Check] = {}
    for check in filter(None, checks):
        if isinstance(check, OneOf):
            allowed = set(merged.get(check.field, check).allowed) & set(check.allowed)
            merged[check.field] = OneOf(check.field, tuple(sorted(allowed)))
        else:
            merged[check] = check
    return tuple(merged.values())


def count_violations(
    orders: DataFrame,
    rule_sets: Mapping[str, Sequence[Rule]],
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Count the orders that violate each rule and each rule set, in one pass per group of rules."""

    @cache
    def count_failing_rows(checks: tuple[Check, ...]) -> Column:
        return F.count_if(any_check_fails(checks))

    counts, row_count = [], F.count("*")
    for rule_set, rules in rule_sets.items():
        set_violations = count_failing_rows(
            _merge_checks(check for rule in rules for check in rule.checks)
        )
        for rule in rules:
            names = F.lit(rule_set), F.lit(rule.name)
            counts.append(
                F.struct(
                    *names, row_count, count_failing_rows(rule.checks), set_violations
                )
            )
    rule_groups = (
        F.array(*counts[start : start + rules_per_pass])
        .cast(_VIOLATIONS_TYPE)
        .alias("rules")
        for start in range(0, len(counts) or 1, rules_per_pass)
    )
    return reduce(DataFrame.union, map(orders.agg, rule_groups)).select(
        F.inline("rules")
    )
