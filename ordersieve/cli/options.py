"""CLI options shared by multiple commands."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from ordersieve.functions.rules import SETTLED_STATUSES, Rule, build_order_rules
from ordersieve.operators.rule_sets import load_rule_sets


class UsageError(Exception):
    """Raised when command-line options are invalid or incompatible."""


def get_docstring_summary(obj: object) -> str:
    """Return the first line of an object's docstring."""
    return inspect.getdoc(obj).splitlines()[0]


class CommandRegistry:
    """Registers subcommands, using each action's docstring summary as its help text."""

    def __init__(self, parser: ArgumentParser) -> None:
        self.subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self, name: str, action: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        summary = get_docstring_summary(action)
        parser = self.subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(action=action)
        return parser


def add_status_option(parser: ArgumentParser) -> None:
    """Add the `--statuses` option, which sets the valid payment statuses."""
    parser.add_argument(
        "--statuses",
        nargs="+",
        default=SETTLED_STATUSES,
        help="the valid payment statuses",
    )


def add_rule_options(parser: ArgumentParser) -> None:
    """Add options to configure the built-in validation rules or use a stored rule set instead."""
    add_status_option(parser)
    parser.add_argument(
        "--rule-set",
        nargs=2,
        metavar=("TABLE", "NAME"),
        help="validate by this set of a Parquet rule table instead of the built-in rules",
    )


def resolve_rules(spark: SparkSession, args: Namespace) -> Sequence[Rule]:
    """Return the validation rules selected by the options from `add_rule_options`."""
    if not args.rule_set:
        return build_order_rules(args.statuses)
    if args.statuses is not SETTLED_STATUSES:
        raise UsageError(
            "--statuses adjusts the built-in rules, which --rule-set replaces"
        )
    path, name = args.rule_set
    rule_sets = load_rule_sets(spark.read.parquet(path))
    if name not in rule_sets:
        raise UsageError(f"{path} has no rule set {name!r}, only {sorted(rule_sets)}")
    return rule_sets[name]
