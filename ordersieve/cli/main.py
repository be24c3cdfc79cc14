"""Parse command-line arguments and dispatch to a subcommand."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

import ordersieve
from ordersieve.cli import streams, tables
from ordersieve.cli.options import CommandRegistry, UsageError, get_docstring_summary
from ordersieve.plans.catalog import PLANS
from ordersieve.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name}: {get_docstring_summary(plan)}")
        return
    try:
        args.action(build_session(f"ordersieve {args.command}", args.master), args)
    except UsageError as error:
        parser.error(str(error))


def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a data directory."""
    result_df = PLANS[args.plan](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordersieve", description=ordersieve.__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    commands = CommandRegistry(parser)
    streams.add_commands(commands)
    tables.add_commands(commands)

    run_parser = commands.add("run", run_plan)
    run_parser.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="see the list command"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    commands.subparsers.add_parser("list", help="List the ready-made plans.")
    return parser
