"""Command-line interface: `python -m tillbook <query> <data_dir> [options]`.

Every function in `tillbook.queries` is a subcommand, with its keyword-only arguments as options.
`fetch_orders` and `fetch_rates` ingest into a data directory; `sql` and `superseded` use a warehouse.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, landing, rates
from tillbook.plans import pulls
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.queries.catalog import all_queries
from tillbook.queries.shop import Settings
from tillbook.session import get_session
from tillbook.sources.api import Endpoint
from tillbook.sources.inputs import read_input
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

Query = Callable[..., DataFrame]

# Exit code when any row matches `--fail-on`. Unhandled exceptions exit with 1, usage errors with 2.
EXIT_CONDITION_MET = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parsed = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(
        logging.WARNING if parsed.quiet else logging.INFO
    )
    return parsed.command(get_session(parsed.master), parsed)


def _run_query(spark: SparkSession, parsed: argparse.Namespace) -> int:
    options = {
        option.name: getattr(parsed, option.name)
        for option in _get_query_options(parsed.query)
    }
    settings = Settings(parsed.warehouse_dir, parsed.policy)
    return _output_result(
        parsed.query(spark, parsed.data_dir, settings, **options), parsed
    )


def _fetch_orders(spark: SparkSession, parsed: argparse.Namespace) -> int:
    job = pulls.refetch_gaps if parsed.gaps_only else pulls.pull_orders
    job(spark, parsed.data_dir, parsed.endpoint, parsed.pull_id)
    return 0


def _fetch_rates(spark: SparkSession, parsed: argparse.Namespace) -> int:
    if parsed.warehouse_dir:
        lines_df = Warehouse(spark, parsed.warehouse_dir).clean.read()
    else:
        pages_df = read_input(spark, parsed.data_dir, "order_pages")
        lines_df = cleaning.cast_lines(landing.landed_lines(pages_df))
    pulls.pull_rates(
        rates.required_rate_dates(lines_df), parsed.data_dir, parsed.endpoint
    )
    return 0


def _run_sql(spark: SparkSession, parsed: argparse.Namespace) -> int:
    Warehouse(spark, parsed.warehouse_dir).register_views()
    return _output_result(spark.sql(parsed.statement), parsed)


def _list_superseded(spark: SparkSession, parsed: argparse.Namespace) -> int:
    for path in Warehouse(spark, parsed.warehouse_dir).superseded():
        print(path)
    return 0


def _output_result(df: DataFrame, parsed: argparse.Namespace) -> int:
    if parsed.fail_on:
        df = materialize(df)
    if parsed.output:
        df.write.parquet(parsed.output)
    else:
        df.show(parsed.show, truncate=False)
    return (
        EXIT_CONDITION_MET
        if parsed.fail_on and not df.filter(parsed.fail_on).isEmpty()
        else 0
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    session_parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="else print this many rows"
    )
    output_parser.add_argument(
        "--fail-on",
        help=f"exit with {EXIT_CONDITION_MET} if a row meets this SQL condition",
    )

    parser = argparse.ArgumentParser(
        "tillbook",
        description="Clean order lines, convert them to euros and report on them.",
    )
    commands = parser.add_subparsers(metavar="command", required=True)
    for name, query in all_queries().items():
        description = inspect.getdoc(query)
        query_parser = commands.add_parser(
            name,
            parents=[output_parser],
            help=description.splitlines()[0],
            description=description,
        )
        _add_query_arguments(query_parser, query)

    api_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    api_parser.add_argument(
        "data_dir", help="the folder to whose inputs the answers are added"
    )
    api_parser.add_argument(
        "endpoint", type=_file(Endpoint.from_file), help="a TOML endpoint file"
    )
    orders_parser = commands.add_parser(
        "fetch_orders", parents=[api_parser], help="Page through the order API."
    )
    orders_parser.add_argument(
        "--pull-id", type=int, required=True, help="one number per storefront"
    )
    orders_parser.add_argument(
        "--gaps-only", action="store_true", help="ask only for missing pages"
    )
    orders_parser.set_defaults(command=_fetch_orders)
    rates_parser = commands.add_parser(
        "fetch_rates", parents=[api_parser], help="Ask the rate API."
    )
    rates_parser.add_argument(
        "--warehouse-dir", help="ask for its clean lines' dates, not the pages'"
    )
    rates_parser.set_defaults(command=_fetch_rates)

    sql_parser = commands.add_parser(
        "sql", parents=[output_parser], help="Run Spark SQL on a warehouse."
    )
    sql_parser.add_argument("warehouse_dir")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    superseded_parser = commands.add_parser(
        "superseded",
        parents=[session_parser],
        help="List the folders that no table uses any more.",
    )
    superseded_parser.add_argument("warehouse_dir")
    superseded_parser.set_defaults(command=_list_superseded)
    return parser


def _add_query_arguments(command: argparse.ArgumentParser, query: Query) -> None:
    converters = {
        "int": int,
        "float": float,
        "date": date.fromisoformat,
        "datetime": _parse_datetime,
    }
    converters["Sequence[datetime]"] = _parse_datetime
    command.set_defaults(command=_run_query, query=query)
    command.add_argument("data_dir", help="the folder that holds the inputs")
    command.add_argument("--warehouse-dir", help="the folder in which tables are kept")
    command.add_argument(
        "--policy",
        type=_file(Policy.from_file),
        default=DEFAULT_POLICY,
        help="a TOML policy file",
    )
    for option in _get_query_options(query):
        command.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=converters.get(option.annotation, str),
            nargs="+" if option.annotation.startswith("Sequence") else None,
            default=option.default,
            help="default: %(default)s",
        )


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _parse_datetime(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _file(read: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap `read` as an argparse type that reports a missing or invalid file as a usage error."""

    def load_file(path: str) -> Any:
        try:
            return read(path)
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return load_file
