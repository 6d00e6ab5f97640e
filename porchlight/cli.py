"""Command-line interface. Spark settings, such as the master URL, come from spark-submit or the Spark configuration."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from porchlight import catalog
from porchlight.plans.accounts.job import (
    EVERY_FINDING,
    ONE_PER_PREMISE,
    run_accounts_job,
)
from porchlight.plans.lookups.responders import LiveResponder
from porchlight.plans.worklist.job import run_address_status
from porchlight.schemas import MASTER_ADDRESSES_SCHEMA
from porchlight.session import build_session
from porchlight.sources.database import DatabaseTable
from porchlight.sources.dataset import Dataset
from porchlight.sources.service import CallPolicy, HttpLookup
from porchlight.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data", help="folder of the input tables")
    common.add_argument("store", help="folder of the stored tables")
    common.add_argument(
        "--rebuild", action="store_true", help="start again from the master table"
    )
    common.add_argument(
        "--city",
        action="append",
        default=[],
        help="work on this city only; may be repeated",
    )
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the run's stamp; repeat it to restart a live run",
    )
    common.add_argument(
        "--live",
        nargs=2,
        metavar=("PREMISE_URL", "STATUS_URL"),
        help="call these; do not read the logs",
    )
    common.add_argument(
        "--workers",
        type=int,
        default=CallPolicy.workers,
        help="live calls in flight at once",
    )
    common.add_argument(
        "--max-attempts",
        type=int,
        default=CallPolicy.max_attempts,
        help="live calls per key",
    )
    common.add_argument(
        "--calls-per-second", type=float, help="ceiling on the rate of live calls"
    )
    common.add_argument(
        "--keys-per-commit",
        type=int,
        default=CallPolicy.keys_per_commit,
        help="for each live worker",
    )
    common.add_argument(
        "--passes",
        type=int,
        default=2,
        help="how often a live run goes over its unanswered keys",
    )
    common.add_argument(
        "--pass-wait",
        type=float,
        default=CallPolicy.pass_wait,
        help="seconds between those passes",
    )
    common.add_argument(
        "--master-table",
        nargs=2,
        metavar=("JDBC_URL", "TABLE"),
        help="read the addresses from there",
    )
    common.add_argument(
        "--publish",
        nargs=2,
        metavar=("JDBC_URL", "TABLE"),
        help="update this copy of the result",
    )

    parser = argparse.ArgumentParser(prog="porchlight")
    subparsers = parser.add_subparsers(required=True)

    accounts = subparsers.add_parser(
        "accounts", parents=[common], help="rebuild or refresh the account table"
    )
    accounts.add_argument(
        "--one-per-premise", action="store_true", help="keep one row per premise"
    )
    accounts.set_defaults(command=_run_accounts_command)

    addresses = subparsers.add_parser(
        "addresses", parents=[common], help="start or resume the per-address job"
    )
    addresses.add_argument(
        "--retry-errors",
        action="store_true",
        help="also take up addresses whose lookup failed",
    )
    addresses.set_defaults(command=_run_addresses_command)

    query = subparsers.add_parser(
        "query", help="run any entry point with its default parameters"
    )
    query.add_argument("name", choices=catalog.entry_points(), metavar="name")
    query.add_argument("data", help="folder of the input tables")
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    query.set_defaults(command=_run_query_command)

    subparsers.add_parser("list", help="describe the entry points").set_defaults(
        command=_list_queries
    )
    return parser


def _build_job_arguments(options: argparse.Namespace) -> dict:
    spark = build_session()
    store = Store.open(spark, options.store)
    run_time = options.run_time or datetime.now()
    responder = None
    if options.live:
        policy_fields = (
            "workers",
            "max_attempts",
            "calls_per_second",
            "keys_per_commit",
            "passes",
            "pass_wait",
        )
        policy = CallPolicy(**{name: getattr(options, name) for name in policy_fields})
        responder = LiveResponder(
            *map(HttpLookup, options.live), store.for_run(run_time), policy
        )
    print(f"Run time: {run_time.isoformat()}")
    master = (
        options.master_table
        and DatabaseTable(
            spark, *options.master_table, MASTER_ADDRESSES_SCHEMA, "address_id"
        ).read()
    )
    dataset = Dataset(spark, options.data, master=master)
    return {
        "data": dataset,
        "store": store,
        "rebuild": options.rebuild,
        "run_time": run_time,
        "responder": responder,
    }


def _run_accounts_command(options: argparse.Namespace) -> None:
    rules = ONE_PER_PREMISE if options.one_per_premise else EVERY_FINDING
    accounts = run_accounts_job(
        **_build_job_arguments(options), city=options.city, rules=rules
    )
    _report_job_result(options, "account", accounts)


def _run_addresses_command(options: argparse.Namespace) -> None:
    statuses = run_address_status(
        **_build_job_arguments(options),
        cities=options.city,
        retry_errors=options.retry_errors,
    )
    _report_job_result(options, "per-address", statuses)


def _report_job_result(
    options: argparse.Namespace, table_label: str, df: DataFrame
) -> None:
    if options.publish:
        DatabaseTable(
            df.sparkSession, *options.publish, df.schema, "object_id"
        ).publish(df)
    print(f"The {table_label} table holds {df.count()} rows.")


def _run_query_command(options: argparse.Namespace) -> None:
    result = catalog.entry_points()[options.name](build_session(), options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, function in sorted(catalog.entry_points().items()):
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
