"""Command-line interface to run the batch job, apply an incremental load, run a report or list the reports."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tillscope.catalog import reports
from tillscope.jobs.batch import RETRY_DELAY_SECONDS, STAGES, BatchJob
from tillscope.jobs.incremental import IncrementalJob
from tillscope.session import build_session
from tillscope.sources.database import (
    DEFAULT_MAX_CONNECTIONS,
    PASSWORD_VARIABLE,
    Database,
)
from tillscope.sources.tables import SALES_FEED

_MAX_DISPLAY_ROWS = 60


def _run_batch(args: argparse.Namespace) -> None:
    database = (
        Database.from_environment(args.db_url, args.db_user, args.db_connections)
        if args.db_url
        else None
    )
    spark = build_session()
    job = BatchJob(spark, args.raw_dir, args.out_dir, database, args.retry_delay)
    run = job.run_stage(args.stage) if args.stage else job.run(args.resume)
    run.dataset_table(spark).show(_MAX_DISPLAY_ROWS, truncate=False)


def _apply_load(args: argparse.Namespace) -> None:
    database = Database.from_environment(args.db_url, args.db_user, args.db_connections)
    spark = build_session()
    job = IncrementalJob(spark, args.data_dir, args.out_dir, database)
    months = job.apply(spark.read.schema(SALES_FEED.schema).parquet(args.load))
    print(
        "Rebuilt months:",
        ", ".join(f"{year}-{month:02}" for year, month in sorted(months)) or "none",
    )


def _run_report(args: argparse.Namespace) -> None:
    report = reports()[args.name]
    options = {
        name: value
        for name in ("out_dir", "interval")
        if (value := getattr(args, name))
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(report).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} takes no --{unsupported_options.pop().replace('_', '-')}"
        )
    result_df = report(build_session(), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _list_reports(_: argparse.Namespace) -> None:
    for name, report in reports().items():
        print(f"{name:32}{inspect.getdoc(report).splitlines()[0]}")


def _add_database_options(command: argparse.ArgumentParser, required: bool) -> None:
    url_help = f"JDBC URL to publish to; the password comes from {PASSWORD_VARIABLE}"
    command.add_argument("--db-url", required=required, help=url_help)
    command.add_argument("--db-user", default="tillscope")
    command.add_argument(
        "--db-connections", type=int, default=DEFAULT_MAX_CONNECTIONS, metavar="N"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscope", description="Retail sales analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    batch = subparsers.add_parser(
        "batch", help="take the five raw CSV files to stored results and a database"
    )
    batch.add_argument("raw_dir", help="folder with the five CSV sources")
    batch.add_argument(
        "out_dir", help="folder for the job's tables, results and progress"
    )
    _add_database_options(batch, required=False)
    batch.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )
    mode_group = batch.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    mode_group.add_argument(
        "--stage", choices=STAGES, help="run only this stage, from stored files"
    )
    batch.set_defaults(command=_run_batch)

    apply = subparsers.add_parser(
        "apply",
        help="carry one load of the feed through to the results and the database",
    )
    apply.add_argument(
        "data_dir",
        help="folder with the five source tables, such as the batch job's clean folder",
    )
    apply.add_argument("load", help="Parquet file or folder with the load's deliveries")
    apply.add_argument(
        "out_dir", help="folder in which the tables and results are kept between loads"
    )
    _add_database_options(apply, required=True)
    apply.set_defaults(command=_apply_load)

    report = subparsers.add_parser(
        "report", help="run one report, incremental load or stream"
    )
    report.add_argument("name", choices=reports(), metavar="name")
    report.add_argument(
        "data_dir", help="folder with one <table>.parquet per source table"
    )
    report.add_argument(
        "--out-dir", help="where a report that stores tables keeps them between runs"
    )
    report.add_argument(
        "--interval",
        help="keep a stream running and look for new files this often, e.g. '1 minute'",
    )
    report.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to a new folder",
    )
    report.set_defaults(command=_run_report)

    subparsers.add_parser("list", help="list the reports").set_defaults(
        command=_list_reports
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)
    args.command(args)
