"""Run the orders job, rebuild or query its tables, or compute one report."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.corrections import digits_as_integer, fill_from
from orderflow.functions.times import HOUR
from orderflow.job import OrdersJob
from orderflow.operators.quality import count_rows
from orderflow.operators.trends import WATERMARK_DELAY
from orderflow.plans.catalog import PLANS
from orderflow.reports import REPORTS
from orderflow.session import build_session
from orderflow.sources.landing import create_landing_folder_feed


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.action(options)


def _run(options: argparse.Namespace) -> None:
    inbound = create_landing_folder_feed(
        _get_session(),
        options.inbound,
        options.now,
        use_file_times=options.use_file_times,
        max_files_per_batch=options.max_files_per_batch,
    )
    _build_job(options).run(inbound, options.now)


def _full_refresh(options: argparse.Namespace) -> None:
    _build_job(options).full_refresh(options.now)


def _release(options: argparse.Namespace) -> None:
    _build_job(options).release_due_orders(options.now)


def _reload(options: argparse.Namespace) -> None:
    fill_corrections = [
        fill_from(member, source_member) for member, source_member in options.fill
    ]
    _build_job(options).reload_quarantine(
        [*fill_corrections, *map(digits_as_integer, options.integer)], options.now
    )


def _inspect(options: argparse.Namespace) -> None:
    report = REPORTS[options.name]
    _write_or_show(
        report(
            _get_session(),
            options.root,
            **_get_provided_options(options, report, "instant"),
        ),
        options.output,
    )


def _sql(options: argparse.Namespace) -> None:
    for name, df in OrdersJob(_get_session(), options.root).datasets().items():
        df.createOrReplaceTempView(name)
    _write_or_show(_get_session().sql(options.statement), options.output)


def _status(options: argparse.Namespace) -> None:
    count_rows(OrdersJob(_get_session(), options.root).datasets()).show()


def _superseded(options: argparse.Namespace) -> None:
    for folder in OrdersJob(_get_session(), options.root).superseded():
        print(folder.uri)


def _list_reports(_: argparse.Namespace) -> None:
    for name, plan in sorted(PLANS.items()):
        print(f"{name}: {inspect.getdoc(plan)}")


def _report(options: argparse.Namespace) -> None:
    plan = PLANS[options.name]
    kwargs = _get_provided_options(options, plan, "now", "root")
    _write_or_show(plan(_get_session(), options.data_dir, **kwargs), options.output)


def _get_provided_options(
    options: argparse.Namespace, func: Callable, *names: str
) -> dict[str, object]:
    """Return the options in ``names`` that were set. Exit unless ``func`` accepts all of them."""
    provided = {name: value for name in names if (value := getattr(options, name))}
    if unsupported := sorted(
        provided.keys() - inspect.signature(func).parameters.keys()
    ):
        raise SystemExit(f"{options.name} takes no --{unsupported[0]}")
    return provided


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("orderflow")


def _build_job(options: argparse.Namespace) -> OrdersJob:
    return OrdersJob(
        _get_session(),
        options.root,
        options.deployment,
        expectations=dict(options.expect),
        watermark_delay=options.watermark_hours * HOUR,
    )


def _build_parser() -> argparse.ArgumentParser:
    root_parent = argparse.ArgumentParser(add_help=False)
    root_parent.add_argument(
        "--root", required=True, help="folder of the job's tables and checkpoints"
    )
    job_parent = argparse.ArgumentParser(add_help=False, parents=[root_parent])
    job_parent.add_argument(
        "--deployment", default="orders", help="name under which runs are logged"
    )
    job_parent.add_argument(
        "--now", type=datetime.fromisoformat, help="ISO time; default: the clock"
    )
    job_parent.add_argument(
        "--watermark-hours",
        type=float,
        default=WATERMARK_DELAY / HOUR,
        help="how long the trends wait for late events; default: %(default)s",
    )
    assignment_kwargs = {"type": _parse_assignment, "action": "append", "default": []}
    job_parent.add_argument(
        "--expect",
        metavar="NAME=SQL",
        help="count a condition in the log",
        **assignment_kwargs,
    )
    query_parent = argparse.ArgumentParser(add_help=False)
    query_parent.add_argument(
        "--output", help="new Parquet folder; default: show the first rows"
    )

    parser = argparse.ArgumentParser(prog="orderflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[job_parent], help="take new files through every layer"
    )
    run_parser.add_argument(
        "--inbound", required=True, help="folder in which producers drop JSON files"
    )
    run_parser.add_argument(
        "--max-files-per-batch", type=int, help="split a backlog into batches"
    )
    run_parser.add_argument(
        "--use-file-times",
        action="store_true",
        help="take modification times as landing times",
    )
    run_parser.set_defaults(action=_run)

    refresh_parser = subparsers.add_parser(
        "full-refresh", parents=[job_parent], help="rebuild all from bronze"
    )
    refresh_parser.set_defaults(action=_full_refresh)

    release_parser = subparsers.add_parser(
        "release", parents=[job_parent], help="load orders whose date has come"
    )
    release_parser.set_defaults(action=_release)

    reload_parser = subparsers.add_parser(
        "reload", parents=[job_parent], help="correct and load rejected records"
    )
    reload_parser.add_argument(
        "--fill",
        metavar="MEMBER=MISNAMED",
        help="use a misnamed member",
        **assignment_kwargs,
    )
    reload_parser.add_argument(
        "--integer",
        metavar="MEMBER",
        action="append",
        default=[],
        help="accept quoted digits",
    )
    reload_parser.set_defaults(action=_reload)

    inspect_parser = subparsers.add_parser(
        "inspect",
        parents=[root_parent, query_parent],
        help="report on the job's tables",
    )
    inspect_parser.add_argument("name", choices=list(REPORTS))
    inspect_parser.add_argument(
        "--instant", type=datetime.fromisoformat, help="ISO time of the order book"
    )
    inspect_parser.set_defaults(action=_inspect)

    sql_parser = subparsers.add_parser(
        "sql", parents=[root_parent, query_parent], help="query the job's tables"
    )
    sql_parser.add_argument(
        "statement", help="Spark SQL over bronze, quarantine, history, run_log, ..."
    )
    sql_parser.set_defaults(action=_sql)

    status_parser = subparsers.add_parser(
        "status", parents=[root_parent], help="count the rows of every table"
    )
    status_parser.set_defaults(action=_status)

    superseded_parser = subparsers.add_parser(
        "superseded", parents=[root_parent], help="list obsolete folders"
    )
    superseded_parser.set_defaults(action=_superseded)

    subparsers.add_parser("list", help="describe every plan").set_defaults(
        action=_list_reports
    )

    report_parser = subparsers.add_parser(
        "report", parents=[query_parent], help="compute a plan over an archive"
    )
    report_parser.add_argument(
        "name", choices=sorted(PLANS), metavar="name", help="see the list command"
    )
    report_parser.add_argument(
        "data_dir", help="folder that holds the input tables as <name>.parquet"
    )
    report_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the plan's clock, if any"
    )
    report_parser.add_argument(
        "--root", help="folder for the plan's tables, if it keeps any"
    )
    report_parser.set_defaults(action=_report)
    return parser
