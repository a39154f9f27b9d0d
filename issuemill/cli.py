"""The command line: save a report, or run one of the ready-made queries."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

from issuemill.operators.filters import DEFAULT_OPEN_STATUSES, OpenStatuses
from issuemill.operators.mapping import REPORT_MAPPING, FieldMapping, MappingError
from issuemill.plans.report import LISTINGS, run_report
from issuemill.plans.saved_report import audit_report
from issuemill.queries import get_available_queries
from issuemill.session import build_session
from issuemill.sources.tracker import Tracker
from issuemill.storage.csv_export import write_listing_csv
from issuemill.storage.files import join_path
from issuemill.storage.runs import DEFAULT_PREFIX


def _load_mapping_file(path: str) -> FieldMapping:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    try:
        return FieldMapping(config["columns"], config.get("transforms"))
    except MappingError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_list(arguments: argparse.Namespace) -> None:
    for name, query in get_available_queries().items():
        print(f"{name:28} {query.__doc__}")


def _run_query(arguments: argparse.Namespace) -> None:
    result_df = get_available_queries()[arguments.name](
        build_session(arguments.local), arguments.data
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _run_report(arguments: argparse.Namespace) -> None:
    tracker = Tracker(build_session(arguments.local), arguments.data)
    report = run_report(
        tracker,
        arguments.output,
        arguments.run_time or datetime.now(timezone.utc),
        projects=arguments.projects,
        mapping=arguments.mapping,
        open_statuses=OpenStatuses(
            tracker.read("status_overrides"), arguments.open_statuses
        ),
        prefix=arguments.prefix,
        name=arguments.name,
        resume=arguments.resume,
        since=arguments.since,
    )
    if arguments.csv:
        for listing in LISTINGS:
            write_listing_csv(
                report.dataset(listing), join_path(arguments.csv, listing)
            )
    print(report.run.path)


def _run_verify(arguments: argparse.Namespace) -> None:
    audit_df = audit_report(build_session(arguments.local), arguments.run_folder)
    if errors := [row.fault for row in audit_df.collect() if row.fault]:
        raise SystemExit("\n".join(errors))
    print(f"{arguments.run_folder} is as it was written")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="issuemill", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_run_list
    )

    query = commands.add_parser("query", help="run a ready-made query")
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=get_available_queries(), metavar="name")
    query.add_argument("data", help="folder of the tracker's tables")
    query.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )

    report = commands.add_parser("report", help="save the bug report as a dated run")
    report.set_defaults(run=_run_report)
    report.add_argument("data", help="folder of the tracker's tables")
    report.add_argument("output", help="folder under which Results is kept")
    report.add_argument(
        "--projects", nargs="+", help="in order; by default the stored requests"
    )
    report.add_argument("--open-statuses", nargs="+", default=DEFAULT_OPEN_STATUSES)
    report.add_argument(
        "--mapping", type=_load_mapping_file, default=REPORT_MAPPING, help="JSON file"
    )
    report.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in UTC; by default now"
    )
    report.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="start of the run's dated name"
    )
    report.add_argument("--name", help="name of the run, in place of the dated one")
    report.add_argument(
        "--resume", action="store_true", help="continue the latest or named run"
    )
    report.add_argument(
        "--since", metavar="RUN", help="rebuild only what changed since that run"
    )
    report.add_argument(
        "--csv", metavar="FOLDER", help="also export the listings to a new folder"
    )

    verify = commands.add_parser(
        "verify", help="check a saved report against its checksums"
    )
    verify.set_defaults(run=_run_verify)
    verify.add_argument("run_folder", help="folder of the run")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)
