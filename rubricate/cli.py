"""The command line: report runs, ready-made jobs and streams."""

import argparse
import itertools
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rubricate.keys import ASSIGNMENT
from rubricate.plans.catalog import JOBS
from rubricate.plans.scoped import run_jobs
from rubricate.reports.archive import import_details
from rubricate.reports.filing import InvalidAssignment, ReportFiler
from rubricate.reports.index import MESSAGES, write_index
from rubricate.reports.run import ReportRun, RunOptions
from rubricate.reports.standing import IncrementalReports
from rubricate.session import build_session
from rubricate.sources.choices import Choice
from rubricate.sources.imports import QUARANTINE, import_export, import_pages
from rubricate.sources.tables import FORMATS, Tables
from rubricate.streaming.activity import HourlyActivity, ReviewerSittings
from rubricate.streaming.assessments import PeerGrades, ScoreAlerts
from rubricate.streaming.deadlines import OverdueReviews, ReviewTurnaround
from rubricate.streaming.pages import PageIngest
from rubricate.streaming.review_state import ReviewState, WorkloadCounts

_STREAMS = {
    "page-ingest": PageIngest,
    "review-state": ReviewState,
    "hourly-activity": HourlyActivity,
    "reviewer-sittings": ReviewerSittings,
    "review-turnaround": ReviewTurnaround,
    "overdue-reviews": OverdueReviews,
}
_STREAMS_WITH_TABLES = {
    "workload-counts": WorkloadCounts,
    "score-alerts": ScoreAlerts,
    "peer-grades": PeerGrades,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    if (
        args.command is _stream
        and args.name in _STREAMS_WITH_TABLES
        and args.input is None
    ):
        parser.error(f"{args.name} needs --input, the folder with the static tables")
    try:
        args.command(args)
    except (
        InvalidAssignment,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"rubricate: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rubricate", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add("list", _list_jobs)
    report = add("report", _report)
    resume = add("resume", _resume)
    run = add("run", _run_jobs)
    stream = add("stream", _stream)
    refresh = add("refresh", _refresh)
    export = add("import-export", _import_export)
    for reader in (report, resume, run, stream, refresh, export):
        reader.add_argument(
            "--input", required=reader is not stream, help="folder of tables"
        )
        reader.add_argument(
            "--format", choices=FORMATS, default="parquet", help="their format"
        )
    for writer in (report, resume):
        writer.add_argument(
            "--waves", type=int, default=1, help="commit in this many parts"
        )

    report.add_argument(
        "--output", required=True, help="folder to create the run's folder in"
    )
    report.add_argument(
        "--comments", action="store_true", help="add the comment columns"
    )
    report.add_argument(
        "--given-scores", action="store_true", help="add the grader's scores"
    )
    report.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )
    scope = report.add_mutually_exclusive_group()
    scope.add_argument(
        "--assignment", type=int, nargs=2, metavar=("COURSE_ID", "ASSIGNMENT_ID")
    )
    scope.add_argument(
        "--from-responses", action="store_true", help="read only api_pages"
    )

    resume.add_argument("run_folder")

    run.add_argument("names", nargs="+", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--output", help="folder for the results; without it, some rows are shown"
    )
    run.add_argument(
        "--store", help="folder in which jobs keep their own tables from run to run"
    )
    for option, ids in (
        ("--course", ("ID",)),
        ("--assignment", ("COURSE_ID", "ASSIGNMENT_ID")),
    ):
        run.add_argument(
            option,
            dest="choices",
            action="append",
            type=int,
            nargs=len(ids),
            metavar=ids,
        )

    archive = add("import", _import_details)
    archive.add_argument("--input", required=True, help="the reports folder of a run")
    archive.add_argument("--output", required=True, help="new Parquet table")

    refresh.add_argument("--output", required=True, help="the standing folder")

    pages = add("import-pages", _import_pages)
    pages.add_argument("--input", required=True, help="folder of saved responses")
    for importer in (pages, export):
        importer.add_argument("--output", required=True, help="new folder of tables")

    stream.add_argument("name", choices=[*_STREAMS, *_STREAMS_WITH_TABLES])
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the tables and checkpoint"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    lines = []
    for module, jobs in itertools.groupby(JOBS.values(), lambda job: job.__module__):
        lines += [
            f"{module}\n",
            *(f"  {job.__name__:<30}{job.__doc__}\n" for job in jobs),
        ]
    sys.stdout.write("".join(lines))


def _report(args: argparse.Namespace) -> None:
    """Write the CSV reports of all assignments, or of one."""
    filer = ReportFiler(build_session(), args.input, args.format, args.waves)
    target = (args.output, args.run_time, RunOptions(args.comments, args.given_scores))
    if args.assignment:
        run = filer.write_one(*args.assignment, *target)
    elif args.from_responses:
        run = filer.write_from_responses(*target)
    else:
        run = filer.write_all(*target)
    _conclude(run)


def _resume(args: argparse.Namespace) -> None:
    """Finish a report run that was stopped."""
    filer = ReportFiler(build_session(), args.input, args.format, args.waves)
    _conclude(filer.resume(args.run_folder))


def _refresh(args: argparse.Namespace) -> None:
    """Keep a standing folder of reports current from the change feed."""
    spark = build_session()
    tables = Tables.read(spark, args.input, args.format)
    actions = IncrementalReports(spark, args.output).refresh(tables)
    for action, count in sorted(actions.groupBy("action").count().collect()):
        print(f"{count:>8}  {action}")


def _import_pages(args: argparse.Namespace) -> None:
    """Turn a folder of saved responses, one file per page, into input tables."""
    spark = build_session()
    import_pages(spark, args.input, args.output)
    unusable = spark.read.parquet(f"{args.output}/{QUARANTINE}").count()
    print(f"{args.output}: {unusable} unusable files are listed in {QUARANTINE}")


def _import_export(args: argparse.Namespace) -> None:
    """Turn an export, with or without an order column, into ordered tables filed by course."""
    import_export(build_session(), args.input, args.output, args.format)


def _run_jobs(args: argparse.Namespace) -> None:
    """Run ready-made jobs, for everything or for the chosen courses and assignments."""
    choices = args.choices and [Choice(*ids) for ids in args.choices]
    results = run_jobs(
        build_session(),
        args.names,
        args.input,
        args.output,
        choices,
        args.format,
        args.store,
    )
    if args.output is None:
        for name, result in results.items():
            print(name)
            result.show(truncate=60)


def _import_details(args: argparse.Namespace) -> None:
    """Load filed detail reports into one long table."""
    import_details(build_session(), args.input, args.output)


def _stream(args: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    spark = build_session()
    if args.name in _STREAMS:
        job = _STREAMS[args.name](spark, args.output)
    else:
        tables = Tables.read(spark, args.input, args.format)
        job = _STREAMS_WITH_TABLES[args.name](spark, args.output, tables)
    job.start(
        job.read_inbox(args.inbox, args.files_per_batch), args.every
    ).awaitTermination()


def _conclude(run: ReportRun) -> None:
    write_index(run)
    written, skipped, warned = (
        table.read().agg(F.count_distinct(*ASSIGNMENT)).first()[0]
        for table in (run.manifest, run.skipped, run.warnings)
    )
    print(
        f"{run.folder}: {written} assignments written, {skipped} skipped, {warned} with warnings"
    )
    findings = (
        run.skipped.read().select("fault").union(run.warnings.read().select("warning"))
    )
    for finding, count in sorted(findings.groupBy("fault").count().collect()):
        print(f"{count:>8}  {MESSAGES[finding]}")
    print("index.csv in that folder lists them all by name.")
