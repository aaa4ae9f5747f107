"""Command-line interface: run `python -m vinledger <job> ...` directly or via `spark-submit`."""

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vinledger.operators.quality import GateFailed
from vinledger.plans import (
    audit,
    catalog,
    csv_merge,
    first_seen_job,
    gated_job,
    handoffs,
    link_repair,
    monthly,
    ranked_job,
    uploads,
    verification,
)
from vinledger.schemas import MONTH_COL, SOURCES
from vinledger.sources.exports import MissingSources

EXIT_MISSING_SOURCES, EXIT_GATE_FAILED = 3, 4

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # A job generates several hundred classes; the default cache size would force many to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_QUERY_MODULES = (
    "jobs cleaning linking pricing quality audits transfers history streams learning"
)
_FOLDER_JOBS = {
    "workbooks": "the recommended job on a folder of workbooks that are named after their source",
    "handoffs": "the audited job's revenue and segmentation for each CSV hand-off in a folder",
}


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `vinledger.queries`, keyed by name."""
    modules = (
        importlib.import_module(f"vinledger.queries.{m}")
        for m in _QUERY_MODULES.split()
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return an exit code that lets a scheduler identify the failure type."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in entry_points().items():
            print(f"{name:32}{function.__doc__.splitlines()[0]}")
        return 0
    spark = SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    try:
        result_df = (
            _run_query(spark, args)
            if args.command == "query"
            else _run_job(spark, args)
        )
    except (MissingSources, GateFailed) as error:
        print(error, file=sys.stderr)
        return (
            EXIT_GATE_FAILED if isinstance(error, GateFailed) else EXIT_MISSING_SOURCES
        )
    result_df.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vinledger")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        for source in SOURCES:
            subparser.add_argument(
                f"--{source}", required=True, help="Parquet, .xlsx or .csv"
            )
        subparser.add_argument(
            "--output", required=True, help="folder for tables and exports"
        )
        return subparser

    ranked = add_job_parser("ranked", "the recommended job")
    ranked.add_argument(
        "--database", help="also register the tables in this catalog database"
    )
    add_job_parser("first-seen", "the classic job, in which each key's first row wins")
    gated = add_job_parser("gated", "the audited job; run it again to resume it")
    gated.add_argument(
        "--report-only", action="store_true", help="record failed gates and go on"
    )
    gated.add_argument(
        "--stop-after", choices=gated_job.STAGE_NAMES, default=gated_job.EXPORT
    )
    gated.add_argument(
        "--expect",
        type=_expectation,
        action="append",
        default=[],
        metavar="METRIC=VALUE",
        help="a figure for the dashboard to compare with",
    )
    backfill = add_job_parser("backfill", "the recommended job for monthly exports")
    backfill.add_argument(
        "--month",
        type=lambda text: datetime.strptime(text, "%Y-%m").date(),
        help="only YYYY-MM",
    )

    merge = add_job_parser(
        "merge",
        "the audited job's checks and merge alone, for clean tables in CSV files",
    )
    merge.add_argument(
        "--report-only", action="store_true", help="record failed gates and go on"
    )
    add_job_parser("repair-links", "mend the link table for the next run")
    verify = subparsers.add_parser(
        "verify", help="recount the exports of a finished audited job"
    )
    verify.add_argument("output", help="the job's output folder")

    for name, help_text in _FOLDER_JOBS.items():
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("folder")
        subparser.add_argument(
            "--output", required=True, help="folder for reports and exports"
        )

    query = subparsers.add_parser(
        "query", help="any entry point, on a folder of Parquet tables"
    )
    query.add_argument("name", choices=entry_points(), metavar="name")
    query.add_argument("--data", required=True, help="folder with the input tables")
    query.add_argument("--output", help="folder for what the entry point itself writes")
    query.add_argument(
        "--save", help="new folder in which to store the whole result as Parquet"
    )
    subparsers.add_parser("list", help="list the entry points")
    return parser


def _expectation(text: str) -> tuple[str, float]:
    metric, _, value = text.partition("=")
    if metric not in audit.DASHBOARD_METRICS:
        raise argparse.ArgumentTypeError(
            f"the metrics are {', '.join(audit.DASHBOARD_METRICS)}"
        )
    return metric, float(value)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job and return a summary of its result."""
    sources = {source: getattr(args, source, None) for source in SOURCES}
    output = args.output
    match args.command:
        case "gated":
            expected = audit.EXPECTED_METRICS | dict(args.expect)
            options = {"expected": expected, "stop_after": args.stop_after}
            run = gated_job.run(
                spark, sources, output, enforce=not args.report_only, **options
            )
            return run.stage_status()
        case "backfill":
            scored_df = monthly.backfill(spark, sources, output, args.month)
            return catalog.segment_totals(scored_df, [MONTH_COL]).orderBy(
                MONTH_COL, "segment"
            )
        case "verify":
            return verification.verify(spark, output)["comparison"]
        case "merge":
            return (
                csv_merge.run(spark, sources, output, not args.report_only)
                .groupBy()
                .count()
            )
        case "repair-links":
            return (
                link_repair.run_repair(spark, sources, output).groupBy("action").count()
            )
        case "ranked":
            scored_df = ranked_job.run(spark, sources, output, args.database)["scores"]
        case "first-seen":
            scored_df = first_seen_job.run(spark, sources, output)
        case "workbooks":
            scored_df = uploads.run_pooled(
                uploads.read_workbook_files(spark, args.folder), output
            )["scores"]
        case _:
            scored_df = handoffs.replay(
                handoffs.read_handoff_files(spark, args.folder), output
            )
    return catalog.segment_totals(scored_df)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = entry_points()[args.name]
    writes_output = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data, args.output)
        if writes_output
        else query(spark, args.data)
    )
    if not args.save:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)
