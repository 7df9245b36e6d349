"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from milkshed.jobs import (
    analyses,
    build,
    checks,
    export,
    ingest,
    published,
    reports,
    revisions,
    source,
    tables,
)
from milkshed.session import get_spark
from milkshed.streaming import downloads as download_streams
from milkshed.streaming import revisions as revision_streams

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

CHECK_FAILED, INPUT_MISSING = 1, 2


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in ``modules`` that take ``data_dir`` and return a DataFrame."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and inspect.getmodule(function) is module
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                if (
                    "data_dir" in signature.parameters
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = function
    return jobs


JOBS = _discover_jobs(
    *(
        ingest,
        tables,
        build,
        export,
        published,
        reports,
        checks,
        source,
        revisions,
        analyses,
    ),
    *(download_streams, revision_streams),
)

# Commands that read delivered files or the output of an earlier command.
STEPS: dict[str, Job] = {
    "ingest_downloads": ingest.ingest_downloads,
    "load_snapshots": ingest.load_snapshots,
    "build_from_snapshots": ingest.build_from_snapshots,
    "check_warehouse": build.check_warehouse,
    "query_warehouse": build.query_warehouse,
    "trace_production": published.trace_production,
    "write_reports": published.write_reports,
    "store_failures": published.store_failures,
    "write_catalog": published.write_catalog,
    "export_marts": export.export_marts,
    "write_dashboard_views": export.write_dashboard_views,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS | STEPS
) -> int:
    """Run a command and return its exit code: 1 if a check or quality gate failed, 2 if an input is missing."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job, master, save_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("milkshed").setLevel(logging.INFO)

    spark = get_spark(master)
    try:
        result_df = job(spark, **options)
    except FileNotFoundError as exc:
        log.error("%s", exc)
        return INPUT_MISSING
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(num_rows, truncate=False)
    return CHECK_FAILED if _has_failed_checks(result_df) else 0


def _has_failed_checks(result_df: DataFrame) -> bool:
    is_check_report = {"relation", "status"} <= set(result_df.columns)
    return (
        is_check_report
        and not result_df.filter("status IN ('fail', 'failed')").isEmpty()
    )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milkshed", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="also write the result there as Parquet"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=100,
            help="rows to print (default 100)",
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    flag = f"--{parameter.name.replace('_', '-')}"
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default {' '.join(default)}"
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )
