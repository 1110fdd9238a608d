"""Command-line interface to list or run jobs, validate a release, or benchmark the rankings."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from reelbook.rankings.report import headline_rankings
from reelbook.registry import all_jobs
from reelbook.releases.loading import (
    ReleaseValidationError,
    load_strict,
    parse_lenient_table,
)
from reelbook.session import session_builder
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import LAYOUTS, TIMINGS_TABLE
from reelbook.sources.release import Release
from reelbook.storage.scratch import scratch_scope
from reelbook.storage.snapshots import publish, table_path
from reelbook.timings.summaries import trial_statistics
from reelbook.timings.trials import time_rankings

# Large enough to show the full combined report.
_DEFAULT_SHOW_ROWS = 70


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for a missing file or an invalid release."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _list_jobs()
        return 0
    has_release_option = arguments.command == "run" and arguments.release
    if has_release_option and not _accepts_parameter(arguments.job, "release_dir"):
        parser.error(f"{arguments.job} takes no --release")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    spark.sparkContext.setLogLevel(arguments.log_level)
    try:
        with scratch_scope(spark):
            arguments.action(spark, arguments)
    except (FileNotFoundError, ReleaseValidationError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"reelbook: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs() -> None:
    current_module = None
    for name, job in all_jobs().items():
        if job.__module__ != current_module:
            current_module = job.__module__
            print(current_module)
        print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    paths = {"output_dir": arguments.output, "release_dir": arguments.release}
    job_kwargs = {
        name: path
        for name, path in paths.items()
        if _accepts_parameter(arguments.job, name)
    }
    result = all_jobs()[arguments.job](spark, arguments.data_dir, **job_kwargs)
    if arguments.output and "output_dir" not in job_kwargs:
        result = publish(arguments.job, result, arguments.output)
    result.show(arguments.show, truncate=60)


def _run_strict_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    load_strict(Release(spark, arguments.release_dir), arguments.output_dir).show()


def _benchmark_jobs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    release = Release(spark, arguments.release_dir)
    parsed = Catalogue.of(
        {layout: parse_lenient_table(release, layout) for layout in LAYOUTS}
    )
    catalogue = parsed.cached(arguments.partitions)
    timings = time_rankings(
        spark, catalogue, arguments.trials, arguments.run_id, arguments.variant
    )
    if arguments.verbose:
        for name, ranking in headline_rankings(spark, catalogue).items():
            print(name)
            ranking.show(_DEFAULT_SHOW_ROWS, truncate=False)
    catalogue.unpersist()
    if arguments.log_dir:
        log_path = table_path(arguments.log_dir, TIMINGS_TABLE)
        timings.coalesce(1).write.mode("append").parquet(log_path)
    trial_statistics(timings, min_trials=1).orderBy("task_name").show(truncate=False)


def _accepts_parameter(job_name: str, parameter: str) -> bool:
    return parameter in inspect.signature(all_jobs()[job_name]).parameters


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is less than 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelbook", description=__doc__)
    parser.add_argument("--log-level", default="ERROR", help="Spark's log level")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", help="run a job on a data folder")
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from the list"
    )
    run.add_argument("data_dir")
    run.add_argument("--output", help="the folder to publish the result in")
    run.add_argument(
        "--release", help="the folder of the release, if it isn't the data folder"
    )
    run.add_argument(
        "--show",
        type=int,
        default=_DEFAULT_SHOW_ROWS,
        help="the number of rows to print",
    )
    run.set_defaults(action=_run_job)

    gate = commands.add_parser(
        "gate", help="load a release, or fail if any line is malformed"
    )
    gate.add_argument("release_dir")
    gate.add_argument("output_dir")
    gate.set_defaults(action=_run_strict_load)

    timing = commands.add_parser(
        "time", help="cache a release and time the four rankings on it"
    )
    timing.add_argument("release_dir")
    timing.add_argument(
        "--trials", type=_positive_int, default=3, help="trials after the warm-up"
    )
    timing.add_argument(
        "--partitions", type=_positive_int, help="split the cached tables by id"
    )
    timing.add_argument("--run-id", type=int, default=int(time.time()))
    timing.add_argument(
        "--variant", default="baseline", help="the name of this set-up in the log"
    )
    timing.add_argument(
        "--log-dir", help="the data folder whose timings log is added to"
    )
    timing.add_argument(
        "--verbose", action="store_true", help="print the rankings as well"
    )
    timing.set_defaults(action=_benchmark_jobs)
    return parser
