"""Command-line interface that exposes each job as a subcommand and its keyword-only arguments as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from airstrata.plans import (
    distances,
    estimates,
    evaluation,
    ingest,
    kmeans,
    peaks,
    per_file,
    reports,
)
from airstrata.session import application_session
from airstrata.sources.center_sets import read_centers
from airstrata.storage.folders import Location
from airstrata.streaming import density, exports, readings
from airstrata.streaming.feeds import read_export_stream, read_table_stream


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(job).parameters)) == "spark"
    }


BATCH_JOBS = discover_jobs(
    ingest, per_file, distances, peaks, kmeans, evaluation, reports, estimates
)

# Maps each streaming job to its source table. None means the job reads exports as text files.
STREAM_JOBS = {
    exports.load_exports: None,
    readings.keep_latest_readings: "sensor_readings",
    readings.label_readings: "sensor_readings",
    readings.watch_center_drift: "sensor_readings",
    readings.keep_daily_series: "sensor_readings",
    readings.keep_season_score: "sensor_readings",
    readings.learn_centers: "sensor_readings",
    density.keep_local_density: "survey_points",
}


def _json_or_text(argument: str) -> object:
    try:
        return json.loads(argument)
    except ValueError:
        return argument


def _add_job_subparser(
    subparsers: argparse.Action, job: Callable, input_help: str
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__, help=description.split("\n\n")[0], description=description
    )
    subparser.set_defaults(job=job)
    subparser.add_argument("input", help=input_help)
    for name, default in (job.__kwdefaults__ or {}).items():
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {
                "type": _json_or_text,
                "nargs": "+" if isinstance(default, tuple) else None,
            }
        default_label = getattr(default, "name", default)
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=f"default: {default_label}",
            **kwargs,
        )
    return subparser


def build_parser(
    program: str,
    description: str,
    batch_jobs: Iterable[Callable],
    stream_jobs: Iterable[Callable] = (),
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in batch_jobs:
        reads_text = "source" in inspect.signature(job).parameters
        subparser = _add_job_subparser(
            subparsers,
            job,
            "folder of tables" + (", or delimited files" if reads_text else ""),
        )
        subparser.add_argument(
            "--output",
            help="folder for the job's tables; without it, some rows are shown",
        )
    for job in stream_jobs:
        subparser = _add_job_subparser(
            subparsers, job, "folder in which new files land"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables and checkpoint"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        if "centers" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--centers",
                required=True,
                help="folder of tables that holds center_sets",
            )
    return parser


def _run_batch(
    spark: SparkSession, job: Callable, source: str, output: str | None, options: dict
) -> None:
    if output is None:
        job(spark, source, **options).show(truncate=False)
    elif "output" in inspect.signature(job).parameters:
        job(spark, source, output, **options)
    else:
        (Location(spark, output) / job.__name__).write_table(
            job(spark, source, **options)
        )


def _run_stream(
    spark: SparkSession, job: Callable, landing: str, output: str, options: dict
) -> None:
    table = STREAM_JOBS[job]
    max_files = options.pop("files_per_batch")
    stream_df = (
        read_export_stream(spark, landing, max_files)
        if table is None
        else read_table_stream(spark, landing, table, max_files)
    )
    if "centers" in options:
        options["centers"] = read_centers(spark, options["centers"], only_in_use=True)
    job(stream_df, Location(spark, output), **options).awaitTermination()


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(parser.parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "input", "output"))
    runner = _run_stream if job in STREAM_JOBS else _run_batch
    runner(application_session(), job, source, output, options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI for the clustering jobs."""
    parser = build_parser(
        "airstrata",
        "Cluster air-quality readings on Spark.",
        BATCH_JOBS.values(),
        STREAM_JOBS,
    )
    run_command(parser, argv)
