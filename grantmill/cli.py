"""Command-line interface: ``run`` the pipeline, ``ingest`` CSV extracts, or launch a single ``job``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

import grantmill
from grantmill.errors import GrantmillError
from grantmill.plans.full_run import Steps, full_run
from grantmill.plans.run import RunOptions
from grantmill.session import build_session
from grantmill.sources.csv_extracts import ingest_csv_extracts
from grantmill.sources.locations import Location
from grantmill.sources.retention import find_superseded_folders
from grantmill.vocabulary import RATIOS, TARGETS

JOB_PACKAGES = (
    "audits",
    "models",
    "networks",
    "plans",
    "profiles",
    "reports",
    "streaming",
)
JOB_OPTIONS = (*RunOptions.__annotations__, "docs_dir", "every", "files_per_batch")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public ``(spark, source_dir, ...) -> DataFrame`` functions in the job packages, keyed by name."""
    jobs = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"grantmill.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    spark_parent = argparse.ArgumentParser(add_help=False)
    spark_parent.add_argument(
        "--master", help="the Spark master, if not started through spark-submit"
    )
    common_parent = argparse.ArgumentParser(add_help=False, parents=[spark_parent])
    common_parent.add_argument(
        "--agency",
        help="work on this agency alone and leave the others' tables as they are",
    )
    common_parent.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many result rows to print",
    )
    common_parent.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet to this new folder instead",
    )
    pipeline_parent = argparse.ArgumentParser(add_help=False, parents=[common_parent])
    pipeline_parent.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="stop on bad data instead of reporting it",
    )
    pipeline_parent.add_argument(
        "--run-name",
        help="skip the steps that an earlier start under this name has finished",
    )
    pipeline_parent.add_argument(
        "--supplied-dir",
        help="take other teams' per-project files, with any columns, from here",
    )
    pipeline_parent.add_argument(
        "--lists-dir",
        help="take lists of ratios, consultants and closing projects from here",
    )

    parser = argparse.ArgumentParser(prog="grantmill", description=grantmill.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run",
        parents=[pipeline_parent],
        help="build the stages from extracts to model tables",
    )
    run_parser.add_argument("source_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "--target", choices=TARGETS, help="build for this target alone"
    )
    run_parser.add_argument(
        "--ratios",
        nargs="+",
        choices=RATIOS,
        default=RATIOS,
        metavar="RATIO",
        help="the ratios to keep",
    )
    for step in fields(Steps):
        flag = f"--{step.name.replace('_', '-')}"
        run_parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=step.default
        )

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[common_parent], help="load CSV extracts into a source folder"
    )
    ingest_parser.add_argument("csv_dir")
    ingest_parser.add_argument("output_dir")

    job_parser = subparsers.add_parser(
        "job", parents=[pipeline_parent], help="start one job by name"
    )
    job_parser.add_argument("name", choices=find_jobs(), metavar="NAME")
    job_parser.add_argument("source_dir")
    job_parser.add_argument(
        "--output-dir", help="where a job that stores tables keeps them"
    )
    job_parser.add_argument(
        "--docs-dir",
        help="the source folder whose field_docs describe undeclared CSV extracts",
    )
    job_parser.add_argument(
        "--every",
        help="keep a streaming job running with this interval, such as '5 minutes'",
    )
    job_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files in one batch of a streaming job",
    )

    superseded_parser = subparsers.add_parser(
        "superseded",
        parents=[spark_parent],
        help="list the folders that no table reads",
    )
    superseded_parser.add_argument("output_dir")

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "superseded":
        for folder in find_superseded_folders(
            Location(build_session(args.master), args.output_dir)
        ):
            print(folder.path)
        return 0
    if args.command == "job":
        accepted_options = _get_accepted_options(find_jobs()[args.name])
        if unsupported_options := [
            name for name in _get_job_options(args) if name not in accepted_options
        ]:
            parser.error(
                f"{args.name} does not take --{unsupported_options[0].replace('_', '-')}"
            )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("grantmill").setLevel(logging.INFO)
    try:
        result = _start_run(build_session(args.master), args)
    except GrantmillError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
    return 0


def _start_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "ingest":
        totals = ingest_csv_extracts(spark, args.csv_dir, args.output_dir, args.agency)
        return totals.orderBy("agency", "table_name", "column_name")
    if args.command == "job":
        return find_jobs()[args.name](spark, args.source_dir, **_get_job_options(args))
    return full_run(
        spark,
        args.source_dir,
        output_dir=args.output_dir,
        targets=[args.target] if args.target else TARGETS,
        agency=args.agency,
        strict=bool(args.strict),
        run_name=args.run_name,
        supplied_dir=args.supplied_dir,
        lists_dir=args.lists_dir,
        steps=Steps(**{step.name: getattr(args, step.name) for step in fields(Steps)}),
        ratios=args.ratios,
    ).orderBy("agency", "target_name", "stage_name")


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source_dir"]
        and signature.return_annotation is DataFrame
    )


def _get_job_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in JOB_OPTIONS
        if getattr(args, name) is not None
    }


def _get_accepted_options(job: Callable[..., DataFrame]) -> set[str]:
    parameters = inspect.signature(job).parameters
    if "options" not in parameters:
        return set(parameters)
    (options_type,) = get_args(parameters["options"].annotation)
    return {*parameters, *options_type.__annotations__}
