"""Command-line interface: ``python -m almoner JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from almoner.donations import jobs as donations
from almoner.export import jobs as export
from almoner.organizations import jobs as organizations
from almoner.people import jobs as people
from almoner.plans import jobs as plans
from almoner.plans.policy import Policy
from almoner.session import build_session
from almoner.sources.folders import unique_name
from almoner.staging import jobs as staging
from almoner.streaming import jobs as streaming

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    plans, export, staging, people, organizations, donations, streaming
)


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str,
    jobs: Jobs = JOBS,
    **options,
) -> DataFrame:
    """Run a job by name, passing ``out_dir`` only if the job accepts it."""
    if _accepts_parameter(jobs[name], "out_dir"):
        options["out_dir"] = str(out_dir)
    return jobs[name](spark, str(data_dir), **options)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job, save its result under the output folder and show the first rows."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("almoner").setLevel(logging.INFO)
    options = {}
    if _accepts_parameter(jobs[args.job], "policy"):
        policy = Policy(
            **{field.name: getattr(args, field.name) for field in fields(Policy)}
        )
        options = {"dry_run": args.dry_run, "policy": policy}
    spark = build_session(f"almoner {args.job}")
    result_path = f"{args.output}/results/{unique_name(args.job)}"
    run_job(spark, args.job, args.input, args.output, jobs, **options).write.parquet(
        result_path
    )
    spark.read.parquet(result_path).show(args.show, truncate=50)
    print(f"The result is in {result_path}")


def _accepts_parameter(job: Callable[..., DataFrame], parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="almoner", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        add_argument = subparsers.add_parser(
            name, help=summary, description=description
        ).add_argument
        add_argument("--input", required=True, help="the folder of input tables")
        add_argument(
            "--output",
            required=True,
            help="the folder for stored tables and the result",
        )
        add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        if _accepts_parameter(job, "policy"):
            add_argument(
                "--dry-run",
                action="store_true",
                help="do all the work, but publish nothing",
            )
            for field in fields(Policy):
                action = "store_true" if field.type is bool else "store"
                flag = "--" + field.name.replace("_", "-")
                add_argument(
                    flag,
                    action=action,
                    default=field.default,
                    help=field.metadata["help"],
                )
    return parser
