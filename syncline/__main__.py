"""Command-line entry point: ``python -m syncline JOB DATA_DIR [--out DIR] [--set NAME=VALUE ...]``."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Mapping, Sequence

from syncline.jobs import JOBS, Job
from syncline.routing import Routing
from syncline.session import build_session
from syncline.sources.tables import write_table
from syncline.workspace import scratch

# Settings that reference a Python object by import path (package.module:name).
_IMPORTED_SETTINGS = ("connect", "operations", "rules")


def parse_job_args(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs into job keyword arguments. Values are JSON, except for strings and import paths."""
    parameters = {
        p.name: p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    }
    job_kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has {list(parameters)}"
            )
        if parameters[name].annotation in (str, str | None):
            job_kwargs[name] = raw_value
        elif name in _IMPORTED_SETTINGS:
            job_kwargs[name] = pkgutil.resolve_name(raw_value)
        else:
            try:
                value = json.loads(raw_value)
            except ValueError as error:
                raise ValueError(
                    f"the setting {name} must be written as JSON: {error}"
                ) from error
            job_kwargs[name] = (
                Routing.from_dict(value)
                if parameters[name].annotation is Routing
                else value
            )
    return job_kwargs


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = parse_job_args(job, args.set)
    except ValueError as error:
        parser.error(str(error))

    job_writes_output = "out_dir" in inspect.signature(job).parameters
    if job_writes_output:
        job_kwargs["out_dir"] = args.out
    spark = build_session(
        args.master, dict(pair.partition("=")[::2] for pair in args.conf)
    )
    with scratch():
        result = job(spark, args.data_dir, **job_kwargs)
        if args.out and not job_writes_output:
            result = write_table(result, f"{args.out}/result")
        if args.show:
            result.show(args.show, truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name:26}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="syncline",
        description="Run one job on a folder of Parquet tables.",
        epilog="\n".join(["jobs:", *summaries]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input"
    )
    parser.add_argument(
        "--out",
        metavar="DIR",
        help="the folder for outputs and saved positions; reuse it to resume",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


if __name__ == "__main__":
    main()
