"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from tallylight.plans.catalog import JOBS
from tallylight.session import build_session

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> None:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        hint = hints[parameter.name]
        arg_type = _ARG_PARSERS[(typing.get_args(hint) or [hint])[0]]
        if parameter.default is parameter.empty:
            job_parser.add_argument(parameter.name, type=arg_type)
        else:
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_type,
                default=parameter.default,
            )
    job_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "tallylight",
) -> None:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_parser(subparsers, name, job)

    args = vars(parser.parse_args(argv))
    job = jobs[args.pop("job")]
    output_path = args.pop("save")
    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
