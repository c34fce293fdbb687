"""Command-line interface. A job's keyword-only parameters become its options, and its docstring its help text."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Mapping, Sequence

from rollbook.plans.catalog import Job, get_all_jobs
from rollbook.session import cluster_session
from rollbook.sources.tables import publish


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line, then save its result or show the first rows."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    output_dir = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    result_df = jobs[job_name](cluster_session(job_name), data_dir, **options)
    if output_dir:
        publish(result_df, output_dir)
    else:
        result_df.show()


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="rollbook")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result",
            help="save the result as a Parquet table here instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                arg_options = _get_argparse_options(parameter.annotation)
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_options,
                )
    return parser


def _get_argparse_options(annotation) -> dict:
    """Return the ``add_argument`` options for a type annotation. An empty string sets an optional value to None."""
    allowed_types = (
        typing.get_args(annotation)
        if isinstance(annotation, types.UnionType)
        else (annotation,)
    )
    container_type = typing.get_origin(allowed_types[0])
    if container_type is Sequence:
        return {"nargs": "*", "type": typing.get_args(allowed_types[0])[0]}
    if container_type is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if bool in allowed_types:
        return {"action": argparse.BooleanOptionalAction}

    def value(text: str):
        if not text and types.NoneType in allowed_types:
            return None
        if int in allowed_types and text.isdigit():
            return int(text)
        return text if str in allowed_types else allowed_types[0](text)

    return {"type": value}
