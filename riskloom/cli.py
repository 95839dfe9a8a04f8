"""Command-line interface: `riskloom <job> <data folder> [options]`. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    classifiers,
    evaluation,
    imputation,
    links,
    loan_book,
    loan_models,
    loans,
    passengers,
    projects,
    resampling,
    thresholds,
)
from riskloom.session import build_session
from riskloom.streaming import links as link_streams
from riskloom.streaming import monitoring, scoring

JOB_MODULES = (
    links,
    loans,
    loan_book,
    loan_models,
    classifiers,
    imputation,
    passengers,
    resampling,
    thresholds,
    evaluation,
    projects,
    link_streams,
    monitoring,
    scoring,
)
# argparse settings by type annotation. Parameters of other types are only available to Python callers.
OPTION_KINDS = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "str | None": {"type": str},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"type": str, "nargs": "+"},
}
INPUT_HELP = {
    "data_dir": "the folder that holds the input tables as <name>.parquet",
    "path": "your own file, folder of files, or catalog table",
}
OPTION_HELP = {
    "out_dir": "the folder for the tables and models that the job writes; a fresh shared one if left out",
    "csv_path": "comma files with a header, to read in place of the Parquet table",
    "tsv_path": "tab-separated files, to read in place of the Parquet table",
    "file_format": "csv, tsv, parquet or table; by default the ending of the path",
    "stage_one_dir": "the --out-dir of an earlier run of stage one",
}


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that take `spark` and `data_dir` or `path` and return a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job from `modules`, and show or save its result."""
    options = vars(_build_parser(find_jobs(modules)).parse_args(argv))
    job, master, save_to, rows_to_show = (
        options.pop(name) for name in ("job", "master", "save_to", "show")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    result_df = job(build_session(master), **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(rows_to_show)


def _is_job(member: object, module: object) -> bool:
    if (
        not inspect.isfunction(member)
        or inspect.getmodule(member) is not module
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    valid_prefixes = [["spark", name] for name in INPUT_HELP]
    return (
        list(signature.parameters)[:2] in valid_prefixes
        and signature.return_annotation == "DataFrame"
    )


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run a job, and show or save its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, input_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument(input_param.name, help=INPUT_HELP[input_param.name])
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--save-to", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to show if the result is not saved",
        )
        for param in params:
            if kwargs := OPTION_KINDS.get(param.annotation):
                flag = f"--{param.name.replace('_', '-')}"
                is_required = param.default is param.empty
                help_text = OPTION_HELP.get(
                    param.name, "required" if is_required else "default: %(default)s"
                )
                subparser.add_argument(
                    flag,
                    default=param.default,
                    required=is_required,
                    help=help_text,
                    **kwargs,
                )
    return parser
