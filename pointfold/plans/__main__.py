"""CLI for the built-in jobs: ``python -m pointfold.plans JOB DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pointfold.plans import (
    comparing,
    fitting,
    hotspots,
    ingest,
    labelling,
    learning,
    quality,
    scoring,
    updating,
    variants,
)
from pointfold.session import build_session, enable_progress_logging
from pointfold.sources.tables import overwrite_table

_MODULES = (
    ingest,
    scoring,
    labelling,
    updating,
    fitting,
    variants,
    comparing,
    hotspots,
    quality,
    learning,
)


def get_jobs() -> dict[str, Callable]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="pointfold.plans", description="Run a job over the taxi tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="folder that holds the tables")
        job_parser.add_argument(
            "output",
            help="folder for the table 'result' and whatever else the job stores",
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    enable_progress_logging()
    job_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(args.job).parameters
        else {}
    )
    overwrite_table(
        args.job(build_session(), args.data_dir, **job_kwargs), args.output, "result"
    ).show()


if __name__ == "__main__":
    main()
