"""Run a job from the command line: `python -m escrutinio JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from typing import get_args, get_origin

from escrutinio.jobs import Jobs, all_jobs
from escrutinio.session import build_session
from escrutinio.sinks.exports import CSV_FORMAT

log = logging.getLogger("escrutinio")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=next(
            (
                num_type
                for num_type in (int, float)
                if num_type in (annotation, *get_args(annotation))
            ),
            str,
        ),
        nargs="+" if get_origin(annotation) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(prog="escrutinio", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of landed tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="save as CSV for spreadsheets, not as Parquet",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job specified in `argv` and show or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    path = options.pop("save")
    as_csv = options.pop("csv")
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    start = time.monotonic()
    result = job(build_session(), **options)
    if path and as_csv:
        result.write.options(**CSV_FORMAT).csv(path)
    elif path:
        result.write.parquet(path)
    else:
        result.show(truncate=40)
    log.info("Finished %s in %.1f seconds", job.__name__, time.monotonic() - start)


if __name__ == "__main__":
    main()
