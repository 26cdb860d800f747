"""Run a corpus job from the command line: `python -m escrutinio.llm JOB DATA_DIR [options]`."""

from collections.abc import Sequence

from escrutinio import __main__ as command_line
from escrutinio.jobs import discover_jobs
from escrutinio.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in `argv` and show or save its result."""
    command_line.main(argv, discover_jobs(jobs))


if __name__ == "__main__":
    main()
