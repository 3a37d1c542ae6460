"""Command-line interface for the corpus jobs: ``python -m airstrata.llm``."""

from collections.abc import Sequence

from airstrata.cli import build_parser, discover_jobs, run_command
from airstrata.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(
        "airstrata.llm",
        "Prepare text corpora for training on Spark.",
        discover_jobs(queries).values(),
    )
    run_command(parser, argv)


if __name__ == "__main__":
    main()
