"""CLI entry point: ``python -m barflow.llm JOB --data DIR [--out DIR] [--result DIR] [--set NAME=VALUE ...]``."""

from collections.abc import Sequence

from barflow import cli
from barflow.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, {name: getattr(jobs, name) for name in jobs.__all__}, "barflow.llm")


if __name__ == "__main__":
    main()
