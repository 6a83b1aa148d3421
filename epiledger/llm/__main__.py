"""CLI entry point for ``python -m epiledger.llm``: run a text query and write its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from epiledger.registry import get_subject_queries
from epiledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line and write the result as Parquet."""
    queries = get_subject_queries("llm")
    parser = ArgumentParser(prog="python -m epiledger.llm")
    parser.add_argument("query", choices=queries)
    parser.add_argument("--data", required=True, help="folder of the Parquet datasets")
    parser.add_argument("--out", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(argv)
    queries[options.query](build_session(options.master), options.data).write.parquet(
        options.out
    )


if __name__ == "__main__":
    main()
