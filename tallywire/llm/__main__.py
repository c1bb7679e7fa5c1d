"""Command-line entry point: ``python -m tallywire.llm <query> <folder> <out>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallywire.llm import queries
from tallywire.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallywire.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "folder"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.partition("\n")[0], description=query.__doc__
            )
            subparser.add_argument(
                "folder", help="the folder that holds the corpus tables"
            )
            subparser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"tallywire {args.query}")
    getattr(queries, args.query)(spark, args.folder).write.parquet(args.out)


if __name__ == "__main__":
    main()
