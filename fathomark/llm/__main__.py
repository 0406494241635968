"""Run a ready-made corpus query, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fathomark.cli import get_public_functions
from fathomark.llm import queries
from fathomark.session import build_session

QUERIES = get_public_functions(queries)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m fathomark.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.add_argument("data", help="folder of Parquet tables")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
