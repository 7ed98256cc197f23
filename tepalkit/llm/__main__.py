"""Run a built-in corpus query from the command line."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tepalkit.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tepalkit.llm",
        description="Prepare a text corpus for training language models.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "tables_path",
            help="the folder that holds documents.parquet and the other tables",
        )
        subparser.add_argument(
            "output_path", help="a new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"tepalkit {options.query.__name__}"
    ).getOrCreate()
    options.query(spark, options.tables_path).write.parquet(options.output_path)


if __name__ == "__main__":
    main()
