"""Run a corpus operator on a directory of tables and display or save the result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from studylake.llm import queries
from studylake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="python -m studylake.llm", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "tables", help="the folder that holds documents and pages"
            )
            command.add_argument(
                "--output", help="a new folder for the result, as Parquet"
            )
    args = parser.parse_args(argv)

    spark = spark or build_session(f"studylake {args.name}")
    result_df = getattr(queries, args.name)(spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
