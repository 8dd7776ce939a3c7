"""Load, stream and analyze a study site's data on Spark."""

import logging
import os
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from studylake.cli import batch, lake, reports, streams
from studylake.cli.options import CommandRegistry
from studylake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that schedulers see a non-zero exit code."""
    parser = ArgumentParser(prog="studylake", description=__doc__)
    commands = CommandRegistry(parser)
    for module in (batch, lake, streams, reports):
        module.add_commands(commands)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("studylake").setLevel(logging.INFO)
    if args.needs_spark:
        args.run(spark or _create_spark_session(args.command), args)
    else:
        args.run()


def _create_spark_session(command: str) -> SparkSession:
    # Without spark-submit, the JVM launched here also runs tasks and needs the executor time zone.
    os.environ["TZ"] = "UTC"
    return build_session(f"studylake {command}")
