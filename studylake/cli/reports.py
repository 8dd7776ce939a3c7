"""CLI commands for usage analysis and queries."""

import inspect
from argparse import Namespace
from datetime import date
from typing import Any, get_args

from pyspark.sql import SparkSession

from studylake.cli import options
from studylake.cli.options import CommandRegistry, destination_from_args
from studylake.operators.outliers import CENTERS
from studylake.plans.features.accesses import FEATURE_TABLE_NAME, TOTAL
from studylake.plans.tiers.analysis import analyze_usage
from studylake.registry import Query, all_queries


def add_commands(commands: CommandRegistry) -> None:
    shared_options = (options.lake_root, options.run_date, options.database)
    analyze = commands.add("analyze", _run_analyze, *shared_options)
    analyze.add_argument(
        "--table", default=FEATURE_TABLE_NAME, help="the feature snapshot's name"
    )
    analyze.add_argument(
        "--features", nargs="+", default=[TOTAL], help="the columns to cluster by"
    )
    analyze.add_argument("--k", type=int, default=3, help="the number of tiers")
    analyze.add_argument("--seed", type=int, default=1)
    analyze.add_argument("--outlier-center", choices=CENTERS, default="zero")

    query = commands.add("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("tables", help="the folder that holds the tables")
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    options.add_key_value_option(
        query, "--set", "a parameter of the query; separate list items by commas"
    )

    commands.add("list", _list_queries, needs_spark=False)


def _run_analyze(spark: SparkSession, args: Namespace) -> None:
    """Fit the usage tier model on a feature snapshot and write the reports."""
    model_params = (args.features, args.k, args.seed, args.outlier_center)
    analyze_usage(destination_from_args(spark, args), args.table, *model_params)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a directory of tables and display or save the result."""
    query = all_queries()[args.name]
    parameters = _get_query_parameters(query)
    if unknown_keys := [key for key, _ in args.set if key not in parameters]:
        raise ValueError(
            f"{args.name} has the parameters {list(parameters)}, not {unknown_keys}"
        )
    query_kwargs = {
        key: _parse_parameter_value(parameters[key], text) for key, text in args.set
    }
    result_df = query(spark, args.tables, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _list_queries() -> None:
    """List the available queries and their parameters."""
    for name, query in all_queries().items():
        print(f"{name}({', '.join(_get_query_parameters(query))}): {query.__doc__}")


def _get_query_parameters(query: Query) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query).parameters.items()
    return {
        name: param for name, param in parameters if param.default is not param.empty
    }


def _parse_parameter_value(parameter: inspect.Parameter, text: str) -> Any:
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    parse = date.fromisoformat if value_type is date else value_type
    return (
        tuple(map(parse, text.split(",")))
        if isinstance(parameter.default, tuple)
        else parse(text)
    )
