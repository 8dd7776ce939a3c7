"""Find the library's queries by name, and the SQL that states what a query returns."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans.loads",
    "plans.lake",
    "plans.features",
    "plans.tiers",
    "plans.students",
    "plans.traffic",
    "plans.subjects",
    "plans.forecasts",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """The public functions of every ``queries`` module. Each takes a session and a folder."""
    modules = (import_module(f"studylake.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """DuckDB SQL over the same tables with the same result, or None where that is not fixed."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    statement = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_inputs(statement.read_text("utf-8"))
        if statement.is_file()
        else None
    )


def with_shared_inputs(statement: str) -> str:
    """A DuckDB statement with the named inputs of ``sql/shared_inputs.sql`` defined for it."""
    shared = (resources.files("studylake") / "sql" / "shared_inputs.sql").read_text(
        "utf-8"
    )
    return f"{shared}SELECT * FROM (\n{statement})"
