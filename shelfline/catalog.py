"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "quality",
    "reports",
    "kpis",
    "forecasting",
    "risk",
    "dashboards",
    "legacy",
    "streaming",
)


def get_named_queries(area: str | None = None) -> dict[str, Callable[..., DataFrame]]:
    """Return each area's public ``queries`` functions. All take a session and a data directory."""
    modules = [
        import_module(f"shelfline.{name}.queries")
        for name in ([area] if area else AREAS)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the independent DuckDB reference SQL for queries and their subqueries, keyed by name.

    The statements live in each area's ``sql`` directory, and tests validate the Spark results
    against them. A ``$name`` placeholder expands to the statement with that name.
    """
    sql_dirs = [resources.files(f"shelfline.{area}") / "sql" for area in AREAS]
    templates = {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }

    def expand(name: str) -> str:
        subqueries = {
            ref: f"(\n{expand(ref)})" for ref in templates[name].get_identifiers()
        }
        return templates[name].substitute(subqueries)

    return {name: expand(name) for name in templates}
