"""Registry of named queries and their reference SQL definitions.

A named query is a public function `(spark, data_dir) -> DataFrame` in a package's `queries`
module. If its result can be expressed in SQL, `sql/<name>.sql` in the same package provides a
DuckDB reference implementation, written for clarity rather than scale. Tests compare the Spark
output against these definitions.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "marts",
    "sources",
    "plans",
    "quality",
    "extracts",
    "reports",
    "graphs",
    "mining",
    "sketches",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return all named query functions, keyed by name."""
    modules = (
        importlib.import_module(f"trailmart.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql_definition(name: str) -> bool:
    return name in _sql_files()


def sql_definition(name: str) -> str:
    """Load `<name>.sql`, recursively inlining each `$query_name` reference as a subquery."""
    sql = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{sql_definition(match[1])})", sql)


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
