"""Registry of named queries and the reference SQL that defines their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tickloom import operators, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (plans, streaming)


def named_queries() -> dict[str, Query]:
    """Return all job package functions with the signature `(spark, data_dir)`, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in _QUERY_PACKAGES
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def expected_sql() -> dict[str, str]:
    """Return self-contained DuckDB reference SQL over the standard tables, keyed by query name.

    Each statement is stored in the `sql` directory next to its query. It is written for clarity
    and omits the Spark code's scalability optimizations, which makes it an independent check.
    A `-- uses: a, b` header on the first line includes shared CTEs from `operators/sql`.
    """
    return {
        file.name.removesuffix(".sql"): prepend_definitions(
            file.read_text(encoding="utf-8")
        )
        for package in _QUERY_PACKAGES
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }


def prepend_definitions(sql: str) -> str:
    """Prepend the shared CTEs that `sql` depends on, including transitive dependencies."""
    definitions = _parse_definitions(sql)
    if not definitions:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def _parse_definitions(sql: str) -> dict[str, str]:
    header = re.match(r"-- uses: (.+)", sql)
    definitions: dict[str, str] = {}
    for name in header[1].split(", ") if header else ():
        body = (files(operators) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
        definitions |= {**_parse_definitions(body), name: body}
    return definitions
