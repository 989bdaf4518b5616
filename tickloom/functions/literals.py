"""Validate that reply text is a Python literal with the expected structure.

Spark cannot parse Python literals, so a UDF does it once per distinct input in each Arrow batch.
`ast.literal_eval` only builds constants: reply text is never executed.
"""

import ast
import sys
import warnings
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.schemas import INT, STRING, schema

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def validate_stage_list(cleaned_text: Column | str) -> Column:
    """Validate text as a list of stages and return a struct of `status`, `n_stages` and `error`."""
    return _apply_text_check(
        _check_stage_list,
        schema(status=STRING, n_stages=INT, error=STRING),
        cleaned_text,
    )


def literal_route(content: Column | str, fallback: Column | str) -> Column:
    """Return a struct of the `route` used to parse a literal, and `n_stages` for a list of dicts."""
    return _apply_text_check(
        _find_literal, schema(route=STRING, n_stages=INT), content, fallback
    )


def _apply_text_check(
    check: Callable[..., tuple], result_schema: StructType, *text_cols: Column | str
) -> Column:
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def check_batch(*columns: pa.Array) -> pa.Array:
        rows = list(zip(*[column.to_pylist() for column in columns]))
        with warnings.catch_warnings(action="ignore"):
            results = {row: check(*row) for row in set(rows)}
        return pa.array([results[row] for row in rows], arrow_type)

    return check_batch(*text_cols)


def _read(text: str) -> Any:
    """Parse a Python literal and return its value, or the exception if parsing fails."""
    try:
        return ast.literal_eval(text)
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ) as exc:
        return exc


def _is_stage(item: Any) -> bool:
    """Return whether an item is a dict or a string that parses as one, with or without braces."""
    if not isinstance(item, str):
        return isinstance(item, dict)
    stripped = item.rstrip(",")
    missing_quote = '"' * (stripped.count('"') % 2)
    repaired = (
        stripped + missing_quote
        if stripped.startswith('"')
        else missing_quote + stripped
    )
    return any(
        isinstance(_read(candidate), dict)
        for candidate in (repaired, f"{{{repaired}}}")
    )


def _check_stage_list(text: str) -> tuple[str, int | None, str | None]:
    value = _read(text)
    if isinstance(value, str):
        value = _read(value)
    if isinstance(value, Exception):
        detail = value.msg if isinstance(value, SyntaxError) else type(value).__name__
        return "unparsable", None, f"not a Python literal: {detail}"
    if not isinstance(value, list):
        return "not_list", None, f"expected a list, found {type(value).__name__}"
    for position, item in enumerate(value, start=1):
        if not _is_stage(item):
            return "bad_item", None, f"item {position} is not a stage"
    return "ok", len(value), None


def _find_literal(content: str, fallback: str | None) -> tuple[str, int | None]:
    for route, text in (
        ("whole", content.strip(" \t\n\r\f\v")),
        ("extracted", fallback),
    ):
        if text is None:
            return "no_list", None
        value = _read(text)
        if not isinstance(value, Exception):
            is_dict_list = isinstance(value, list) and all(
                isinstance(item, dict) for item in value
            )
            return route, len(value) if is_dict_list else None
    return "unparsable", None
