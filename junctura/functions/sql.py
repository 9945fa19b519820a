"""Helpers for writing DataFrame code with SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods such as ``agg`` that do not accept strings."""
    return [F.expr(expr) for expr in expressions]


def literal(value: object) -> str:
    """Return a SQL literal for a string, number or None, or a dict (struct), list or tuple (array) of these."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape the dollar sign because Spark applies variable substitution to ${...} in SQL strings.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"({value!r}D)"
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, dict):
        return (
            "named_struct("
            + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in value.items())
            + ")"
        )
    if isinstance(value, (list, tuple)):
        return "array(" + ", ".join(map(literal, value)) + ")"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for DataFrame readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def map_lookup(mapping: dict[str, object], value_type: str, key: str) -> str:
    """Look up a string key in a small map literal. Evaluates to NULL if the key is missing."""
    entries = ", ".join(f"{literal(k)}, {literal(v)}" for k, v in mapping.items())
    return f"try_element_at(CAST(map({entries}) AS map<string, {value_type}>), {key})"


def with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Predicate pushdown inlines a plain projection into every filter, which repeats expensive regular expressions
    and array traversals. Filters on a generator's output are not pushed below it.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), 3600000000))"
