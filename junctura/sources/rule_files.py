"""Reader for the four hand-edited CSV files of name rules. Line order determines rule order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from junctura.functions.sql import literal
from junctura.rules import RULE_SETS
from junctura.sources.tables import SchemaError

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Accepted header names for each rule file column.
_HEADER_ALIASES = {
    "str": ("str",),
    "replacement": ("replacement", "replace"),
    "street_type": ("street_type", "type"),
    "prefix": ("prefix",),
    "suffix": ("suffix",),
}


def get_required_columns(rule_set: str) -> list[str]:
    """Return the columns required in a rule set's CSV file."""
    return list(_HEADER_ALIASES) if rule_set == "override" else ["str", "replacement"]


def _read_rule_file(spark: SparkSession, rule_set: str, path: str) -> DataFrame:
    # multiLine prevents a file from being split across partitions, so row ids follow line order.
    df = spark.read.csv(path, multiLine=True, **CSV_OPTIONS)
    column_exprs = dict.fromkeys(_HEADER_ALIASES, "string(NULL)")
    for column in get_required_columns(rule_set):
        header = next(
            (header for header in _HEADER_ALIASES[column] if header in df.columns), None
        )
        if header is None:
            raise SchemaError(f"{path}: {column} is missing")
        column_exprs[column] = (
            f"{'coalesce' if column in ('str', 'replacement') else 'nullif'}(`{header}`, '')"
        )
    return df.selectExpr(
        f"struct({RULE_SETS.index(rule_set)}, _metadata.file_path, monotonically_increasing_id()) AS place",
        f"{literal(rule_set)} AS rule_set",
        *(f"{expr} AS {column}" for column, expr in column_exprs.items()),
    )


def read_rule_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the rule files into one ``name_rules`` table, preserving quoted commas, quotes and surrounding spaces."""
    rules = reduce(
        DataFrame.union,
        (_read_rule_file(spark, rule_set, paths[rule_set]) for rule_set in RULE_SETS),
    )
    return rules.selectExpr(
        "bigint(row_number() OVER (ORDER BY place)) AS rule_no", "* EXCEPT (place)"
    )
