"""Joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _hide_partitioning(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pass the key columns through a generator so the planner no longer treats the rows as partitioned by key."""
    key_sql = ", ".join(key)
    non_key_columns = [column for column in rows.columns if column not in key]
    return rows.selectExpr(f"inline(array(struct({key_sql})))", *non_key_columns)


def join_spread(
    rows: DataFrame, summary: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a summary with few rows per key, allowing adaptive query execution to split skewed partitions.

    Spark splits a hot key only if both sides come directly from a shuffle and no downstream step relies on the join's
    partitioning. A summary grouped by the key would otherwise reuse its partitioning, leaving a hot key in one task.
    """
    key = [key] if isinstance(key, str) else list(key)
    return _hide_partitioning(
        rows.join(_hide_partitioning(summary, key), key, how), key
    )
