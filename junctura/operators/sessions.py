"""Sessionize search requests by device and inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from junctura.functions.sql import exprs


def requests_to_sessions(requests: DataFrame) -> DataFrame:
    """Convert each request that has a ``device_id`` into a single-request session."""
    return requests.filter("device_id IS NOT NULL").selectExpr(
        "device_id",
        "requested_at AS started_at",
        "requested_at AS ended_at",
        "1L AS n_requests",
        "bigint(picked_node_id IS NOT NULL) AS n_picked",
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each device's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same time bucket of width ``gap`` always merge, so a partial aggregation first reduces
    even a high-volume device such as a kiosk to one row per bucket. The window functions run only over those rows.
    """
    gap_micros = gap // timedelta(microseconds=1)
    session_aggs = exprs(
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "sum(n_requests) AS n_requests",
        "sum(n_picked) AS n_picked",
    )
    device_window = "PARTITION BY device_id ORDER BY started_at"
    latest_end = f"max(ended_at) OVER ({device_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    time_bucket = (
        f"unix_micros(started_at) - pmod(unix_micros(started_at), {gap_micros}) AS slot"
    )
    return (
        sessions.groupBy(*exprs("device_id", time_bucket))
        .agg(*session_aggs)
        .selectExpr(
            "*",
            f"unix_micros(started_at) - unix_micros({latest_end}) > {gap_micros} AS is_new",
        )
        .selectExpr("*", f"count_if(is_new) OVER ({device_window}) AS session_no")
        .groupBy("device_id", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )
