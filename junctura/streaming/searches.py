"""Streaming jobs for search requests. Each request is processed exactly once, even if late or duplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from junctura.functions.sql import exprs, truncate_to_utc_hour
from junctura.operators.cover import CellCover
from junctura.operators.locate import label_points
from junctura.operators.search import geocode, parse_searches
from junctura.operators.sessions import requests_to_sessions, merge_sessions
from junctura.rules import RuleBook
from junctura.sources.tables import ROW_KEYS
from junctura.sources.warehouse import Transaction, Warehouse
from junctura.streaming.sink import commit_each_batch

RESULTS = "search_results"
DEVICE_DEMAND = "device_demand"
LATE_REQUESTS = "late_requests"
SESSIONS = "search_sessions"
_SCHEMAS = {
    RESULTS: (
        "request_id long, requested_at timestamp, status string, n_matches long, xstr_id string, x double, y double"
    ),
    DEVICE_DEMAND: "hour_start timestamp, region string, device_id long, count long",
    SESSIONS: "device_id long, started_at timestamp, ended_at timestamp, n_requests long, n_picked long",
}
_ONE_MICROSECOND = timedelta(microseconds=1)
_REQUEST_KEY = ROW_KEYS["search_requests"]


def resolve_searches(
    requests: DataFrame, warehouse: Warehouse, index: DataFrame, book: RuleBook
) -> DataStreamWriter:
    """Geocode each request against the search index and store the result, including for late requests."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(RESULTS, geocode(parse_searches(batch_df, book), index))

    warehouse.declare(RESULTS, _SCHEMAS[RESULTS])
    input_df = requests.select("request_id", "requested_at", "query_text", "city_hint")
    return commit_each_batch(input_df, _REQUEST_KEY, warehouse, RESULTS, process_batch)


def hourly_hit_rate(warehouse: Warehouse) -> DataFrame:
    """Return the count and share of each status per UTC hour in the stored search results."""
    return (
        warehouse.read(RESULTS)
        .groupBy(
            *exprs(f"{truncate_to_utc_hour('requested_at')} AS hour_start", "status")
        )
        .agg(*exprs("count(*) AS n_requests"))
        .selectExpr(
            "*", "n_requests / sum(n_requests) OVER (PARTITION BY hour_start) AS share"
        )
    )


def count_demand(
    requests: DataFrame,
    warehouse: Warehouse,
    regions: CellCover,
    max_delay: timedelta = timedelta(hours=1),
) -> DataStreamWriter:
    """Store request counts per hour, region and device. Route requests delayed beyond ``max_delay`` to a side table."""
    is_late = f"unix_micros(received_at) - unix_micros(requested_at) > {max_delay // _ONE_MICROSECOND}"
    hour_expr = f"{truncate_to_utc_hour('requested_at')} AS hour_start"

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        labelled_df = label_points(
            batch_df.filter(f"NOT {is_late}").selectExpr(
                hour_expr, "device_id", "geom.*"
            ),
            [regions],
        )
        txn.append(
            DEVICE_DEMAND,
            labelled_df.groupBy("hour_start", "region", "device_id").count(),
        )
        txn.append(LATE_REQUESTS, batch_df.filter(is_late))

    warehouse.declare(DEVICE_DEMAND, _SCHEMAS[DEVICE_DEMAND])
    return commit_each_batch(
        requests, _REQUEST_KEY, warehouse, DEVICE_DEMAND, process_batch
    )


def hourly_demand(warehouse: Warehouse) -> DataFrame:
    """Return the current request and distinct device counts per UTC hour and region."""
    return (
        warehouse.read(DEVICE_DEMAND)
        .groupBy("hour_start", "region")
        .agg(
            *exprs("sum(count) AS n_requests", "count(DISTINCT device_id) AS n_devices")
        )
    )


def track_sessions(
    requests: DataFrame, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)
) -> DataStreamWriter:
    """Maintain each device's sessions, including open ones. A late request can merge two stored sessions."""
    gap_interval = f"INTERVAL {gap // _ONE_MICROSECOND} MICROSECONDS"

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_sessions_df = requests_to_sessions(batch_df)
        bounds_df = new_sessions_df.groupBy("device_id").agg(
            *exprs("min(started_at) AS earliest", "max(ended_at) AS latest")
        )
        candidates_df = (
            warehouse.read(SESSIONS)
            .join(bounds_df, "device_id")
            .filter(
                f"ended_at + {gap_interval} >= earliest AND started_at <= latest + {gap_interval}"
            )
            .drop("earliest", "latest")
        )
        merged_df = merge_sessions(new_sessions_df.unionByName(candidates_df), gap)
        txn.merge(SESSIONS, candidates_df.select("device_id", "started_at"), merged_df)

    warehouse.declare(SESSIONS, _SCHEMAS[SESSIONS])
    input_df = requests.select(
        "request_id", "device_id", "requested_at", "picked_node_id"
    )
    return commit_each_batch(input_df, _REQUEST_KEY, warehouse, SESSIONS, process_batch)
