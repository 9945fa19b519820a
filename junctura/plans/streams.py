"""Jobs that backfill a streaming query from archived edits or searches and return its output table.

Each job reads from ``<output>/inbox/<writer name>``. To continue with live data, start the same writer from
``junctura.streaming`` on that folder with a trigger of your choice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from junctura.config import REGIONS
from junctura.operators.search import build_search_index
from junctura.plans.common import boundary_covers, get_labelled_pairs, load_rule_book
from junctura.sources.scratch import materialize, scratch_scope
from junctura.sources.tables import Inputs
from junctura.sources.warehouse import Warehouse
from junctura.streaming import edits, searches
from junctura.streaming.backfill import backfill


def _run_incremental_stream(
    inputs: Inputs,
    archive_table: str,
    output: str | None,
    build_writer: Callable[..., DataStreamWriter],
    *static_inputs: object,
) -> Warehouse:
    warehouse = Warehouse(inputs.spark, output)
    source_dir = f"{warehouse.location}/inbox/{build_writer.__name__}"
    backfill(
        inputs,
        archive_table,
        source_dir,
        lambda stream: build_writer(stream, warehouse, *static_inputs),
    )
    return warehouse


def stream_node_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest state of each edited node from the stream of node edits."""
    return _run_incremental_stream(
        Inputs(spark, data_dir), "node_edits", output, edits.track_nodes
    ).read(edits.NODE_STATES)


def stream_cross_streets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the cross-street table from the stream of way edits."""
    inputs = Inputs(spark, data_dir)
    static_inputs = inputs.street_map(), inputs["way_edit_nodes"]
    return _run_incremental_stream(
        inputs, "way_edits", output, edits.track_cross_streets, *static_inputs
    ).read(edits.LIVE_PAIRS)


def stream_name_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor incoming way edits for street names that the parser rejects or truncates."""
    inputs = Inputs(spark, data_dir)
    return _run_incremental_stream(
        inputs, "way_edits", output, edits.watch_names, load_rule_book(inputs)
    ).read(edits.REJECTED_NAMES)


def stream_geocode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Geocode intersection searches as they arrive and return the hourly hit rate."""
    inputs = Inputs(spark, data_dir, output)
    with scratch_scope():
        static_inputs = materialize(
            build_search_index(get_labelled_pairs(inputs, [REGIONS]))
        ), load_rule_book(inputs)
        warehouse = _run_incremental_stream(
            inputs, "search_requests", output, searches.resolve_searches, *static_inputs
        )
    return searches.hourly_hit_rate(warehouse)


def stream_region_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count searches per region and hour as they arrive, tracking late events separately."""
    inputs = Inputs(spark, data_dir, output)
    with scratch_scope():
        (regions,) = boundary_covers(inputs, [REGIONS])
        warehouse = _run_incremental_stream(
            inputs, "search_requests", output, searches.count_demand, regions
        )
    return searches.hourly_demand(warehouse)


def stream_search_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize searches by device to measure how many attempts users need."""
    warehouse = _run_incremental_stream(
        Inputs(spark, data_dir), "search_requests", output, searches.track_sessions
    )
    return warehouse.read(searches.SESSIONS)
