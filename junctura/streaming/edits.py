"""Streaming jobs for map edits. Edits arrive up to a month late, so no watermark is set and late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from junctura.functions.sql import exprs
from junctura.operators import edits
from junctura.operators.junctions import PAIR_KEY, cross_streets
from junctura.operators.names import HAS_PARSE_ERROR, normalize
from junctura.operators.ways import way_names
from junctura.rules import RuleBook
from junctura.session import run_concurrently
from junctura.sources.scratch import materialize, scratch_scope
from junctura.sources.stored_map import WAY_VERSIONS, copy_ways, merge_ways
from junctura.sources.tables import ROW_KEYS, StreetMap
from junctura.sources.warehouse import Transaction, Warehouse
from junctura.streaming.sink import commit_each_batch, merge_aggregates

NODE_STATES = "node_states"
REJECTED_NAMES = "faulty_edit_names"
LIVE_PAIRS = "live_cross_streets"
_SCHEMAS = {
    NODE_STATES: (
        "node_id long, version_no int, tstamp timestamp, deleted boolean, lon double, lat double, n_versions long"
    ),
    REJECTED_NAMES: "raw_name string, reason string, n_versions long, first_seen timestamp, last_seen timestamp",
}


def track_nodes(node_edits: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the latest version of every edited node. Tombstones prevent late edits from restoring deleted nodes."""

    def aggregate_states(states_df: DataFrame) -> DataFrame:
        agg_exprs = exprs(
            "max(struct(version_no, tstamp, deleted, lon, lat)) AS latest",
            "sum(n_versions) AS n_versions",
        )
        return (
            states_df.groupBy("node_id")
            .agg(*agg_exprs)
            .select("node_id", "latest.*", "n_versions")
        )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        state_exprs = (
            "edit_kind = 'delete' AS deleted",
            "geom.x AS lon",
            "geom.y AS lat",
            "1L AS n_versions",
        )
        states_df = batch_df.selectExpr("node_id", "version_no", "tstamp", *state_exprs)
        merge_aggregates(
            states_df, "node_id", aggregate_states, warehouse, NODE_STATES, txn
        )

    warehouse.declare(NODE_STATES, _SCHEMAS[NODE_STATES])
    return commit_each_batch(
        node_edits, ROW_KEYS["node_edits"], warehouse, NODE_STATES, process_batch
    )


def watch_names(
    way_edits: DataFrame, warehouse: Warehouse, book: RuleBook
) -> DataStreamWriter:
    """Maintain a report of the names, across all way versions, that the parser rejects or truncates."""

    def aggregate_errors(errors_df: DataFrame) -> DataFrame:
        agg_exprs = (
            "sum(n_versions) AS n_versions",
            "min(first_seen) AS first_seen",
            "max(last_seen) AS last_seen",
        )
        return errors_df.groupBy("raw_name").agg(
            *exprs("max_by(reason, last_seen) AS reason", *agg_exprs)
        )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        names_df = way_names(
            batch_df.selectExpr("way_id", "version_no", "tstamp", "inline(tags)")
        ).distinct()
        agg_exprs = exprs(
            "count(*) AS n_versions",
            "min(tstamp) AS first_seen",
            "max(tstamp) AS last_seen",
        )
        invalid_df = normalize(
            names_df.groupBy("raw_name").agg(*agg_exprs), book
        ).filter(HAS_PARSE_ERROR)
        errors_df = invalid_df.selectExpr(
            "raw_name", "status AS reason", "n_versions", "first_seen", "last_seen"
        )
        merge_aggregates(
            materialize(errors_df),
            "raw_name",
            aggregate_errors,
            warehouse,
            REJECTED_NAMES,
            txn,
        )

    warehouse.declare(REJECTED_NAMES, _SCHEMAS[REJECTED_NAMES])
    return commit_each_batch(
        way_edits, ROW_KEYS["way_edits"], warehouse, REJECTED_NAMES, process_batch
    )


def track_cross_streets(
    way_edits: DataFrame,
    warehouse: Warehouse,
    street_map: StreetMap,
    way_edit_nodes: DataFrame,
) -> DataStreamWriter:
    """Incrementally update the cross streets and a working copy of the ways, writing only each batch's changed rows."""

    def read_stored_map() -> StreetMap:
        return StreetMap(
            street_map.nodes, warehouse.read("way_nodes"), warehouse.read("way_tags")
        )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        previous_map = read_stored_map()
        changes = edits.way_changes(
            batch_df, way_edit_nodes, warehouse.read(WAY_VERSIONS)
        )
        affected_df = materialize(
            edits.touched_by_ways(previous_map.way_nodes, changes)
        )
        _, recomputed_df = run_concurrently(
            warehouse.spark,
            lambda: merge_ways(txn, *changes),
            lambda: edits.recomputed_pairs(
                edits.with_way_changes(previous_map, changes), affected_df
            ),
        )
        diff_df = materialize(
            edits.pair_differences(
                warehouse.read(LIVE_PAIRS), recomputed_df, affected_df
            )
        )
        txn.merge(LIVE_PAIRS, diff_df.select(*PAIR_KEY), edits.current_pairs(diff_df))

    if "way_nodes" not in warehouse:
        with warehouse.commit() as init_txn:
            copy_ways(init_txn, street_map.way_nodes, street_map.way_tags)
    if LIVE_PAIRS not in warehouse:
        with scratch_scope():
            warehouse.replace(LIVE_PAIRS, cross_streets(read_stored_map()))
    return commit_each_batch(
        way_edits, ROW_KEYS["way_edits"], warehouse, LIVE_PAIRS, process_batch
    )
