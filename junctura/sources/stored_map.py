"""A working copy of the map in a warehouse, into which edits are merged. The source dump is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame

from junctura.sources.warehouse import Transaction, Warehouse

# The version applied to each edited way, and versioned tombstones for deleted nodes. These prevent a late-arriving
# older version from restoring an element.
WAY_VERSIONS = "way_versions"
DELETED_NODES = "deleted_nodes"


def copy_nodes(txn: Transaction, nodes: DataFrame) -> None:
    """Initialize the working copy of the nodes, adding an ``edited`` flag."""
    empty_tombstones_df = nodes.select("id", "version_no").limit(0)
    txn.replace_all(
        nodes=nodes.selectExpr("*", "false AS edited"),
        deleted_nodes=empty_tombstones_df,
    )


def read_node_versions(warehouse: Warehouse) -> DataFrame:
    """Return the ``id`` and ``version_no`` of every stored or deleted node."""
    return (
        warehouse.read("nodes")
        .select("id", "version_no")
        .union(warehouse.read(DELETED_NODES))
    )


def merge_nodes(txn: Transaction, changes_df: DataFrame) -> None:
    """Upsert the changed nodes and delete those flagged ``deleted``."""
    upserts_df = changes_df.filter("NOT deleted").selectExpr(
        "* EXCEPT (deleted)", "true AS edited"
    )
    txn.merge_all(
        changes_df.select("id"),
        nodes=upserts_df,
        deleted_nodes=changes_df.filter("deleted").select("id", "version_no"),
    )


def copy_ways(txn: Transaction, way_nodes: DataFrame, way_tags: DataFrame) -> None:
    """Initialize the working copy of the ways."""
    empty_versions_df = way_nodes.selectExpr("way_id", "0 AS version_no").limit(0)
    txn.replace_all(
        way_nodes=way_nodes, way_tags=way_tags, way_versions=empty_versions_df
    )


def merge_ways(
    txn: Transaction, versions: DataFrame, way_nodes: DataFrame, way_tags: DataFrame
) -> None:
    """Replace all rows of the ways in ``versions``. The tables are updated atomically when the transaction commits."""
    txn.merge_all(
        versions.select("way_id"),
        way_nodes=way_nodes,
        way_tags=way_tags,
        way_versions=versions,
    )
