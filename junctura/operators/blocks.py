"""Blocks: the street segments between consecutive junction nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from junctura.functions.geometry import distance
from junctura.functions.projection import STATE_PLANE
from junctura.functions.sql import exprs, literal
from junctura.operators.junctions import find_shared_nodes
from junctura.operators.lines import get_node_positions
from junctura.operators.ordering import with_previous, with_running_total
from junctura.operators.skew import join_spread
from junctura.operators.ways import filter_members_by_ways, way_ends
from junctura.sources.scratch import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def split_ways_into_blocks(
    ways: DataFrame, way_nodes: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Split ways into blocks at their endpoints and shared nodes. A split node belongs to both adjacent blocks."""
    is_block_start = "sequence_id != last_place AND (sequence_id = first_place OR n_memberships IS NOT NULL)"
    way_nodes = materialize(filter_members_by_ways(way_nodes, ways))
    members = join_spread(
        way_nodes, way_ends(way_nodes).filter("n_members > 1"), "way_id"
    )
    node_attributes = find_shared_nodes(way_nodes).join(
        get_node_positions(nodes), "node_id", "full"
    )
    projected = STATE_PLANE.project(
        join_spread(members, node_attributes, "node_id", "left")
    )
    flagged = materialize(
        projected.selectExpr(
            "way_id",
            "sequence_id",
            "node_id",
            "x",
            "y",
            f"int({is_block_start}) AS opens",
        )
    )
    numbered = materialize(
        with_running_total(flagged, "way_id", "sequence_id", "opens")
    )
    block_members = numbered.selectExpr(
        "way_id",
        "explode(sequence(running_total - opens, running_total)) AS block_no",
        "sequence_id",
        "node_id",
    ).filter("block_no > 0")

    # A segment that spans a split node with no coordinates belongs to neither block.
    vertices = numbered.filter("x IS NOT NULL").selectExpr(
        "way_id", "sequence_id", "opens", "struct(x, y, running_total) AS here"
    )
    segments = (
        with_previous(vertices, "way_id", "sequence_id", "here")
        .filter("previous.running_total = here.running_total - opens")
        .selectExpr(
            "way_id",
            "previous.running_total AS block_no",
            f"{distance('here.x - previous.x', 'here.y - previous.y')} AS step_ft",
        )
    )
    return (
        block_members.unionByName(segments, allowMissingColumns=True)
        .groupBy("way_id", "block_no")
        .agg(
            *exprs(
                "min_by(node_id, sequence_id) AS from_node",
                "max_by(node_id, sequence_id) AS to_node",
                "count(node_id) AS n_members",
                "coalesce(sum(step_ft), 0D) AS length_ft",
            )
        )
    )


def length_quantiles(
    blocks: DataFrame, group_column: str, rank_error: float = 0.0005
) -> DataFrame:
    """Return each group's exact count of positive-length blocks and their length quantiles from a mergeable sketch."""
    quantiles_sql = f"percentile_approx(length_ft, {literal(list(QUANTILES.values()))}, {round(1 / rank_error)}) AS lengths"
    return (
        blocks.filter("length_ft > 0")
        .groupBy(group_column)
        .agg(*exprs("count(*) AS n_blocks", quantiles_sql))
        .selectExpr(
            group_column,
            "n_blocks",
            *(f"lengths[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )
