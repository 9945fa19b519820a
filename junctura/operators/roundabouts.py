"""Model roundabouts as junctions. Their streets share no node, so they are paired at the centre of the ring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.functions.geometry import is_on_segment, side
from junctura.functions.sql import exprs
from junctura.operators.grid import CELL_KEY, prefilter_shared_cells
from junctura.operators.lines import (
    get_node_positions,
    measure_lines,
    merge_lines,
    way_segments,
)
from junctura.operators.sieve import candidates, bloom_filter_join
from junctura.operators.skew import join_spread
from junctura.operators.ways import filter_members_by_ways, filter_tags
from junctura.session import run_concurrently
from junctura.sources.scratch import materialize
from junctura.sources.tables import StreetMap

# About 50 by 70 feet: the size of a small roundabout.
CELL_DEGREES = 0.0002
# Prepended to a chain's id so that a roundabout's junction id cannot collide with a node's.
ID_PREFIX = "j"
JUNCTION_ID = f"concat('{ID_PREFIX}', line_id)"
IS_ROUNDABOUT = f"startswith(xstr_id, '{ID_PREFIX}')"


def roundabout_chains(street_map: StreetMap) -> DataFrame:
    """Return the segments of all roundabout ways, highway or not, each with the ``line_id`` of its chain."""
    ways = materialize(
        filter_tags(street_map.way_tags, ["junction"], "roundabout").select("way_id")
    )
    way_nodes = materialize(
        bloom_filter_join(street_map.way_nodes, ways, "way_id", "left_semi")
    )
    return merge_lines(
        way_segments(
            way_nodes,
            candidates(street_map.nodes, way_nodes.selectExpr("node_id AS id")),
        )
    )


def nodes_on_chains(chains: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``line_id``, ``node_id`` and ``at_vertex`` for nodes on a chain, excluding the endpoints of open chains."""
    cells, points = prefilter_shared_cells(
        chains, get_node_positions(nodes).toDF("node_id", "x", "y"), CELL_DEGREES
    )
    # The planner cannot estimate the fan-out from segments to cells, so force a sort-merge join to avoid a broadcast.
    return (
        points.join(cells.hint("merge"), CELL_KEY)
        .filter(is_on_segment("", "x", "y"))
        .groupBy("line_id", "node_id")
        .agg(
            *exprs(
                "count_if((x = x1 AND y = y1) OR (x = x2 AND y = y2)) AS n_segment_ends"
            )
        )
        .filter("n_segment_ends % 2 = 0")
        .selectExpr("line_id", "node_id", "n_segment_ends > 0 AS at_vertex")
    )


def _find_covering_chains(
    chain_cells: DataFrame, segment_cells: DataFrame, segments: DataFrame
) -> DataFrame:
    """Match each chain ``line_id`` to each ``way_id`` in ``segments`` that it fully covers, using their grid cells."""
    collinear = f"{side('p.', 'c.x1', 'c.y1')} = 0 AND {side('p.', 'c.x2', 'c.y2')} = 0"
    join_condition = f"p.cell_x = c.cell_x AND p.cell_y = c.cell_y AND {collinear}"

    def axis_bound_sql(func: str, alias: str) -> str:
        return f"IF(p.x1 != p.x2, {func}({alias}.x1, {alias}.x2), {func}({alias}.y1, {alias}.y2))"

    preceding_window = "PARTITION BY line_id, way_id, sequence_id ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    covered_counts = (
        segment_cells.alias("p")
        .join(chain_cells.alias("c").hint("merge"), F.expr(join_condition))
        .selectExpr(
            "c.line_id",
            "p.way_id",
            "p.sequence_id",
            f"{axis_bound_sql('least', 'p')} AS start",
            f"{axis_bound_sql('greatest', 'p')} AS stop",
            f"{axis_bound_sql('least', 'c')} AS low",
            f"{axis_bound_sql('greatest', 'c')} AS high",
        )
        .filter("low < stop AND high > start")
        .selectExpr(
            "*",
            f"low <= greatest(start, max(high) OVER ({preceding_window})) AS leaves_no_gap",
        )
        .groupBy("line_id", "way_id", "sequence_id")
        .agg(*exprs("bool_and(leaves_no_gap) AND max(high) >= max(stop) AS is_covered"))
        .filter("is_covered")
        .groupBy("line_id", "way_id")
        .count()
    )
    return covered_counts.join(
        segments.groupBy("way_id").count(), ["way_id", "count"]
    ).select("line_id", "way_id")


def find_named_chain_ways(chains: DataFrame, way_tags: DataFrame) -> DataFrame:
    """Map each chain's ``line_id`` to the ``way_id`` of one named member way, or else of all named ways it covers."""
    # When two collinear segments overlap, one has an endpoint on the other, so they share a cell containing a vertex.
    vertices = chains.selectExpr(
        "inline(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)))"
    )
    cells, _ = prefilter_shared_cells(chains, vertices, CELL_DEGREES)
    named_ways = materialize(
        filter_members_by_ways(
            chains.select("line_id", "way_id").distinct(),
            filter_tags(way_tags, ["name"]),
        )
    )
    named_segments, named_cells = (
        bloom_filter_join(df, named_ways, "way_id", "left_semi")
        for df in (chains, cells)
    )
    directly_named = named_ways.groupBy("line_id").agg(*exprs("min(way_id) AS way_id"))
    candidate_cells = candidates(cells, named_cells.select(*CELL_KEY))
    unnamed_cells = join_spread(
        candidate_cells, directly_named.select("line_id"), "line_id", "left_anti"
    )
    return directly_named.union(
        _find_covering_chains(unnamed_cells, named_cells, named_segments)
    )


def named_chains(chains: DataFrame, way_tags: DataFrame) -> DataFrame:
    """Return the ``line_id`` of chains that cover a named roundabout way, including their own member ways.

    Such a ring is a street itself, and its arms meet it at ordinary junctions. The result may contain duplicates.
    """
    return find_named_chain_ways(chains, way_tags).select("line_id")


def exclude_named_chains(
    df: DataFrame, chains: DataFrame, way_tags: DataFrame
) -> DataFrame:
    """Drop the rows whose chain ``line_id`` covers a named roundabout way."""
    return df.join(named_chains(chains, way_tags), "line_id", "left_anti")


def chain_centres(chains: DataFrame) -> DataFrame:
    """Return the junction id ``xstr_id`` and the centre ``lon`` and ``lat`` of each chain ``line_id``."""
    return measure_lines(chains, "line_id", repeatable=True).selectExpr(
        "line_id", f"{JUNCTION_ID} AS xstr_id", "centre_lon AS lon", "centre_lat AS lat"
    )


def named_memberships(street_map: StreetMap) -> DataFrame:
    """Return the way-node memberships of ways that have a name tag, highway or not."""
    return filter_members_by_ways(
        street_map.way_nodes, filter_tags(street_map.way_tags, ["name"])
    )


def adjoining_ways(chains: DataFrame, street_map: StreetMap) -> DataFrame:
    """Return ``line_id`` and ``way_id`` for the named ways that have a node on a chain."""
    chain_nodes = nodes_on_chains(chains, street_map.nodes)
    return (
        chain_nodes.join(named_memberships(street_map), "node_id")
        .select("line_id", "way_id")
        .distinct()
    )


def junction_nodes(chains: DataFrame, street_map: StreetMap) -> DataFrame:
    """Return each ``node_id`` on an unnamed roundabout, with the roundabout's ``xstr_id`` and centre ``lon, lat``."""
    centres, chain_nodes = run_concurrently(
        chains.sparkSession,
        lambda: materialize(
            exclude_named_chains(chain_centres(chains), chains, street_map.way_tags)
        ),
        lambda: materialize(nodes_on_chains(chains, street_map.nodes)),
    )
    return join_spread(chain_nodes, centres, "line_id").select(
        "xstr_id", "lon", "lat", "node_id"
    )


def roundabout_arms(chains: DataFrame, street_map: StreetMap) -> DataFrame:
    """Return ``xstr_id``, ``lon``, ``lat``, ``way_id`` and ``n_arms`` for unnamed roundabouts with at least two arms."""
    memberships = junction_nodes(chains, street_map).join(
        named_memberships(street_map), "node_id"
    )
    arms = materialize(memberships.select("xstr_id", "lon", "lat", "way_id").distinct())
    return join_spread(
        arms,
        arms.groupBy("xstr_id").agg(*exprs("count(*) AS n_arms")).filter("n_arms >= 2"),
        "xstr_id",
    )
