"""Road graph analysis: connected components, street grouping, junction clustering and shortest-path distances."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.functions.geometry import distance, z_order
from junctura.functions.sql import exprs, literal
from junctura.operators.graph import (
    EDGES_PER_BLOCK,
    build_star_edges,
    nearest_sources,
    with_component,
)
from junctura.operators.grid import CELL_KEY, TIE_TOLERANCE_FT, explode_point_cells
from junctura.operators.junctions import get_junction_positions
from junctura.operators.lines import (
    SEGMENT_LENGTH,
    project_segments,
    measure_lines,
    way_segments,
    way_steps,
)
from junctura.operators.roundabouts import IS_ROUNDABOUT
from junctura.operators.skew import join_spread
from junctura.operators.ways import street_ways
from junctura.sources.scratch import materialize, materialize_with_count
from junctura.sources.tables import StreetMap


def find_road_components(way_nodes: DataFrame) -> DataFrame:
    """Return each way with the ID (smallest way ID) and size of its connected component, linked by shared nodes."""
    edges = build_star_edges(way_nodes, "way_id", ["node_id"])
    ways = with_component(
        way_nodes.select("way_id").distinct(), "way_id", edges, "component_id"
    )
    component_sizes = ways.groupBy("component_id").agg(
        *exprs("count(*) AS component_size")
    )
    return join_spread(ways, component_sizes, "component_id").select(
        "way_id", "component_id", "component_size"
    )


def group_ways_into_streets(street_map: StreetMap) -> DataFrame:
    """Return one row per group of highways that have the same name and are connected by shared nodes."""
    ways = materialize(
        street_ways(street_map.way_tags)
        .filter("is_highway AND name != ''")
        .select("way_id", "name")
    )
    way_nodes = street_map.way_nodes.join(ways, "way_id")
    edges = build_star_edges(way_nodes, "way_id", ["node_id", "name"])
    ways_with_nodes = ways.join(
        street_map.way_nodes.select("way_id").distinct(), "way_id"
    )
    return (
        with_component(ways_with_nodes, "way_id", edges, "street_id")
        .join(
            measure_lines(way_segments(way_nodes, street_map.nodes), "way_id"),
            "way_id",
            "left",
        )
        .groupBy("street_id", "name")
        .agg(*exprs("count(*) AS n_ways", "coalesce(sum(length_ft), 0D) AS length_ft"))
    )


def cluster_junctions(pairs: DataFrame, radius_ft: float) -> DataFrame:
    """Cluster junctions that share a name pair and are within ``radius_ft``, directly or transitively.

    Cells are sized so that any two junctions in the same cell are within the radius. Each junction is therefore linked
    only to the first junction of its own cell and of each cell that contains a neighbour, not to every neighbour.
    """
    name_columns = ["street_1", "street_2"]
    located_pairs = pairs.filter("x IS NOT NULL")
    repeated_pairs = located_pairs.groupBy(*name_columns).count().filter("count > 1")
    cells = explode_point_cells(
        join_spread(located_pairs, repeated_pairs, name_columns, "left_semi"),
        radius_ft * 0.7,
    )
    representatives = cells.groupBy(*name_columns, *CELL_KEY).agg(
        *exprs("min(xstr_id) AS first_id")
    )
    cells = materialize(join_spread(cells, representatives, [*name_columns, *CELL_KEY]))

    forward_offsets = [
        {"dx": dx, "dy": dy}
        for dx in range(3)
        for dy in range(-2, 3)
        if (dx, dy) > (0, 0)
    ]
    occupied_cells = cells.filter("xstr_id = first_id").selectExpr(
        *name_columns, *CELL_KEY, "first_id AS b"
    )
    probes = (
        cells.selectExpr("*", f"inline({literal(forward_offsets)})")
        .selectExpr(
            *name_columns,
            "cell_x + dx AS cell_x",
            "cell_y + dy AS cell_y",
            "x",
            "y",
            "first_id AS a",
        )
        .join(occupied_cells.hint("merge"), [*name_columns, *CELL_KEY])
    )
    same_cell = " AND ".join(
        f"p.{column} = c.{column}" for column in [*name_columns, *CELL_KEY]
    )
    within_radius = F.expr(
        f"{same_cell} AND {distance('p.x - c.x', 'p.y - c.y')} <= {literal(radius_ft)}"
    )
    cross_cell_edges = (
        probes.alias("p")
        .join(cells.alias("c"), within_radius, "left_semi")
        .select("a", "b")
    )
    edges = cross_cell_edges.union(
        cells.filter("first_id != xstr_id").select("first_id", "xstr_id")
    ).distinct()

    junctions = with_component(
        get_junction_positions(pairs), "xstr_id", edges, "cluster_id"
    )
    clusters = junctions.groupBy("cluster_id").agg(
        *exprs("count(*) AS cluster_size", "avg(x) AS x", "avg(y) AS y")
    )
    return join_spread(junctions.drop("x", "y"), clusters, "cluster_id").select(
        "xstr_id", *clusters.columns
    )


def build_road_edges(
    way_nodes: DataFrame, nodes: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Build edges ``a, b, length`` between consecutive way nodes, partitioned by Z-order into equal-sized ``block``s."""
    segments = project_segments(
        way_steps(way_nodes, nodes).filter("from_node != to_node")
    ).selectExpr(
        "from_node AS a",
        "to_node AS b",
        f"{SEGMENT_LENGTH} AS length",
        "x1 AS x",
        "y1 AS y",
    )
    edges, n_edges = materialize_with_count(
        explode_point_cells(segments, 100.0).selectExpr(
            "a", "b", "length", f"{z_order(*CELL_KEY)} AS z"
        )
    )
    # Smaller blocks increase parallelism, but each block boundary that a route crosses costs an exchange.
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_edges / edges_per_block),
        min(parallelism, 5 * n_edges // edges_per_block),
        1,
    )
    return materialize(
        edges.repartitionByRange(n_blocks, "z", "a").selectExpr(
            "a", "b", "length", "spark_partition_id() AS block"
        )
    )


def find_nearest_junctions(
    edges: DataFrame, pairs: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the nearest non-roundabout junction in ``pairs`` for each road node, by shortest-path distance."""
    sources = (
        get_junction_positions(pairs)
        .filter(f"NOT {IS_ROUNDABOUT}")
        .selectExpr("try_cast(xstr_id AS bigint) AS node")
    )
    return nearest_sources(edges, sources, TIE_TOLERANCE_FT, edges_per_block).toDF(
        "node_id", "junction_node_id", "distance_ft"
    )
