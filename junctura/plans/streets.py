"""Jobs that derive cross streets from the three map tables. Each step can be run and inspected on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.functions.projection import STATE_PLANE
from junctura.functions.sql import exprs
from junctura.operators import junctions, lines, roundabouts
from junctura.operators.ordering import cluster_spatially, sort_within_groups
from junctura.operators.ways import (
    filter_members_by_ways,
    named_highways,
    summarize_ways,
    with_way_count,
)
from junctura.plans.common import get_or_compute_pairs, store_pairs
from junctura.sources.scratch import materialize, scratch_scope
from junctura.sources.tables import Inputs
from junctura.sources.warehouse import Warehouse, publish_table


def tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per way with its name, road class, and whether it is a highway, named or a roundabout."""
    return summarize_ways(Inputs(spark, data_dir)["way_tags"])


def named_highway_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``way_nodes`` rows for ways that have both a name and a highway tag."""
    way_nodes, way_tags = Inputs(spark, data_dir).several("way_nodes", "way_tags")
    return filter_members_by_ways(way_nodes, named_highways(way_tags))


def shared_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes shared by multiple named highways."""
    return junctions.find_shared_nodes(named_highway_members(spark, data_dir))


def reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each node to state plane coordinates in feet. Nodes without a position get NULL coordinates."""
    nodes = Inputs(spark, data_dir)["nodes"]
    return STATE_PLANE.project(nodes, "geom.x", "geom.y").selectExpr(
        "id AS node_id", "x", "y"
    )


def way_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each way's line as ordered segments and return its point count, length and centroid."""
    segments = lines.way_segments(
        *Inputs(spark, data_dir).several("way_nodes", "nodes")
    )
    return lines.describe_ways(
        publish_table(
            sort_within_groups(segments, "way_id", "sequence_id"), output, "way_lines"
        )
    )


def line_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length-weighted centroid of each way in degrees, then project it."""
    segments = lines.way_segments(
        *Inputs(spark, data_dir).several("way_nodes", "nodes")
    )
    return STATE_PLANE.project(
        lines.measure_lines(segments, "way_id").drop("length_ft"),
        "centre_lon",
        "centre_lat",
    )


def line_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge split roundabouts into chains, write the ordered segments with their ways, and summarize each chain."""
    with scratch_scope():
        chains = materialize(
            roundabouts.roundabout_chains(Inputs(spark, data_dir).street_map())
        )
        merged_lines = publish_table(
            lines.order_chains(chains).orderBy("line_id", "piece_no", "step_no"),
            output,
            "merged_lines",
        )
    return lines.describe_chains(merged_lines)


def nodes_on_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes on each roundabout chain, whether or not its ways include them, and count their named ways."""
    street_map = Inputs(spark, data_dir).street_map()
    chain_nodes = materialize(
        roundabouts.nodes_on_chains(
            roundabouts.roundabout_chains(street_map), street_map.nodes
        )
    )
    return with_way_count(
        chain_nodes, roundabouts.named_memberships(street_map), "n_named_ways"
    )


def unnamed_roundabouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roundabout chains that cover no named roundabout way and can each be collapsed into one junction."""
    street_map = Inputs(spark, data_dir).street_map()
    chains = roundabouts.roundabout_chains(street_map)
    return roundabouts.exclude_named_chains(
        lines.describe_chains(chains), chains, street_map.way_tags
    )


def roundabout_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roundabout chain's centroid and a deterministic junction id that never collides with a node id."""
    return roundabouts.chain_centres(
        roundabouts.roundabout_chains(Inputs(spark, data_dir).street_map())
    )


def roundabout_way_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per roundabout chain and adjoining named way, sorted by chain and way."""
    street_map = Inputs(spark, data_dir).street_map()
    ways = roundabouts.adjoining_ways(
        roundabouts.roundabout_chains(street_map), street_map
    )
    return ways.orderBy("line_id", "way_id")


def roundabout_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Represent each unnamed roundabout with at least two arms as a junction at its centroid, one row per arm."""
    street_map = Inputs(spark, data_dir).street_map()
    arms = roundabouts.roundabout_arms(
        roundabouts.roundabout_chains(street_map), street_map
    )
    return STATE_PLANE.project(arms).select("xstr_id", "way_id", "n_arms", "x", "y")


def junction_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names of the ways that pass through each node junction."""
    nodes, way_nodes, way_tags = Inputs(spark, data_dir).street_map()
    way_names = materialize(junctions.collect_way_names(way_tags))
    junction_ways = junctions.ways_at_nodes(
        junctions.join_way_flags(way_nodes, way_names), nodes
    )
    return junctions.explode_junction_names(
        junctions.join_way_names(junction_ways, way_names)
    )


def roundabout_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names of the arms of each roundabout junction, located at its centroid."""
    street_map = Inputs(spark, data_dir).street_map()
    arms = roundabouts.roundabout_arms(
        roundabouts.roundabout_chains(street_map), street_map
    )
    return junctions.explode_junction_names(
        arms.join(junctions.collect_way_names(street_map.way_tags), "way_id")
    )


def junction_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the names at node junctions with the names at roundabouts."""
    return junction_names(spark, data_dir).unionByName(
        roundabout_names(spark, data_dir)
    )


def distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the names at each junction across ways and tags."""
    return junction_union(spark, data_dir).drop("way_id").distinct()


def street_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered name pairs at all junctions without sorting or writing the result."""
    return junctions.cross_streets(Inputs(spark, data_dir).street_map())


def sorted_pairs(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the name pairs sorted by both names, optionally capped at ``limit`` rows."""
    return junctions.sorted_pairs(street_pairs(spark, data_dir), limit)


def cross_streets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find all intersections of differently named streets and overwrite the cross-street table."""
    return store_pairs(
        Inputs(spark, data_dir),
        Warehouse(spark, output),
        lambda: sorted_pairs(spark, data_dir),
    )


def spatial_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Spatially cluster the cross-street table so bounding-box queries read few files, and return counts per cell."""
    inputs = Inputs(spark, data_dir, output)
    warehouse = Warehouse(spark, output)
    return (
        store_pairs(
            inputs,
            warehouse,
            lambda: cluster_spatially(get_or_compute_pairs(inputs), junctions.PAIR_KEY),
        )
        .groupBy("cell_x", "cell_y", "z_key")
        .agg(*exprs("count(*) AS n_rows", "count(DISTINCT xstr_id) AS n_junctions"))
    )
