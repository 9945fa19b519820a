"""Graph analysis jobs for the road network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.operators import blocks, network
from junctura.operators.graph import page_rank
from junctura.operators.junctions import cross_streets
from junctura.operators.ways import highway_members, named_highways
from junctura.plans.common import plain_pairs
from junctura.session import run_concurrently
from junctura.sources.scratch import materialize
from junctura.sources.tables import Inputs


def _load_blocks_and_classes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    nodes, way_nodes, way_tags = Inputs(spark, data_dir).street_map()
    road_classes = materialize(named_highways(way_tags).select("way_id", "highway"))
    return blocks.split_ways_into_blocks(road_classes, way_nodes, nodes), road_classes


def street_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split named highways into blocks between consecutive junction nodes."""
    return _load_blocks_and_classes(spark, data_dir)[0]


def approx_block_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate block length quantiles for each road class."""
    way_blocks, road_classes = _load_blocks_and_classes(spark, data_dir)
    return blocks.length_quantiles(
        way_blocks.join(road_classes.filter("highway IS NOT NULL"), "way_id"), "highway"
    )


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the road network, to detect roads that routing cannot reach."""
    way_nodes, way_tags = Inputs(spark, data_dir).several("way_nodes", "way_tags")
    return network.find_road_components(
        materialize(highway_members(way_nodes, way_tags).drop("sequence_id"))
    )


def street_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected ways with the same name into complete streets."""
    return network.group_ways_into_streets(Inputs(spark, data_dir).street_map())


def intersection_clusters(
    spark: SparkSession, data_dir: str, reach_ft: float = 100.0
) -> DataFrame:
    """Cluster the junctions that a street pair forms at a divided road into a single intersection."""
    return network.cluster_junctions(plain_pairs(Inputs(spark, data_dir)), reach_ft)


def network_nearest_junction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest named intersection to each road node by road network distance."""
    inputs = Inputs(spark, data_dir)
    nodes, way_nodes, way_tags = inputs.street_map()
    edges, pairs = run_concurrently(
        spark,
        lambda: network.build_road_edges(highway_members(way_nodes, way_tags), nodes),
        lambda: plain_pairs(inputs),
    )
    return network.find_nearest_junctions(edges, pairs)


def street_rank(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each street name in the cross-street graph, for use as a search ranking boost."""
    edges = cross_streets(Inputs(spark, data_dir).street_map()).selectExpr(
        "street_1 AS a", "street_2 AS b"
    )
    return page_rank(edges, steps, damping).withColumnRenamed("vertex", "name")
