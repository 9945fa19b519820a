"""Find junctions between streets with different names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from junctura.functions.sql import exprs
from junctura.operators.pairing import build_street_pairs
from junctura.operators.roundabouts import junction_nodes, roundabout_chains
from junctura.operators.sieve import candidates
from junctura.operators.skew import join_spread
from junctura.operators.ways import street_ways
from junctura.session import run_concurrently
from junctura.sources.scratch import materialize
from junctura.sources.tables import BucketedMap, StreetMap

PAIR_KEY = ["xstr_id", "street_1", "street_2"]
NAME_ORDER = ["street_1", "street_2", "xstr_id"]
_JUNCTION_WAY_COLUMNS = ("xstr_id", "lon", "lat", "way_id")


def find_shared_nodes(members: DataFrame) -> DataFrame:
    """Find nodes with at least two membership rows. The repeated endpoint of a single closed way qualifies."""
    count_aggs = exprs("count(*) AS n_memberships", "count(DISTINCT way_id) AS n_ways")
    return members.groupBy("node_id").agg(*count_aggs).filter("n_memberships >= 2")


def collect_way_names(way_tags: DataFrame) -> DataFrame:
    """Return the flags and ``names`` of ways that can be part of a junction."""
    return (
        street_ways(way_tags)
        .filter("has_null_name OR size(names) > 0")
        .drop("name", "highway")
    )


def join_way_flags(
    way_nodes: DataFrame, ways: DataFrame, copartitioned: bool = False
) -> DataFrame:
    """Join way-node memberships to the flags of ways that can be part of a junction.

    Set ``copartitioned`` if both tables are partitioned by way, to skip the shuffle that splits long ways across tasks.
    """
    join = DataFrame.join if copartitioned else join_spread
    return join(
        way_nodes.select("way_id", "node_id"),
        ways.select("way_id", "is_highway", "is_named"),
        "way_id",
    )


def ways_at_nodes(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return all ways in the flagged ``members``, including non-highways, at known nodes shared by named highways."""
    counts = members.filter("is_highway AND is_named").groupBy("node_id").count()
    junctions = materialize(counts.filter("count >= 2").select("node_id"))
    positions = candidates(
        nodes.selectExpr("id AS node_id", "geom.x AS lon", "geom.y AS lat"), junctions
    )
    node_ways = join_spread(
        candidates(members, junctions), positions.join(junctions, "node_id"), "node_id"
    )
    return node_ways.selectExpr(
        "string(node_id) AS xstr_id", *_JUNCTION_WAY_COLUMNS[1:]
    )


def ways_at_roundabouts(members: DataFrame, ring_nodes: DataFrame) -> DataFrame:
    """Return named ways in the flagged ``members`` with a node on an unnamed roundabout, positioned at its centre."""
    ring_members = candidates(members.filter("is_named"), ring_nodes.select("node_id"))
    return ring_nodes.join(ring_members, "node_id").select(*_JUNCTION_WAY_COLUMNS)


def join_way_names(junction_members: DataFrame, ways: DataFrame) -> DataFrame:
    return junction_members.join(ways, "way_id").select(
        *_JUNCTION_WAY_COLUMNS, "names", "has_null_name"
    )


def junction_ways(street_map: StreetMap) -> DataFrame:
    """Return the ways at node and roundabout junctions with their names, once per connecting node."""
    nodes, way_nodes, way_tags = street_map

    def build_street_tables() -> tuple[DataFrame, DataFrame, DataFrame]:
        # Materializing loses bucketing, so recompute the flags from the tags for a bucketed map.
        ways = materialize(collect_way_names(way_tags))
        is_bucketed = isinstance(street_map, BucketedMap)
        members = materialize(
            join_way_flags(
                way_nodes,
                collect_way_names(way_tags) if is_bucketed else ways,
                is_bucketed,
            )
        )
        return ways, members, ways_at_nodes(members, nodes)

    (ways, members, node_ways), ring_nodes = run_concurrently(
        nodes.sparkSession,
        build_street_tables,
        lambda: materialize(junction_nodes(roundabout_chains(street_map), street_map)),
    )
    return materialize(
        join_way_names(node_ways.union(ways_at_roundabouts(members, ring_nodes)), ways)
    )


def explode_junction_names(ways: DataFrame) -> DataFrame:
    """Explode junction ways into one distinct row per junction, way and ``name``, including NULL names."""
    name_expr = "explode(IF(has_null_name, array_append(names, NULL), names)) AS name"
    return ways.selectExpr("xstr_id", "way_id", name_expr, "lon", "lat").distinct()


def cross_streets(street_map: StreetMap) -> DataFrame:
    """Return one row per junction and ordered pair of street names, with the junction's projected coordinates."""
    return build_street_pairs(junction_ways(street_map))


def sorted_pairs(pairs: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort pairs by both street names, optionally keeping only the first ``limit`` rows for a spot check."""
    ordered = pairs.orderBy(*NAME_ORDER)
    return ordered if limit is None else ordered.limit(limit)


def get_junction_positions(pairs: DataFrame) -> DataFrame:
    """Return ``xstr_id``, ``x`` and ``y`` for each junction that has a position."""
    return pairs.filter("x IS NOT NULL").select("xstr_id", "x", "y").distinct()
