"""Way attributes derived from tags and node memberships."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from junctura.functions.sql import exprs, literal
from junctura.operators.skew import join_spread

# Tag keys whose values are street names.
NAME_KEYS = ("name", "name_1", "alt_name")
_IS_NAME = f"k IN ({', '.join(map(literal, NAME_KEYS))})"
_FLAG_AGGS = ("bool_or(k = 'highway') AS is_highway", "bool_or(k = 'name') AS is_named")
_MAIN_VALUE_AGGS = (
    "min(IF(k = 'name', v, NULL)) AS name",
    "min(IF(k = 'highway', v, NULL)) AS highway",
)


def filter_tags(
    way_tags: DataFrame, keys: Sequence[str], value: str | None = None
) -> DataFrame:
    """Filter tags by key and, optionally, by exact value. The predicate is pushed down to the scan."""
    tags = way_tags.filter(f"k IN ({', '.join(map(literal, keys))})")
    return tags if value is None else tags.filter(f"v = {literal(value)}")


def filter_members_by_ways(way_nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Return the memberships of the ways in ``ways``. Duplicates in ``ways`` do not affect the result."""
    return join_spread(way_nodes, ways, "way_id", "left_semi")


def highway_members(way_nodes: DataFrame, way_tags: DataFrame) -> DataFrame:
    """Return the memberships of ways that have a highway tag of any value."""
    return filter_members_by_ways(way_nodes, filter_tags(way_tags, ["highway"]))


def way_ends(way_nodes: DataFrame) -> DataFrame:
    """Return each way's ``n_members`` and the node ID and ``sequence_id`` of its first and last member."""
    return way_nodes.groupBy("way_id").agg(
        *exprs(
            "count(*) AS n_members",
            "min_by(node_id, sequence_id) AS first_node",
            "max_by(node_id, sequence_id) AS last_node",
            "min(sequence_id) AS first_place",
            "max(sequence_id) AS last_place",
        )
    )


def with_way_count(
    nodes: DataFrame, way_nodes: DataFrame, count_column: str
) -> DataFrame:
    """Add the number of distinct ways containing ``node_id``, computed once per node even if ``nodes`` repeats it."""
    memberships = join_spread(way_nodes, nodes.select("node_id").distinct(), "node_id")
    counts = memberships.groupBy("node_id").agg(*exprs("count(DISTINCT way_id) AS _n"))
    return nodes.join(counts, "node_id", "left").selectExpr(
        *nodes.columns, f"coalesce(_n, 0) AS {count_column}"
    )


def summarize_ways(way_tags: DataFrame) -> DataFrame:
    """Return one row per way with its flags, primary ``name`` and ``highway`` values, and distinct name count."""
    is_roundabout = "bool_or(k = 'junction' AND v <=> 'roundabout') AS is_roundabout"
    n_names = f"count(DISTINCT IF({_IS_NAME}, v, NULL)) AS n_names"
    return way_tags.groupBy("way_id").agg(
        *exprs(*_FLAG_AGGS, is_roundabout, *_MAIN_VALUE_AGGS, n_names)
    )


def street_ways(way_tags: DataFrame) -> DataFrame:
    """Return the flags, primary values and sorted ``names`` of ways that are highways or have any name."""
    names = f"sort_array(collect_set(IF({_IS_NAME}, v, NULL))) AS names"
    has_null_name = f"bool_or({_IS_NAME} AND v IS NULL) AS has_null_name"
    street_tags = filter_tags(way_tags, ("highway", *NAME_KEYS))
    return street_tags.groupBy("way_id").agg(
        *exprs(*_FLAG_AGGS, *_MAIN_VALUE_AGGS, names, has_null_name)
    )


def named_highways(way_tags: DataFrame) -> DataFrame:
    """Return the ways that have both a name and a highway tag, regardless of the tag values."""
    return street_ways(way_tags).filter("is_highway AND is_named")


def way_names(way_tags: DataFrame) -> DataFrame:
    """Return the tag rows with a non-empty street name, as ``raw_name``. Names are not deduplicated per way."""
    return (
        filter_tags(way_tags, NAME_KEYS)
        .filter("v != ''")
        .selectExpr("* EXCEPT (k, v)", "v AS raw_name")
    )


def count_ways_per_name(way_tags: DataFrame) -> DataFrame:
    """Count the distinct ways for each ``raw_name``, as ``n_ways``."""
    return (
        way_names(way_tags)
        .groupBy("raw_name")
        .agg(*exprs("count(DISTINCT way_id) AS n_ways"))
    )
