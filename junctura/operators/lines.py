"""Line geometry for ways. Lines are stored as segment rows, not arrays, so long ways can be split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from junctura.functions.geometry import distance
from junctura.functions.projection import STATE_PLANE, is_projectable
from junctura.functions.sql import exprs
from junctura.operators.graph import with_component
from junctura.operators.ordering import with_previous
from junctura.operators.skew import join_spread
from junctura.sources.scratch import materialize, materialize_with_metrics

SEGMENT_LENGTH = distance("x2 - x1", "y2 - y1")


def get_node_positions(nodes: DataFrame) -> DataFrame:
    """Return ``node_id``, ``lon`` and ``lat`` for nodes with projectable coordinates."""
    return nodes.selectExpr("id AS node_id", "geom.x AS lon", "geom.y AS lat").filter(
        is_projectable("lon", "lat")
    )


def _steps_from_points(points: DataFrame) -> DataFrame:
    members = points.selectExpr(
        "way_id", "sequence_id", "struct(node_id, lon, lat) AS here"
    )
    return with_previous(members, "way_id", "sequence_id", "here").selectExpr(
        "way_id",
        "sequence_id",
        "previous.node_id AS from_node",
        "here.node_id AS to_node",
        "previous.lon AS x1",
        "previous.lat AS y1",
        "here.lon AS x2",
        "here.lat AS y2",
    )


def way_steps(way_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair each way node ``x2, y2`` with the previous one ``x1, y1``, in degrees, skipping nodes with no valid position.

    A way's first step has a NULL start. Zero-length steps are kept.
    """
    return _steps_from_points(way_nodes.join(get_node_positions(nodes), "node_id"))


def segments_from_points(points: DataFrame) -> DataFrame:
    """Build segments as in ``way_segments`` from way nodes that already have ``lon`` and ``lat``."""
    return (
        _steps_from_points(points)
        .filter("x1 != x2 OR y1 != y2")
        .drop("from_node", "to_node")
    )


def way_segments(way_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each way's segments in degrees, excluding zero-length ones. ``sequence_id`` gives their order."""
    return segments_from_points(way_nodes.join(get_node_positions(nodes), "node_id"))


def project_segments(segments: DataFrame) -> DataFrame:
    """Project both endpoints of each segment to State Plane coordinates."""
    return STATE_PLANE.project(
        STATE_PLANE.project(segments, "x1", "y1", "x1", "y1"), "x2", "y2", "x2", "y2"
    )


def measure_lines(
    segments: DataFrame, key: str, *extra_aggs: str, repeatable: bool = False
) -> DataFrame:
    """Compute each line's ``length_ft``, length-weighted ``centre_lon`` and ``centre_lat``, and any ``extra_aggs``.

    With ``repeatable``, the centre is summed in decimals, so it is bit-for-bit identical regardless of row order.
    """

    def sum_expr(term: str) -> str:
        return (
            f"double(sum(CAST({term} AS decimal(38, 24))))"
            if repeatable
            else f"sum({term})"
        )

    projected = STATE_PLANE.project(
        STATE_PLANE.project(segments, "x1", "y1", "east1", "north1"),
        "x2",
        "y2",
        "east2",
        "north2",
    )
    return (
        projected.selectExpr("*", f"{SEGMENT_LENGTH} AS weight")
        .groupBy(key)
        .agg(
            *exprs(
                *extra_aggs,
                f"sum({distance('east2 - east1', 'north2 - north1')}) AS length_ft",
                f"try_divide({sum_expr('weight * (x1 + x2) / 2')}, {sum_expr('weight')}) AS centre_lon",
                f"try_divide({sum_expr('weight * (y1 + y2) / 2')}, {sum_expr('weight')}) AS centre_lat",
            )
        )
    )


def describe_ways(segments: DataFrame) -> DataFrame:
    """Return ``n_points``, ``is_closed``, length and centre for each way."""
    is_closed = " AND ".join(
        f"min_by({axis}1, sequence_id) = max_by({axis}2, sequence_id)" for axis in "xy"
    )
    return measure_lines(
        segments, "way_id", "count(*) + 1 AS n_points", f"{is_closed} AS is_closed"
    )


def _find_shared_endpoints(
    segments: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find positions with exactly two endpoints, returning the ways ``a < b`` and whether it is each way's last point."""
    endpoints = segments.groupBy("way_id", *group_cols).agg(
        *exprs(
            "struct(min_by(x1, sequence_id) AS x, min_by(y1, sequence_id) AS y, false AS is_last) AS head",
            "struct(max_by(x2, sequence_id) AS x, max_by(y2, sequence_id) AS y, true AS is_last) AS tail",
        )
    )
    return (
        endpoints.selectExpr("way_id", *group_cols, "inline(array(head, tail))")
        .groupBy(*group_cols, "x", "y")
        .agg(
            *exprs(
                "count(*) AS n_ends",
                "min(way_id) AS a",
                "max(way_id) AS b",
                "min_by(is_last, way_id) AS a_last",
                "max_by(is_last, way_id) AS b_last",
            )
        )
        .filter("n_ends = 2 AND a != b")
    )


def merge_lines(segments: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge ways into chains where exactly two endpoints coincide, adding the chain's smallest way ID as ``line_id``.

    Ways are merged only within the same ``group_cols`` group.
    """
    segments = materialize(segments)
    return with_component(
        segments, "way_id", _find_shared_endpoints(segments, group_cols), "line_id"
    )


def describe_chains(chains: DataFrame) -> DataFrame:
    """Return ``n_ways``, ``is_closed``, length and centre for each chain."""
    # Every position has an even number of segment endpoints, except the start and end of an open chain.
    closed_flags = (
        chains.selectExpr(
            "line_id",
            "inline(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)))",
        )
        .groupBy("line_id", "x", "y")
        .count()
        .groupBy("line_id")
        .agg(*exprs("bool_and(count % 2 = 0) AS is_closed"))
    )
    chain_stats = measure_lines(
        chains, "line_id", "count(DISTINCT way_id) AS n_ways", repeatable=True
    )
    return chain_stats.join(closed_flags, "line_id").select(
        "line_id", "n_ways", "is_closed", "length_ft", "centre_lon", "centre_lat"
    )


def order_chains(chains: DataFrame) -> DataFrame:
    """Orient and rank segments so they connect end to start when sorted by ``piece_no`` and ``step_no``.

    The chain is traversed from each way in both directions, with cycles broken just before their smallest way. Pointer
    jumping doubles the distance covered per iteration, and the traversal that reaches the smaller end is kept.
    """
    successors = _find_shared_endpoints(chains).selectExpr(
        """inline(array(
            struct(a AS way_id, a_last AS forward, struct(b AS way_id, NOT b_last AS forward) AS ahead),
            struct(b AS way_id, b_last AS forward, struct(a AS way_id, NOT a_last AS forward) AS ahead)))"""
    )
    paths = materialize(
        chains.select("line_id", "way_id")
        .distinct()
        .selectExpr("*", "explode(array(true, false)) AS forward")
        .join(successors, ["way_id", "forward"], "left")
    )
    cycle_flags = paths.groupBy("line_id").agg(
        *exprs("count(ahead) = count(*) AS is_ring")
    )
    is_cycle_break = "is_ring AND ((ahead.way_id = line_id AND ahead.forward) OR (way_id = line_id AND NOT forward))"
    paths = join_spread(paths, cycle_flags, "line_id").selectExpr(
        "struct(way_id, forward) AS walk",
        f"IF({is_cycle_break}, NULL, ahead) AS ahead",
        "struct(way_id, forward) AS reached",
        "1L AS n_pieces",
    )
    while True:
        paths, metrics = materialize_with_metrics(paths, "count(ahead) AS unfinished")
        if not metrics["unfinished"]:
            break
        next_paths = paths.selectExpr(
            "walk AS ahead", "struct(ahead, reached, n_pieces) AS rest"
        )
        extended_paths = paths.join(next_paths, "ahead").selectExpr(
            "walk", "rest.ahead", "rest.reached", "n_pieces + rest.n_pieces"
        )
        paths = paths.filter("ahead IS NULL").union(extended_paths)

    # The chain starts at the smaller end, so its direction is opposite to the traversal that reaches that end.
    way_ranks = paths.groupBy("walk.way_id").agg(
        *exprs(
            "min_by(n_pieces, reached) AS piece_no",
            "min_by(walk.forward, reached) AS reversed",
        )
    )
    swap_cols = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}
    return join_spread(chains, way_ranks, "way_id").selectExpr(
        "line_id",
        "piece_no",
        "IF(reversed, -1L, 1L) * sequence_id AS step_no",
        "way_id",
        "reversed",
        *(
            f"IF(reversed, {opposite}, {column}) AS {column}"
            for column, opposite in swap_cols.items()
        ),
    )
