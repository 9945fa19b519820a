"""Compute the cross street history of a map across all daily batches in a single pass.

Each row is valid for the batch interval ``[since, until)``, and joins intersect these intervals. A junction is computed
once per period in which it is unchanged, so cost scales with the map and its edits, not with the number of batches.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from junctura.functions.projection import is_projectable
from junctura.functions.sql import exprs
from junctura.operators import junctions, lines, roundabouts
from junctura.operators.graph import build_star_edges, with_component
from junctura.operators.junctions import PAIR_KEY
from junctura.operators.pairing import build_street_pairs
from junctura.operators.sieve import candidates, bloom_filter_join
from junctura.operators.skew import join_spread
from junctura.operators.ways import filter_tags
from junctura.session import run_concurrently
from junctura.sources.scratch import materialize
from junctura.sources.tables import StreetMap

# Sentinel greater than any batch number.
OPEN_PERIOD_END = 1 << 40
_PERIOD_COLUMNS = ("since", "until")
_NODE_VERSION_COLUMNS = (
    "id AS node_id",
    "geom.x AS lon",
    "geom.y AS lat",
    *_PERIOD_COLUMNS,
)
_JUNCTION_VERSION_KEY = ["xstr_id", *_PERIOD_COLUMNS]


class MapHistory(NamedTuple):
    """All versions of a map's elements. Nodes have period columns; ``way_id`` is a struct of ``id`` and period."""

    nodes: DataFrame
    way_nodes: DataFrame
    way_tags: DataFrame


def _edits_to_versions(edits: DataFrame, key: str) -> DataFrame:
    """Keep edits that supersede all others for their key in the same or earlier batches, and add validity periods."""
    value_cols = ", ".join(
        column for column in edits.columns if column not in (key, "batch_no", "tstamp")
    )
    window_prefix = f"OVER (PARTITION BY {key} ORDER BY since"
    return materialize(
        edits.groupBy(*exprs(key, "bigint(batch_no) AS since"))
        .agg(*exprs(f"max_by(struct({value_cols}), version_no) AS edit"))
        .selectExpr(key, "since", "edit.*")
        .selectExpr(
            "*",
            f"max(version_no) {window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier",
        )
        .filter("earlier IS NULL OR version_no > earlier")
        .selectExpr(
            "* EXCEPT (earlier)",
            f"lead(since, 1, {OPEN_PERIOD_END}) {window_prefix}) AS until",
        )
    )


def _with_initial_period(
    snapshot: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    first_edits = materialize(versions.groupBy(key).agg(*exprs("min(since) AS until")))
    period_exprs = (
        f"{-OPEN_PERIOD_END} AS since",
        f"coalesce(until, {OPEN_PERIOD_END}) AS until",
    )
    return bloom_filter_join(snapshot, first_edits, key, "left").selectExpr(
        *snapshot.columns, *period_exprs
    )


def build_map_history(
    street_map: StreetMap,
    node_edits: DataFrame,
    way_edits: DataFrame,
    way_edit_nodes: DataFrame,
) -> MapHistory:
    """Build the version history from a map snapshot and its edits. Deleted elements have no rows until recreated."""
    nodes, way_nodes, way_tags = street_map
    snapshot_versions = candidates(
        nodes.selectExpr("id", "version_no AS dumped"),
        node_edits.selectExpr("node_id AS id"),
    )
    joined_edits = node_edits.withColumnRenamed("node_id", "id").join(
        snapshot_versions, "id", "left"
    )
    node_versions, way_versions = run_concurrently(
        nodes.sparkSession,
        lambda: _edits_to_versions(
            joined_edits.filter("dumped IS NULL OR dumped < version_no"), "id"
        ),
        lambda: _edits_to_versions(way_edits, "way_id"),
    )
    node_upserts, way_upserts = (
        versions.filter("edit_kind != 'delete'")
        for versions in (node_versions, way_versions)
    )
    members = join_spread(
        way_edit_nodes.distinct(), way_upserts.drop("tags"), ["way_id", "version_no"]
    )

    def build_way_history(snapshot: DataFrame, upserts: DataFrame) -> DataFrame:
        df = _with_initial_period(snapshot, way_versions, "way_id").union(
            upserts.select(*snapshot.columns, *_PERIOD_COLUMNS)
        )
        return df.selectExpr(
            "struct(way_id AS id, since, until) AS way_id",
            "* EXCEPT (way_id, since, until)",
        )

    tables = (
        _with_initial_period(nodes.select("id", "geom"), node_versions, "id").union(
            node_upserts.select("id", "geom", *_PERIOD_COLUMNS)
        ),
        build_way_history(way_nodes, members),
        build_way_history(way_tags, way_upserts.selectExpr("*", "inline(tags)")),
    )
    return MapHistory(
        *run_concurrently(
            nodes.sparkSession, *(partial(materialize, df) for df in tables)
        )
    )


def _intersect_periods(df: DataFrame, period_col: str) -> DataFrame:
    """Intersect each row's validity period with the one in ``period_col``, dropping rows with no overlap."""
    overlap = (
        f"greatest(since, {period_col}.since) AS since",
        f"least(until, {period_col}.until) AS until",
    )
    return df.selectExpr("* EXCEPT (since, until)", *overlap).filter("since < until")


def _align_periods(df: DataFrame, key: str) -> DataFrame:
    """Split each row's period at all period boundaries for its key, so that the key's periods are equal or disjoint."""
    # The number of boundaries collected per key is limited by the number of batches.
    boundaries = df.selectExpr(key, "explode(array(since, until)) AS moment").groupBy(
        key
    )
    changed_keys = boundaries.agg(
        *exprs("sort_array(collect_set(moment)) AS moments")
    ).filter("size(moments) > 2")
    splits = "coalesce(filter(moments, moment -> moment > since AND moment < until), array())"
    periods = "inline(arrays_zip(array_prepend(moments, since), array_append(moments, until))) AS (since, until)"
    joined = bloom_filter_join(df, materialize(changed_keys), key, "left").selectExpr(
        "* EXCEPT (moments)", f"{splits} AS moments"
    )
    return materialize(joined.selectExpr("* EXCEPT (moments, since, until)", periods))


def _build_chain_versions(map_history: MapHistory) -> tuple[DataFrame, DataFrame]:
    """Return the segments of all roundabout chain versions, and the ``way`` and period of each way slice in them.

    Ways that touch in any version form a connected component (``site``). Any change in a component starts a new time
    slice for its ways.
    """
    nodes, way_nodes, way_tags = map_history
    roundabout_tags = filter_tags(way_tags, ["junction"], "roundabout")
    members = materialize(
        bloom_filter_join(way_nodes, roundabout_tags, "way_id", "left_semi")
    )
    positions = candidates(
        nodes.selectExpr(*_NODE_VERSION_COLUMNS).filter(is_projectable("lon", "lat")),
        members.select("node_id"),
    )
    points = materialize(
        _intersect_periods(members.join(positions, "node_id"), "way_id").selectExpr(
            "*", "way_id.id AS id"
        )
    )
    labelled = with_component(
        points, "id", build_star_edges(points, "id", ["lon", "lat"]), "site"
    )
    aligned = (
        _align_periods(labelled, "site")
        .withColumnRenamed("way_id", "way")
        .selectExpr("*", "id || '@' || since AS way_id")
    )
    way_slices = materialize(
        aligned.select("way_id", "way", *_PERIOD_COLUMNS).distinct()
    )
    return (
        materialize(
            lines.merge_lines(
                lines.segments_from_points(aligned).join(way_slices, "way_id"),
                ["since"],
            )
        ),
        way_slices,
    )


def _roundabout_node_versions(map_history: MapHistory) -> DataFrame:
    """Return ``node_id``, ``xstr_id`` and centre ``lon``, ``lat`` for each period a node is on an unnamed roundabout."""
    chains, way_slices = _build_chain_versions(map_history)

    def find_unnamed_periods() -> DataFrame:
        junction_id = f"concat('{roundabouts.ID_PREFIX}', min(way.id)) AS xstr_id"
        period_aggs = (f"min({column}) AS {column}" for column in _PERIOD_COLUMNS)
        chain_stats = lines.measure_lines(
            chains, "line_id", junction_id, *period_aggs, repeatable=True
        )
        centres = chain_stats.selectExpr(
            "line_id", "centre_lon AS lon", "centre_lat AS lat", *_JUNCTION_VERSION_KEY
        )
        slice_tags = way_slices.join(
            map_history.way_tags.withColumnRenamed("way_id", "way"), "way"
        )
        named_slices = roundabouts.find_named_chain_ways(chains, slice_tags).join(
            way_slices, "way_id"
        )
        named_slices = named_slices.selectExpr(
            "line_id", "struct(since, until) AS piece"
        )
        named_periods = _intersect_periods(
            centres.join(named_slices, "line_id"), "piece"
        )
        aligned = _align_periods(
            materialize(named_periods.unionByName(centres, allowMissingColumns=True)),
            "line_id",
        )
        return (
            aligned.groupBy(*centres.columns)
            .agg(*exprs("count(piece) AS n_named"))
            .filter("n_named = 0")
        )

    nodes = map_history.nodes.selectExpr("struct(id, since, until) AS id", "geom")
    unnamed_periods, chain_nodes = run_concurrently(
        chains.sparkSession,
        find_unnamed_periods,
        lambda: materialize(roundabouts.nodes_on_chains(chains, nodes)),
    )
    node_versions = _intersect_periods(
        join_spread(chain_nodes, unnamed_periods, "line_id"), "node_id"
    )
    return materialize(
        node_versions.selectExpr(
            "node_id.id AS node_id", "lon", "lat", *_JUNCTION_VERSION_KEY
        )
    )


def build_pair_versions(map_history: MapHistory) -> DataFrame:
    """Return cross street pairs with ``since`` and ``until``, one row per period in which their junction is unchanged."""
    nodes, way_nodes, way_tags = map_history

    def build_street_tables() -> tuple[DataFrame, DataFrame]:
        ways = materialize(junctions.collect_way_names(way_tags))
        return ways, materialize(junctions.join_way_flags(way_nodes, ways))

    (ways, members), ring_nodes = run_concurrently(
        nodes.sparkSession,
        build_street_tables,
        lambda: _roundabout_node_versions(map_history),
    )
    counts = members.filter("is_highway AND is_named").groupBy("node_id").count()
    shared_nodes = materialize(counts.filter("count >= 2").select("node_id"))
    positions = candidates(nodes.selectExpr(*_NODE_VERSION_COLUMNS), shared_nodes).join(
        shared_nodes, "node_id"
    )
    member_positions = join_spread(
        candidates(members, shared_nodes), positions, "node_id"
    )
    node_ways = member_positions.selectExpr("*", "string(node_id) AS xstr_id")
    ring_members = candidates(members.filter("is_named"), ring_nodes.select("node_id"))
    columns = ("lon", "lat", "way_id", *_JUNCTION_VERSION_KEY)
    junction_ways = node_ways.selectExpr(
        *columns, "is_highway AND is_named AS counts"
    ).union(ring_nodes.join(ring_members, "node_id").selectExpr(*columns, "true"))
    junction_ways = _align_periods(
        materialize(_intersect_periods(junction_ways, "way_id")), "xstr_id"
    )
    valid_keys = (
        junction_ways.filter("counts")
        .groupBy(*_JUNCTION_VERSION_KEY)
        .count()
        .filter("count >= 2")
        .select(*_JUNCTION_VERSION_KEY)
    )
    return build_street_pairs(
        materialize(
            join_spread(junction_ways, valid_keys, _JUNCTION_VERSION_KEY).join(
                ways, "way_id"
            )
        ),
        _JUNCTION_VERSION_KEY,
    )


def build_pair_history(versions: DataFrame) -> DataFrame:
    """Merge each pair's contiguous periods with the same position, rounded to whole feet. Open bounds are NULL."""
    pair_window = f"OVER (PARTITION BY {', '.join(PAIR_KEY)} ORDER BY since)"
    position_expr = "struct(try_cast(rint(x) AS int) AS X_COORD, try_cast(rint(y) AS int) AS Y_COORD) AS place"
    return (
        versions.selectExpr(*PAIR_KEY, *_PERIOD_COLUMNS, position_expr)
        .selectExpr(
            "*",
            f"lag(until) {pair_window} <=> since AND lag(place) {pair_window} <=> place AS goes_on",
        )
        .selectExpr("*", f"count_if(NOT goes_on) {pair_window} AS run")
        .groupBy(*PAIR_KEY, "run", "place")
        .agg(
            *exprs(
                "try_cast(min(since) AS int) AS from_batch",
                "try_cast(max(until) AS int) AS to_batch",
            )
        )
        .select(*PAIR_KEY, "from_batch", "to_batch", "place.*")
    )
