"""Spatial joins as equi-joins on grid cells."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.functions.geometry import (
    distance,
    is_finite,
    nearest_fraction,
    segments_cross,
)
from junctura.functions.sql import exprs, literal
from junctura.operators.sieve import candidates
from junctura.operators.skew import join_spread
from junctura.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")
CELL_KEY = ["cell_x", "cell_y"]
# Distances that differ by at most this many feet are treated as equal.
TIE_TOLERANCE_FT = 1e-6
# A skewed cell is subdivided into FANOUT x FANOUT subcells, at most MAX_SPLITS times.
FANOUT = 4
MAX_SPLITS = 6
# A cell is skewed if it would produce more point-segment pairs than this.
MAX_PAIRS_PER_CELL = 5_000_000
# Side length, in cells, of the coarse blocks used to prune empty areas first.
CELLS_PER_BLOCK = 16
# No real segment is this many feet long, but one misplaced node can make a segment thousands of times longer.
LONG_SEGMENT_FT = 1e6


def normalize_segment_direction(segments: DataFrame) -> DataFrame:
    """Put each segment's smaller endpoint first, so duplicates compare equal regardless of direction."""
    needs_swap = "x1 > x2 OR (x1 = x2 AND y1 > y2)"
    swap_cols = zip(SEGMENT_COLUMNS, ("x2", "y2", "x1", "y1"))
    return segments.selectExpr(
        "* EXCEPT (x1, y1, x2, y2)",
        *(f"IF({needs_swap}, {b}, {a}) AS {a}" for a, b in swap_cols),
    )


def explode_column_spans(
    segments: DataFrame, size: str, pad: str, min_x: str = "NULL", max_x: str = "NULL"
) -> DataFrame:
    """Return one row per segment and grid column ``cell_x`` within ``pad`` of it.

    ``low_y`` and ``high_y`` give the range of grid rows covered. ``min_x`` and ``max_x`` optionally bound ``cell_x``.
    """
    start_x = f"greatest(floor((least(x1, x2) - {pad}) / {size}), {min_x})"
    end_x = f"least(floor((greatest(x1, x2) + {pad}) / {size}), {max_x})"

    def interpolate_y(x: str, if_vertical: int) -> str:
        return f"y1 + (y2 - y1) * least(1D, greatest(0D, coalesce(try_divide({x} - x1, x2 - x1), {if_vertical})))"

    return (
        segments.selectExpr(
            "*", f"explode(sequence({start_x}, greatest({start_x}, {end_x}))) AS cell_x"
        )
        .selectExpr(
            "*",
            f"{interpolate_y(f'cell_x * {size} - {pad}', 0)} AS _enters",
            f"{interpolate_y(f'(cell_x + 1) * {size} + {pad}', 1)} AS _leaves",
        )
        .selectExpr(
            "* EXCEPT (_enters, _leaves)",
            f"floor((least(_enters, _leaves) - {pad}) / {size}) AS low_y",
            f"floor((greatest(_enters, _leaves) + {pad}) / {size}) AS high_y",
        )
    )


def explode_segment_cells(segments: DataFrame, size: str) -> DataFrame:
    """Return one row per segment and intersected cell. Row count scales with length, not bounding box area."""
    return explode_column_spans(segments, size, f"{size} * 1e-6").selectExpr(
        "* EXCEPT (low_y, high_y)", "explode(sequence(low_y, high_y)) AS cell_y"
    )


def explode_point_cells(
    points: DataFrame, size: float, radius: float = 0.0, x: str = "x", y: str = "y"
) -> DataFrame:
    """Return one row per point and cell within ``radius`` of it along both axes."""
    size_sql = literal(size)
    radius_sql = literal(radius)
    if not radius:
        return points.selectExpr(
            "*",
            f"floor({x} / {size_sql}) AS cell_x",
            f"floor({y} / {size_sql}) AS cell_y",
        )
    for cell_col, axis in zip(CELL_KEY, (x, y)):
        cell_range = f"sequence(floor(({axis} - {radius_sql}) / {size_sql}), floor(({axis} + {radius_sql}) / {size_sql}))"
        points = points.selectExpr("*", f"explode({cell_range}) AS {cell_col}")
    return points


def points_to_segments(points: DataFrame) -> DataFrame:
    """Convert finite ``x, y`` points to zero-length segments for use in segment searches."""
    return points.filter(is_finite("x", "y")).selectExpr(
        "* EXCEPT (x, y)", "x AS x1", "y AS y1", "x AS x2", "y AS y2"
    )


def distinct_positions(points: DataFrame) -> DataFrame:
    """Deduplicate finite positions, so a location shared by many rows is looked up only once."""
    return points.filter(is_finite("x", "y")).select("x", "y").distinct()


def _find_skewed_cells(
    probes: DataFrame, targets: DataFrame, max_pairs: int
) -> tuple[DataFrame, int]:
    """Return the cells exceeding ``max_pairs`` with their salt bucket count ``n_shares``, and the total bucket count."""
    combined = probes.selectExpr(*CELL_KEY, "true AS is_probe").union(
        targets.selectExpr(*CELL_KEY, "false")
    )
    n_buckets_expr = f"ceil(double(count_if(is_probe)) * count_if(NOT is_probe) / {max_pairs}) AS n_shares"
    skewed = (
        combined.groupBy(*CELL_KEY).agg(*exprs(n_buckets_expr)).filter("n_shares > 1")
    )
    skewed, metrics = materialize_with_metrics(
        skewed, "coalesce(sum(n_shares), 0) AS total"
    )
    return skewed, metrics["total"]


def _join_by_cell(
    points: DataFrame, segments: DataFrame, radius: float, size: float, max_pairs: int
) -> DataFrame:
    """Join points to segments in cells within ``radius``, recording the ``cell_size`` at which each pair matched.

    Skewed cells are subdivided while that still reduces the number of pairs. Any remaining skew is handled by salting.
    """
    targets, results = (
        explode_segment_cells(
            segments.selectExpr("*", f"{literal(size)} AS cell_size"), "cell_size"
        ),
        [],
    )
    for splits_left in range(MAX_SPLITS, -1, -1):
        probes = explode_point_cells(points, size, radius)
        skewed, n_buckets = _find_skewed_cells(probes, targets, max_pairs)
        # Prevent a broadcast join: the planner cannot estimate how many cells long segments explode into.
        unskewed = (
            join_spread(targets, skewed, CELL_KEY, "left_anti")
            if n_buckets
            else targets
        )
        results.append(probes.join(unskewed.hint("merge"), CELL_KEY))
        if not n_buckets:
            break
        if splits_left and size / FANOUT >= radius:
            targets, size = (
                materialize(
                    _subdivide_cells(
                        join_spread(targets, skewed, CELL_KEY, "left_semi")
                    )
                ),
                size / FANOUT,
            )
            continue
        probe_salt = f"pmod(xxhash64({', '.join(points.columns)}), n_shares) AS _share"
        salted_key = [*CELL_KEY, "_share"]
        salted_probes, replicated_targets = (
            join_spread(df, skewed, CELL_KEY)
            .selectExpr("* EXCEPT (n_shares)", salt)
            .repartition(n_buckets, *salted_key)
            for df, salt in (
                (probes, probe_salt),
                (targets, "explode(sequence(0, n_shares - 1)) AS _share"),
            )
        )
        results.append(
            salted_probes.join(replicated_targets.hint("merge"), salted_key).drop(
                "_share"
            )
        )
        break
    return reduce(DataFrame.unionByName, results)


def within(
    points: DataFrame,
    segments: DataFrame,
    radius: float,
    min_cell_ft: float = 100.0,
    max_pairs: int = MAX_PAIRS_PER_CELL,
) -> DataFrame:
    """Join points to segments at most ``radius`` away, adding ``distance``, ``near_x`` and ``near_y``."""
    # A pair can match in several cells. Deduplicate by keeping the cell that contains the nearest point.
    is_reference_cell = "floor(near_x / cell_size) - cell_x = 0 AND floor(near_y / cell_size) - cell_y = 0"
    padding = radius + TIE_TOLERANCE_FT
    bbox_filter = " AND ".join(
        f"{a} >= least({a}1, {a}2) - {literal(padding)} AND {a} <= greatest({a}1, {a}2) + {literal(padding)}"
        for a in "xy"
    )
    return (
        _join_by_cell(points, segments, padding, max(radius, min_cell_ft), max_pairs)
        .filter(bbox_filter)
        .selectExpr("*", f"{nearest_fraction('x', 'y')} AS _along")
        .selectExpr(
            "* EXCEPT (_along)",
            "x1 + _along * (x2 - x1) AS near_x",
            "y1 + _along * (y2 - y1) AS near_y",
        )
        .selectExpr("*", f"{distance('x - near_x', 'y - near_y')} AS distance")
        .filter(f"distance <= {literal(radius)} AND {is_reference_cell}")
        .drop("cell_size", *CELL_KEY)
    )


def _prune_long_segments(
    points: DataFrame, segments: DataFrame, radius: float
) -> DataFrame:
    """Materialize the segments, splitting overlong ones and keeping only the pieces that may be near a point."""
    length = distance("x2 - x1", "y2 - y1")
    is_overlong = f"{length} > {literal(LONG_SEGMENT_FT)}"
    segments, metrics = materialize_with_metrics(
        segments, f"count_if({is_overlong}) AS overlong"
    )
    if not metrics["overlong"]:
        return segments
    piece_ft = max(LONG_SEGMENT_FT / 10, radius)
    endpoint_exprs = [
        f"{a}1 * (1 - t{end}) + {a}2 * t{end} AS {a}{end}"
        for end in (1, 2)
        for a in "xy"
    ]
    pieces = (
        segments.filter(is_overlong)
        .selectExpr("*", f"ceil({length} / {literal(piece_ft)}) AS n_pieces")
        .selectExpr("*", "explode(sequence(1, n_pieces)) AS piece_no")
        .selectExpr(
            "* EXCEPT (n_pieces, piece_no)",
            "(piece_no - 1) / n_pieces AS t1",
            "piece_no / n_pieces AS t2",
        )
        .selectExpr("* EXCEPT (x1, y1, x2, y2, t1, t2)", *endpoint_exprs)
    )
    probe_cells = (
        explode_point_cells(points, piece_ft, piece_ft + radius)
        .select(*CELL_KEY)
        .distinct()
    )
    nearby = (
        explode_point_cells(pieces, piece_ft, x="x1", y="y1")
        .join(probe_cells, CELL_KEY, "left_semi")
        .drop(*CELL_KEY)
    )
    return segments.filter(f"NOT {is_overlong}").unionByName(materialize(nearby))


def find_nearest_segments(
    points: DataFrame,
    segments: DataFrame,
    radii: Sequence[float],
    tie_breakers: Sequence[str],
    condition: str = "true",
) -> DataFrame:
    """Find the nearest segment satisfying ``condition`` within the last radius for each distinct row of ``points``.

    Only unmatched points are retried at the next radius in ``radii``, so points in dense areas are compared only with
    close neighbours. Points that never match are omitted. Ties are resolved by ordering on ``tie_breakers``.
    """
    point_key = points.columns
    point_window = f"PARTITION BY {', '.join(point_key)}"
    segments = _prune_long_segments(points, segments, radii[-1])
    results = []
    for radius in radii:
        matches = (
            within(points, segments, radius)
            .filter(condition)
            .selectExpr("*", f"min(distance) OVER ({point_window}) AS _least")
            .filter(f"distance <= _least + {literal(TIE_TOLERANCE_FT)}")
            .selectExpr(
                "*",
                f"row_number() OVER ({point_window} ORDER BY {', '.join(tie_breakers)}, distance) AS _rank",
            )
            .filter("_rank = 1")
        )
        if radius != radii[-1]:
            matches = materialize(
                matches.filter(
                    f"_least + {literal(TIE_TOLERANCE_FT)} <= {literal(radius)}"
                )
            )
            points = points.join(matches, point_key, "left_anti")
        results.append(matches.drop("_least", "_rank"))
    return reduce(DataFrame.unionByName, results)


def _subdivide_cells(cells: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Subdivide each cell and assign its segments to the subcells they intersect."""
    rescaled = cells.selectExpr(
        "* EXCEPT (cell_size, cell_x, cell_y)",
        f"cell_size / {fanout} AS cell_size",
        f"cell_x * {fanout} AS first_x",
        f"cell_y * {fanout} AS first_y",
    )
    return (
        explode_column_spans(
            rescaled,
            "cell_size",
            "cell_size * 1e-4",
            "first_x",
            f"first_x + {fanout - 1}",
        )
        .selectExpr(
            "*", f"explode(sequence(first_y, first_y + {fanout - 1})) AS cell_y"
        )
        .filter("cell_y >= low_y AND cell_y <= high_y")
        .drop("first_x", "first_y", "low_y", "high_y")
    )


def prefilter_shared_cells(
    segments: DataFrame, points: DataFrame, size: float
) -> tuple[DataFrame, DataFrame]:
    """Assign segments and points to cells, pruning many rows that cannot match the other side.

    Apart from a few false positives, a point is kept only if a segment intersects its cell. If a misplaced node has
    produced any long segment, segments are also restricted to blocks that contain a point.
    """
    block_size = size * CELLS_PER_BLOCK
    is_long = (
        f"{distance('x2 - x1', 'y2 - y1')} > {literal(block_size * CELLS_PER_BLOCK)}"
    )
    blocks, metrics = materialize_with_metrics(
        explode_segment_cells(segments, literal(block_size)),
        f"count_if({is_long}) AS long",
    )
    if metrics["long"]:
        occupied = candidates(
            explode_point_cells(points, block_size).select(*CELL_KEY),
            blocks.select(*CELL_KEY),
        ).distinct()
        blocks = materialize(join_spread(blocks, occupied, CELL_KEY, "left_semi"))
    cells = _subdivide_cells(
        blocks.selectExpr("*", f"{literal(block_size)} AS cell_size"), CELLS_PER_BLOCK
    ).drop("cell_size")
    return cells, candidates(explode_point_cells(points, size), cells.select(*CELL_KEY))


def find_nearest_hierarchical(
    points: DataFrame, targets: DataFrame, sizes: Sequence[float], value_col: str
) -> DataFrame:
    """Return each distinct point ``x, y`` with the ``value_col`` of its nearest target within the largest cell size.

    Grids are searched from coarse to fine, and each size must be an integer multiple of the next smaller one. Each
    level keeps only the cells that can still contain the nearest target, which avoids comparing a point with every
    target in a large cell. Ties resolve to the smallest value.
    """
    sizes = sorted(sizes, reverse=True)
    targets = targets.selectExpr(value_col, "x AS near_x", "y AS near_y")
    bbox_aggs = exprs(
        *(
            f"{agg}(near_{axis}) AS {axis}_{agg}"
            for axis in "xy"
            for agg in ("min", "max")
        )
    )
    min_distance = distance(
        *(f"greatest({a}_min - {a}, {a} - {a}_max, 0)" for a in "xy")
    )
    max_distance = distance(*(f"greatest({a} - {a}_min, {a}_max - {a})" for a in "xy"))
    probes = explode_point_cells(points.select("x", "y"), sizes[0], sizes[0])
    for size, subcell_size in pairwise(sizes):
        subcell_key = exprs(
            *(
                f"floor(near_{axis} / {literal(subcell_size)}) AS part_{axis}"
                for axis in "xy"
            )
        )
        bboxes = (
            explode_point_cells(targets, size, x="near_x", y="near_y")
            .groupBy(*CELL_KEY, *subcell_key)
            .agg(*bbox_aggs)
        )
        probes = (
            join_spread(probes, bboxes, CELL_KEY)
            .selectExpr("*", f"min({max_distance}) OVER (PARTITION BY x, y) AS bound")
            .filter(f"{min_distance} <= bound")
            .selectExpr("x", "y", "part_x AS cell_x", "part_y AS cell_y")
        )
    candidate_pairs = join_spread(
        probes,
        explode_point_cells(targets, sizes[-1], x="near_x", y="near_y"),
        CELL_KEY,
    )
    nearest_expr = f"min_by({value_col}, struct({distance('x - near_x', 'y - near_y')}, {value_col})) AS {value_col}"
    return candidate_pairs.groupBy("x", "y").agg(*exprs(nearest_expr))


def _find_cell_hubs(cells: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each cell's most common endpoint as ``hub`` and the count of segments not ending there as ``n_others``."""
    return (
        cells.selectExpr(
            *key,
            "count",
            "explode(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y))) AS hub",
        )
        .groupBy(*key, "hub")
        .agg(*exprs("max(count) - count(*) AS n_others"))
        .groupBy(*key)
        .agg(*exprs("min_by(hub, n_others) AS hub", "min(n_others) AS n_others"))
    )


def find_crossing_segments(
    segments: DataFrame, size: str, by: Sequence[str] = (), max_per_cell: int = 512
) -> DataFrame:
    """Find pairs of segment geometries ``a < b``, oriented left to right, that cross within each ``by`` group.

    Segments are deduplicated, and cells with more than ``max_per_cell`` segments are subdivided before the join.
    Subdivision cannot separate segments that share an endpoint (the spokes of a hub), but these cannot cross each
    other, so they are compared only with the remaining segments.
    """
    geometries = normalize_segment_direction(
        segments.selectExpr(*by, *SEGMENT_COLUMNS, f"{size} AS cell_size")
    ).distinct()
    key = [*by, "cell_size", *CELL_KEY]
    cells = materialize(
        explode_segment_cells(geometries, "cell_size").selectExpr(
            "*", "false AS is_spoke"
        )
    )
    leaf_dfs = []
    for _ in range(MAX_SPLITS):
        skewed, n_skewed = materialize_with_count(
            cells.groupBy(*key).count().filter(f"count > {max_per_cell}")
        )
        if not n_skewed:
            break
        with_hubs = cells.join(
            materialize(_find_cell_hubs(cells.join(skewed, key), key)), key
        )
        is_spoke = F.expr("(x1 = hub.x AND y1 = hub.y) OR (x2 = hub.x AND y2 = hub.y)")
        leaf_dfs.append(cells.join(skewed, key, "left_anti"))
        leaf_dfs.append(
            with_hubs.filter(f"n_others <= {max_per_cell}")
            .withColumn("is_spoke", is_spoke)
            .drop("hub", "n_others")
        )
        cells = materialize(
            _subdivide_cells(
                with_hubs.filter(f"n_others > {max_per_cell}").drop("hub", "n_others")
            )
        )
    leaves = reduce(DataFrame.unionByName, leaf_dfs, cells)

    same_cell = " AND ".join(f"l.{column} = r.{column}" for column in key)
    is_candidate = "(l.x1 <= r.x1 OR r.is_spoke) AND r.x1 <= l.x2 AND l.x1 <= r.x2"
    pair_structs = "struct(l.x1, l.y1, l.x2, l.y2), struct(r.x1, r.y1, r.x2, r.y2)"
    join_condition = F.expr(
        f"{same_cell} AND {is_candidate} AND {segments_cross('l.', 'r.')}"
    )
    return (
        leaves.filter("NOT is_spoke")
        .alias("l")
        .join(leaves.alias("r").hint("merge"), join_condition)
        .selectExpr(
            *(f"l.{column}" for column in by),
            f"least({pair_structs}) AS a",
            f"greatest({pair_structs}) AS b",
        )
        .distinct()
    )
