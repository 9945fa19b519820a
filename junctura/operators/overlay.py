"""Polygon overlay without a geometry library.

Polygons are exploded into edges and assigned to square tiles, and dense tiles are subdivided. A plane sweep splits
each tile into *faces*: regions covered by the same set of polygons, stored as trapezoids. Areas, unions, clips,
shared borders and point lookups are then plain aggregations and joins over the faces, so a polygon is never
replicated to the points or polygons it intersects.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from junctura.config import Corners
from junctura.functions.geometry import POLYGON_TYPE, z_order
from junctura.functions.sql import to_ddl, exprs, literal
from junctura.kernels.rings import join_chains, trace
from junctura.kernels.sweep import MAX_STACKED_EDGES, TILE_KEY, sweep
from junctura.operators.graph import with_component
from junctura.operators.grid import (
    FANOUT,
    MAX_SPLITS,
    explode_column_spans,
    normalize_segment_direction,
)
from junctura.operators.skew import join_spread
from junctura.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Five miles. Every subdivided size is exactly representable in binary, so adjacent tiles agree on their border.
TILE_FT = 26400.0
MAX_VERTICES_PER_TILE = 20_000
CORNERS_PER_TASK = 500_000
_PAD_FT = 1e-5
# A trapezoid: the x of its two vertical sides, the bottom and top y at each side, and the bottom and top line ids.
_TRAPEZOID_SCHEMA = "x1 double, x2 double, low1 double, low2 double, high1 double, high2 double, low_line long, high_line long"


def explode_ring_edges(polygons: DataFrame, *columns: str) -> DataFrame:
    """Return one row per edge ``x1, y1, x2, y2`` of the closed rings in ``geom``, with the expressions ``columns``."""
    return (
        polygons.selectExpr(*columns, "explode_outer(geom) AS ring")
        .where("size(ring) > 1")
        .selectExpr(
            "* EXCEPT (ring)",
            "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)))) AS (p, q)",
        )
        .selectExpr(
            "* EXCEPT (p, q)", "p.x AS x1", "p.y AS y1", "q.x AS x2", "q.y AS y2"
        )
        .where("x1 != x2 OR y1 != y2")
    )


def _assign_edges_to_tiles(
    edges: DataFrame, tile_size: float | None = None
) -> DataFrame:
    """Assign edges to tiles so that the even-odd rule can be evaluated within each tile.

    A polygon covers the points that have an odd number of its edges below them. Edges that pass below a tile are not
    replicated into it. Horizontal proxy edges replace them: one across the whole tile if an odd number of them enter
    the column from the left, and one from each vertex where the tile's own edges continue below it. If ``tile_size``
    is None, the edges are already tiled and are reassigned to child tiles.
    """
    is_tiled = tile_size is None
    size_col = "tile_size"
    size_expr = f"tile_size / {FANOUT}" if is_tiled else literal(tile_size)
    bounds = [
        f"{f'tile_{axis} * {FANOUT} + {offset}' if is_tiled else 'bigint(NULL)'} AS {bound}_{axis}"
        for axis in "xy"
        for bound, offset in (("first", 0), ("last", FANOUT - 1))
    ]
    edges = edges.selectExpr(
        "part", "shape", "x1", "y1", "x2", "y2", f"{size_expr} AS tile_size", *bounds
    )
    spans = explode_column_spans(edges, size_col, literal(_PAD_FT), "first_x", "last_x")
    left = f"cell_x * {size_col}"
    right = f"(cell_x + 1) * {size_col}"
    bottom = f"cell_y * {size_col}"
    tile_cols = ("part", "tile_size", "cell_x AS tile_x", "cell_y AS tile_y", "shape")

    def explode_grid_rows(df: DataFrame, low: str, high: str) -> DataFrame:
        low = f"greatest({low}, first_y)"
        high = f"least({high}, last_y)"
        return df.where(f"{low} <= {high}").selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cell_y"
        )

    def proxy_edge_sql(x: str, y: str) -> str:
        is_below = f"{y} < {bottom} AND {x} >= {left} AND {x} < {right}"
        return f"IF({is_below}, struct({x} AS x1, {y} AS y1, {right} AS x2, {y} AS y2), NULL)"

    local_edges = (
        explode_grid_rows(spans, "low_y", "high_y")
        .selectExpr(
            *tile_cols,
            f"inline(array(struct(x1, y1, x2, y2), {proxy_edge_sql('x1', 'y1')}, {proxy_edge_sql('x2', 'y2')}))",
        )
        .where("x1 IS NOT NULL")
    )
    column_window = (
        "OVER (PARTITION BY shape, tile_size, cell_x, first_y ORDER BY high_y)"
    )
    entering_edges = (
        spans.where(f"x1 < {left} AND x2 >= {left}")
        .selectExpr(
            "*",
            f"row_number() {column_window} AS n_below",
            f"lead(high_y) {column_window} AS next_y",
        )
        .where("n_below % 2 = 1")
    )
    parity_edges = explode_grid_rows(entering_edges, "high_y + 1", "next_y").selectExpr(
        *tile_cols,
        f"{left} - {size_col}",
        f"{bottom} - {size_col}",
        right,
        f"{bottom} - {size_col}",
    )
    return local_edges.union(parity_edges)


def _tile_edges_adaptively(
    edges: DataFrame, tile_size: float, max_vertices: int
) -> DataFrame:
    """Assign edges to tiles of ``tile_size``, repeatedly subdividing tiles with more than ``max_vertices`` vertices."""
    key = ["part", "tile_x", "tile_y"]
    edges, n_edges = materialize_with_count(edges)
    tiles = _assign_edges_to_tiles(edges, tile_size)
    finished_tiles = []
    for _ in range(MAX_SPLITS if n_edges > max_vertices else 0):
        vertex_tiles = edges.selectExpr(
            "part",
            *(f"floor({axis}1 / {literal(tile_size)}) AS tile_{axis}" for axis in "xy"),
        )
        dense_tiles, n_dense = materialize_with_count(
            vertex_tiles.groupBy(*key).count().where(f"count > {max_vertices}")
        )
        if not n_dense:
            break
        tiles, tile_size = materialize(tiles), tile_size / FANOUT
        finished_tiles.append(tiles.join(dense_tiles, key, "left_anti"))
        tiles = _assign_edges_to_tiles(tiles.join(dense_tiles, key, "left_semi"))
    return reduce(DataFrame.unionByName, finished_tiles, tiles)


def overlay(
    polygons: DataFrame,
    apart: Sequence[str] = (),
    window: Corners = (),
    tile_ft: float = TILE_FT,
    vertices_per_tile: int = MAX_VERTICES_PER_TILE,
    max_stacked: int = MAX_STACKED_EDGES,
) -> DataFrame:
    """Split polygons into faces and materialize them as an intermediate table.

    ``polygons`` has closed rings in ``geom`` and other columns that identify a polygon. A face has its tile
    (``tile_size``, ``tile_x``, ``tile_y``), ``covers`` (the identifying columns of each polygon covering it, possibly
    empty), ``in_window`` (whether it is inside the ring ``window``), its ``area`` and its trapezoids ``pieces``.
    Polygons are partitioned by the columns ``apart``, and each partition is overlaid independently.

    A tile is subdivided if it has more than ``vertices_per_tile`` vertices, or if the sweep finds that its edge count
    times the number of slabs between its vertices and crossings exceeds ``max_stacked``.
    """
    attributes = {name: dtype for name, dtype in polygons.dtypes if name != "geom"}
    partition_expr = f"xxhash64({', '.join(['0', *apart])}) AS part"
    edges = normalize_segment_direction(
        explode_ring_edges(
            polygons, partition_expr, f"struct({', '.join(attributes)}) AS shape"
        )
    )
    schema = StructType.fromDDL(
        "part bigint, tile_size double, tile_x bigint, tile_y bigint, in_window boolean, area double, "
        f"pieces array<struct<{_TRAPEZOID_SCHEMA}>>, covers array<struct<{to_ddl(attributes)}>>"
    )
    kernel = partial(
        sweep,
        window,
        tile_ft / FANOUT**MAX_SPLITS,
        max_stacked,
        to_arrow_schema(schema),
    )
    tiles = _tile_edges_adaptively(edges, tile_ft, vertices_per_tile)
    faces = []
    partitioned = tiles.repartition(*TILE_KEY)
    while True:
        hashed = partitioned.sortWithinPartitions(*TILE_KEY).selectExpr(
            "*", "xxhash64(shape) AS mark"
        )
        swept, metrics = materialize_with_metrics(
            hashed.mapInArrow(kernel, schema), "count_if(area IS NULL) AS refused"
        )
        faces.append(swept.where("area IS NOT NULL").drop("part"))
        if not metrics["refused"]:
            return reduce(DataFrame.union, faces)
        tiles = materialize(
            _assign_edges_to_tiles(
                tiles.join(swept.where("area IS NULL"), list(TILE_KEY), "left_semi")
            )
        )
        # These tiles are small but compute-heavy, so set the partition count to stop AQE coalescing them into one task.
        partitioned = tiles.repartition(metrics["refused"] * FANOUT**2, *TILE_KEY)


def root_tile_sql(axis: str, tile_ft: float) -> str:
    """Return SQL for the column or row index of the root tile that contains a face's tile."""
    return f"floor((tile_{axis} + 0.5D) * tile_size / {literal(tile_ft)})"


def covered_faces(
    polygons: DataFrame, key: Sequence[str], window: Corners = ()
) -> DataFrame:
    """Return the faces of the polygon union for each ``key``, with the key as columns."""
    faces = overlay(polygons, apart=key, window=window).where("size(covers) > 0")
    return faces.selectExpr(
        *(f"covers[0].{column} AS {column}" for column in key), "* EXCEPT (covers)"
    )


def with_area(polygons: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add each polygon's ``area`` under the even-odd rule, which also handles intersecting rings."""
    areas = (
        covered_faces(polygons.select(*key, "geom"), key)
        .groupBy(*key)
        .agg(*exprs("sum(area) AS _area"))
    )
    return polygons.join(areas, list(key), "left").selectExpr(
        "* EXCEPT (_area)", "coalesce(_area, 0D) AS area"
    )


def _extract_corners(faces: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the points where each key's outline joins or leaves a ``line``.

    The bottom of a trapezoid counts +1 along its line and the top -1, so interior edges and tile borders cancel out
    during partial aggregation.
    """
    return (
        faces.selectExpr(*key, "inline(pieces)")
        .selectExpr(
            *key,
            """stack(4,
                low_line, x1, low1, 1, low_line, x2, low2, -1,
                high_line, x1, high1, -1, high_line, x2, high2, 1) AS (line, x, y, step)""",
        )
        .groupBy(*key, "line", "x")
        .agg(*exprs("min(y) AS y", "sum(step) AS step"))
        .where("step != 0")
    )


def _trace_outlines(corners: DataFrame, key: Sequence[str]) -> DataFrame:
    """Trace each key's outline through ``corners``, which must already be partitioned by ``key``."""
    schema = to_ddl({**dict(corners.select(*key).dtypes), "geom": POLYGON_TYPE})
    return corners.sortWithinPartitions(*key, "line", "x").mapInArrow(
        partial(trace, key), schema
    )


def outline_chains(corners: DataFrame, key: Sequence[str], n_tiles: int) -> DataFrame:
    """Trace outlines into rings and open chains of ``points``, in load-balanced tiles along the Z-order curve.

    A chain's successor is the chain whose ``entry`` equals its ``exit``. As in ``trace``, the n-th end point from the
    bottom of a vertical line connects to the n-th start point on that line.
    """
    key_sql = ", ".join(key)
    line_window = f"OVER (PARTITION BY {key_sql}, line ORDER BY x)"

    def endpoint_id_sql(endpoint: str) -> str:
        return f"xxhash64({key_sql}, {endpoint}.x, row_number() OVER (PARTITION BY {key_sql}, {endpoint}.x ORDER BY {endpoint}.y, line))"

    segments = materialize(
        corners.selectExpr("*", "struct(x, y) AS p")
        .selectExpr(
            "*", f"lead(p) {line_window} AS q", f"sum(step) {line_window} AS heading"
        )
        .where("heading != 0")
        .selectExpr(
            *key,
            "line",
            "IF(heading > 0, p, q) AS head",
            "IF(heading > 0, q, p) AS tail",
        )
        .selectExpr(
            *key,
            f"{endpoint_id_sql('head')} AS entry",
            f"{endpoint_id_sql('tail')} AS exit",
            "array(head, tail) AS points",
        )
    )
    sort_keys = exprs(
        *key, z_order("floor(points[0].x / 16)", "floor(points[0].y / 16)")
    )
    tiles = segments.repartitionByRange(n_tiles, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return materialize(tiles.mapInArrow(partial(join_chains, ()), segments.schema))


def _trace_outlines_by_tile(
    corners: DataFrame, key: Sequence[str], n_tiles: int
) -> DataFrame:
    chains = outline_chains(corners, key, n_tiles)
    open_chains = chains.where("entry IS NOT NULL")
    labelled = with_component(
        open_chains, "entry", open_chains.selectExpr("entry AS a", "exit AS b"), "ring"
    )
    labelled = (
        labelled.select("ring", *chains.columns)
        .repartition("ring")
        .sortWithinPartitions("ring", "entry")
    )
    stitched = labelled.mapInArrow(
        partial(join_chains, ["ring"]), labelled.schema
    ).drop("ring")
    rings = chains.where("entry IS NULL").union(stitched)
    return rings.groupBy(*key).agg(*exprs("sort_array(collect_list(points)) AS geom"))


def _dissolve_large(
    faces: DataFrame, key: Sequence[str], corners_per_task: int
) -> DataFrame:
    """Dissolve large keys, cancelling interior edges in parallel before shuffling the remaining corners by key."""
    corners, n_corners = materialize_with_count(_extract_corners(faces, key))
    if n_corners > corners_per_task:
        corner_counts = (
            corners.groupBy(*key).count().where(f"count > {corners_per_task}")
        )
        large_keys, metrics = materialize_with_metrics(
            corner_counts, f"ceil(sum(count) / {corners_per_task}) AS tiles"
        )
        if metrics["tiles"]:
            small, large = (
                join_spread(corners, large_keys, key, how)
                for how in ("left_anti", "left_semi")
            )
            return _trace_outlines(small.repartition(*key), key).union(
                _trace_outlines_by_tile(large, key, metrics["tiles"])
            )
    return _trace_outlines(corners.repartition(*key), key)


def dissolve(
    faces: DataFrame, key: Sequence[str], corners_per_task: int = CORNERS_PER_TASK
) -> DataFrame:
    """Merge the faces of each non-null ``key`` into one polygon ``geom``, outer rings anticlockwise, holes clockwise.

    Only the corners of the final outline are traced. An outline with too many for one task is traced tile by tile,
    and its open chains are stitched with joins, so only the final assembly of its rings runs in a single task.
    A key whose trapezoids fit in one task needs a single shuffle. ``faces`` is read more than once.
    """

    def dissolve_small(df: DataFrame) -> DataFrame:
        return _trace_outlines(_extract_corners(df.repartition(*key), key), key)

    faces = faces.select(*key, "pieces")
    corner_counts = faces.groupBy(*key).agg(
        *exprs("4 * sum(size(pieces.x1)) AS n_corners")
    )
    large_keys, n_large = materialize_with_count(
        corner_counts.where(f"n_corners > {corners_per_task}").select(*key)
    )
    if not n_large:
        return dissolve_small(faces)
    small, large = (
        join_spread(faces, large_keys, key, how) for how in ("left_anti", "left_semi")
    )
    return dissolve_small(small).union(_dissolve_large(large, key, corners_per_task))


def measure_shared_borders(
    faces: DataFrame,
    label: str,
    apart: Sequence[str] = (),
    include_exterior: bool = False,
    tile_ft: float = TILE_FT,
) -> DataFrame:
    """Return the ``length`` of the border shared by the faces of each pair of labels ``a < b``.

    ``include_exterior`` adds a row with a NULL ``b`` for the part of an outline that borders no face.
    """
    # Horizontal and vertical lines can span the whole map, so partition every line into tile-length ranges.
    sides = (
        faces.selectExpr(
            *apart,
            f"{label} AS label",
            "tile_size",
            "tile_x",
            "tile_y",
            "inline(pieces)",
        )
        .selectExpr(
            "*", *(f"{root_tile_sql(axis, tile_ft)} AS reach_{axis}" for axis in "xy")
        )
        .selectExpr(
            *apart,
            "label",
            """stack(4,
                low_line, reach_x, x1, x2, hypot(1, (low2 - low1) / (x2 - x1)), true,
                high_line, reach_x, x1, x2, hypot(1, (high2 - high1) / (x2 - x1)), false,
                xxhash64(x1), reach_y, low1, high1, 1D, true,
                xxhash64(x2), reach_y, low2, high2, 1D, false) AS (line, reach, start, stop, stretch, is_after)""",
        )
        .where("start < stop")
    )
    line_window = (
        f"OVER (PARTITION BY {', '.join([*apart, 'line', 'reach'])} ORDER BY at, opens)"
    )

    def active_side_sql(condition: str) -> str:
        # Rounding can make sides overlap slightly where two edges cross. Treat the one extending farthest as active.
        farthest = f"(max(IF({condition} AND opens, struct(stop, label, stretch), NULL)) {line_window})"
        return f"struct(IF({farthest}.stop > at, {farthest}.label, NULL) AS label, {farthest}.stretch AS stretch)"

    return (
        sides.selectExpr("*", "stack(2, start, true, stop, false) AS (at, opens)")
        .selectExpr(
            f"{active_side_sql('is_after')} AS p",
            f"{active_side_sql('NOT is_after')} AS q",
            f"lead(at) {line_window} - at AS run",
        )
        .where(
            f"run > 0 AND {'NOT p.label <=> q.label' if include_exterior else 'p.label != q.label'}"
        )
        .groupBy(
            *exprs(
                "least(p.label, q.label) AS a",
                "IF(p.label != q.label, greatest(p.label, q.label), NULL) AS b",
            )
        )
        .agg(*exprs("sum(run * coalesce(p.stretch, q.stretch)) AS length"))
    )
