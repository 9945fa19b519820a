"""Spatial joins of points and lines against the faces of an overlay."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from junctura.config import MIN_AREA
from junctura.functions.geometry import distance, is_finite
from junctura.functions.sql import exprs, literal
from junctura.functions.trapezoids import TOLERANCE_SQL, contains_point
from junctura.operators.cover import CellCover, build_cover
from junctura.operators.grid import (
    CELL_KEY,
    SEGMENT_COLUMNS,
    distinct_positions,
    explode_segment_cells,
)
from junctura.operators.lots import Lookup, apply_lookups
from junctura.operators.overlay import TILE_FT
from junctura.operators.skew import join_spread
from junctura.session import run_concurrently
from junctura.sources.scratch import materialize

# Each tile is split into narrow vertical strips, used as the join key to match lines and lattice points to trapezoids.
STRIPS_PER_TILE = 128
# A polygon contains a point in its interior if it covers every face around that point.
_CONTAINING_SHAPES_SQL = "filter(get(_sides, 0).covers, shape -> forall(_sides, side -> array_contains(side.covers, shape)))"

_STRIP_FT = f"(tile_size / {STRIPS_PER_TILE})"
_STRIP_KEY = ["strip", "tile_y", "tile_size"]


@dataclass(frozen=True)
class FaceIndex:
    """Spatial index over all faces of an overlay. Label columns are NULL where no polygon covers the face."""

    faces: DataFrame
    labels: tuple[str, ...]
    stored_pages: DataFrame | None = None

    @classmethod
    def of(
        cls,
        faces: DataFrame,
        labels: Sequence[str],
        stored_pages: DataFrame | None = None,
    ) -> FaceIndex:
        return cls(
            faces.select("tile_size", "tile_x", "tile_y", *labels, "area", "pieces"),
            (*labels,),
            stored_pages,
        )

    @cached_property
    def tile_sizes(self) -> tuple[float, ...]:
        return tuple(
            self.faces.selectExpr("sort_array(collect_set(tile_size))").first()[0]
            or [TILE_FT]
        )

    def cover(self) -> CellCover:
        """Return the cell cover stored with the faces, or build and materialize one if there is none."""
        if self.stored_pages is None:
            return build_cover(self.faces, self.labels).materialized()
        return CellCover.of(self.stored_pages)

    def without_specks(self) -> FaceIndex:
        return FaceIndex(without_specks(self.faces, self.labels), self.labels)

    def _with_pieces(self, probes: DataFrame, only_pieces: str = "true") -> DataFrame:
        """Join each probe to the trapezoids ``p`` in its strip, with their face labels in the struct ``side``."""
        strips_sql = f"explode(sequence(floor((p.x1 - {TOLERANCE_SQL}) / {_STRIP_FT}), floor((p.x2 + {TOLERANCE_SQL}) / {_STRIP_FT})))"
        labels_sql = f"struct({', '.join(self.labels)}) AS side"
        trapezoids = self.faces.selectExpr(
            "tile_size", "tile_y", labels_sql, "explode(pieces) AS p"
        ).filter(only_pieces)
        # Force a sort-merge join: the planner underestimates the exploded strips and might broadcast them.
        return probes.join(
            trapezoids.selectExpr("*", f"{strips_sql} AS strip").hint("merge"),
            _STRIP_KEY,
        )

    def touching(self, positions: DataFrame, only_pieces: str) -> DataFrame:
        """Return ``x``, ``y`` and the labels of each trapezoid ``p`` that contains a position, boundary included."""
        tile_y_sql = f"explode(sequence(floor((y - {TOLERANCE_SQL}) / tile_size), floor((y + {TOLERANCE_SQL}) / tile_size)))"
        with_tile_size = positions.selectExpr(
            "x", "y", f"explode({literal(self.tile_sizes)}) AS tile_size"
        )
        probes = with_tile_size.selectExpr(
            "*", f"floor(x / {_STRIP_FT}) AS strip", f"{tile_y_sql} AS tile_y"
        )
        return (
            self._with_pieces(probes, only_pieces)
            .filter(contains_point())
            .select("x", "y", "side.*")
        )

    def crossings(self, segments: DataFrame) -> DataFrame:
        """Return each segment's intersections with trapezoid edges, as a fraction ``along`` it between 0 and 1."""
        tiles = materialize(
            self.faces.selectExpr(
                "tile_size", "tile_x AS cell_x", "tile_y AS cell_y"
            ).distinct()
        )
        with_tile_size = segments.selectExpr(
            "*", f"explode({literal(self.tile_sizes)}) AS tile_size"
        )
        first_strip = (
            f"greatest(floor(least(x1, x2) / {_STRIP_FT}), cell_x * {STRIPS_PER_TILE})"
        )
        last_strip = f"least(floor(greatest(x1, x2) / {_STRIP_FT}), (cell_x + 1) * {STRIPS_PER_TILE} - 1)"
        probes = join_spread(
            explode_segment_cells(with_tile_size, "tile_size"),
            tiles,
            ["tile_size", *CELL_KEY],
            "left_semi",
        ).selectExpr(
            "*",
            "cell_y AS tile_y",
            f"explode(sequence({first_strip}, {last_strip})) AS strip",
        )

        def intersection_sql(edge: str) -> str:
            slope = f"(p.{edge}2 - p.{edge}1) / (p.x2 - p.x1)"
            return f"try_divide(p.{edge}1 + (x1 - p.x1) * {slope} - y1, y2 - y1 - (x2 - x1) * {slope})"

        fractions = [
            "try_divide(p.x1 - x1, x2 - x1)",
            "try_divide(p.x2 - x1, x2 - x1)",
            intersection_sql("low"),
            intersection_sql("high"),
        ]
        return (
            self._with_pieces(probes)
            .filter(f"least(p.low1, p.low2) <= greatest(y1, y2) + {TOLERANCE_SQL}")
            .filter(f"greatest(p.high1, p.high2) >= least(y1, y2) - {TOLERANCE_SQL}")
            .selectExpr("*", f"explode(array({', '.join(fractions)})) AS along")
            .filter("along > 0 AND along < 1")
            .selectExpr(
                "*", "x1 + along * (x2 - x1) AS x", "y1 + along * (y2 - y1) AS y"
            )
            .filter(contains_point())
            .select(*segments.columns, "along")
        )


def without_specks(
    faces: DataFrame, labels: Sequence[str], min_area: float = MIN_AREA
) -> DataFrame:
    """Set labels to NULL where their total face area is below ``min_area``, since a compiled layer omits them."""
    cleaned_faces = faces
    for label in labels:
        label_areas = faces.groupBy(label).agg(*exprs("sum(area) AS speck"))
        # Materialize so the planner knows this side is small and does not shuffle the faces.
        undersized_labels = materialize(
            label_areas.filter(f"speck < {literal(min_area)}")
        )
        cleaned_faces = cleaned_faces.join(undersized_labels, label, "left").selectExpr(
            f"* EXCEPT ({label}, speck)", f"IF(speck IS NULL, {label}, NULL) AS {label}"
        )
    return cleaned_faces


def label_points(points: DataFrame, covers: Sequence[CellCover]) -> DataFrame:
    """Set the covers' label columns on rows with ``x`` and ``y``, keeping every row exactly once.

    A point gets a label if all faces around it share that label. An edge between two faces with the same label
    therefore counts as interior, while a point on a polygon boundary, outside all polygons or without a position
    gets NULL.

    The points are scanned once, with one equi-join per cover. No shuffle is needed as long as the cover is small.
    """
    for cover in covers:
        label_exprs = [
            f"IF(forall(_sides, s -> s.{label} <=> _sides[0].{label}), get(_sides, 0).{label}, NULL) AS {label}"
            for label in cover.labels
        ]
        points = cover.with_sides(points.drop(*cover.labels)).selectExpr(
            "* EXCEPT (_sides)", *label_exprs
        )
    return points


def build_label_lookup(covers: Sequence[CellCover]) -> Lookup:
    """Build a lookup from a position to the labels that ``label_points`` assigns to it."""
    labels = [label for cover in covers for label in cover.labels]
    key_columns = ["x", "y"]
    return Lookup(
        key_columns,
        labels,
        lambda positions: label_points(
            positions.filter(is_finite(*key_columns)), covers
        ),
        {"": key_columns},
    )


def label_by_position(stored_df: DataFrame, covers: Sequence[CellCover]) -> DataFrame:
    """Label a stored table like ``label_points``, joining only its distinct positions to the covers.

    See ``apply_lookups`` for the partitioning and sort order of the result.
    """
    return (
        apply_lookups(stored_df, [build_label_lookup(covers)]) if covers else stored_df
    )


def split_and_label_segments(
    segments: DataFrame, key_columns: Sequence[str], indexes: Sequence[FaceIndex]
) -> DataFrame:
    """Split segments, uniquely identified by ``key_columns``, into labelled subsegments with a ``length_ft``."""
    # Only a segment's first row carries the endpoints through the shuffle; a window copies them to the other rows.
    split_points = segments.selectExpr(*key_columns, "0D AS along", *SEGMENT_COLUMNS)
    for index in indexes:
        split_points = split_points.unionByName(
            index.crossings(segments).select(*key_columns, "along"),
            allowMissingColumns=True,
        )
    window_prefix = f"OVER (PARTITION BY {', '.join(key_columns)} ORDER BY along"
    endpoint_exprs = (
        f"first({column}) {window_prefix} ROWS UNBOUNDED PRECEDING) AS {column}"
        for column in SEGMENT_COLUMNS
    )
    subsegments = split_points.selectExpr(
        *key_columns,
        "along",
        f"lead(along, 1, 1D) {window_prefix}) AS until",
        *endpoint_exprs,
    )
    midpoints = subsegments.filter("along < until").selectExpr(
        *key_columns,
        f"(until - along) * {distance('x2 - x1', 'y2 - y1')} AS length_ft",
        *(
            f"{axis}1 + (along + until) / 2 * ({axis}2 - {axis}1) AS {axis}"
            for axis in "xy"
        ),
    )
    covers = (
        run_concurrently(segments.sparkSession, *(index.cover for index in indexes))
        if indexes
        else []
    )
    return label_points(midpoints, covers).drop("x", "y")


def label_points_approx(
    points: DataFrame, index: FaceIndex, tolerance_ft: float
) -> DataFrame:
    """Approximate ``label_points`` by using the labels of a lattice point within ``tolerance_ft`` of each point.

    The number of lookups is bounded by the occupied area rather than by the number of points. Detailed boundaries
    produce many thin trapezoids, and those that miss the lattice are filtered out before the join.
    """
    step = literal(tolerance_ft * 1.375)
    snapped = points.drop(*index.labels).selectExpr(
        "*", f"rint(x / {step}) * {step} AS _x", f"rint(y / {step}) * {step} AS _y"
    )
    lattice = distinct_positions(snapped.selectExpr("_x AS x", "_y AS y"))
    labels = (
        index.touching(
            lattice, only_pieces=f"ceil(p.x1 / {step}) <= floor(p.x2 / {step})"
        )
        .groupBy(*exprs("x AS _x", "y AS _y"))
        .agg(*exprs(*(f"min({label}) AS {label}" for label in index.labels)))
    )
    return join_spread(snapped, labels, ["_x", "_y"], "left").drop("_x", "_y")


def find_containing_shapes(points: DataFrame, shape_cover: CellCover) -> DataFrame:
    """Return one row per point and polygon that strictly contains it. The cover's label must be ``covers``."""
    return shape_cover.with_sides(points).selectExpr(
        "* EXCEPT (_sides)", f"inline({_CONTAINING_SHAPES_SQL})"
    )
