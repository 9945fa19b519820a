"""A hierarchical cell cover of an overlay: a spatial index that locates any number of points with one equi-join.

The cover is a table with one row per *page*, a square five miles wide. A page is a single cell unless a boundary
crosses it. A boundary cell lists the trapezoids that intersect it, and is recursively split into sixteen while it has
too many. Interior cells are therefore large and need no containment test, while boundary cells are small and need few.

``tree`` stores a page's cells, root first. The entry for a split cell is the index of its first child. The entry for a
leaf is ``-1 - i``, where ``i`` is the index of its trapezoid list in ``lists``. An interior cell lists a single
trapezoid, which only supplies the labels. A lookup traverses the tree using the bits of the point's coordinates.

Row size is bounded: a page with too many trapezoids is flagged ``is_split``, and its children become separate pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from junctura.functions.geometry import is_finite
from junctura.functions.sql import with_columns_evaluated_once, to_ddl, exprs, literal
from junctura.functions.trapezoids import BOUNDARY_TOLERANCE_FT, height, contains_point
from junctura.kernels.cover import (
    CORNER_COLUMNS,
    SPLIT_FACTOR,
    CUT_BITS,
    DEPTH,
    PAGE_KEY,
    cut_pages,
)
from junctura.operators.grid import MAX_SPLITS
from junctura.operators.overlay import TILE_FT
from junctura.operators.skew import join_spread
from junctura.sources.scratch import materialize, materialize_with_count

PIECES_PER_PAGE = 10_000
PIECES_PER_CELL = 24
_PAD_FT = 2 * BOUNDARY_TOLERANCE_FT
_PAGE_COLUMNS = [f"_{name}" for name in PAGE_KEY]


class CellCover(NamedTuple):
    """The pages of a cover, and whether any of them is split."""

    pages: DataFrame
    has_splits: bool

    @classmethod
    def of(cls, pages: DataFrame) -> CellCover:
        """Create a cover from a stored table of pages."""
        return cls(pages, pages.filter("is_split").count() > 0)

    @property
    def labels(self) -> list[str]:
        return (
            self.pages.schema["lists"]
            .dataType.elementType.elementType["side"]
            .dataType.names
        )

    def materialized(self) -> CellCover:
        return CellCover(materialize(self.pages), self.has_splits)

    def probes(self, points: DataFrame) -> DataFrame:
        """Return one row per point with its page join key, using the list of split pages to determine the depth."""

        def with_page_key(df: DataFrame, page_size_sql: str) -> DataFrame:
            sized = df.selectExpr(
                f"IF({is_finite('x', 'y')}, {page_size_sql}, NULL) AS _size", "*"
            ).drop(*_PAGE_COLUMNS, "_splits")
            page_indices = (f"floor({axis} / _size) AS _page_{axis}" for axis in "xy")
            return sized.selectExpr(
                "* EXCEPT (_size)", "_size AS _page_size", *page_indices
            )

        root_probes = with_page_key(points, literal(TILE_FT))
        if not self.has_splits:
            return root_probes
        root_key_exprs = (
            f"floor((page_{axis} + 0.5D) * page_size / {literal(TILE_FT)}) AS _page_{axis}"
            for axis in "xy"
        )
        collect_splits_sql = f"collect_list(struct({', '.join(PAGE_KEY)})) AS _splits"
        splits = (
            self.pages.filter("is_split")
            .groupBy(*exprs(*root_key_exprs))
            .agg(*exprs(collect_splits_sql))
        )
        ancestors_sql = "filter(_splits, s -> floor(x / s.page_size) = s.page_x AND floor(y / s.page_size) = s.page_y)"
        page_size_sql = f"{literal(TILE_FT)} / pow({SPLIT_FACTOR}, coalesce(array_size({ancestors_sql}), 0))"
        return with_page_key(
            join_spread(root_probes, materialize(splits), _PAGE_COLUMNS[1:], "left"),
            page_size_sql,
        )

    def with_sides(self, points: DataFrame) -> DataFrame:
        """Add ``_sides``: the labels of each trapezoid that contains or touches ``x, y``, or NULL outside all pages."""
        pages = self.pages.select(*PAGE_KEY, "tree", "lists").toDF(
            *_PAGE_COLUMNS, "_tree", "_lists"
        )
        traversal_exprs = [
            *(
                f"floor({axis} / _page_size * {SPLIT_FACTOR**DEPTH}) AS _{axis}"
                for axis in "xy"
            ),
            "_tree[0] AS _at0",
        ]
        for depth in range(DEPTH):
            child_x, child_y = (
                f"int(shiftright(_{axis}, {CUT_BITS * (DEPTH - 1 - depth)}) & {SPLIT_FACTOR - 1})"
                for axis in "xy"
            )
            node = f"_at{depth}"
            traversal_exprs.append(
                f"IF({node} < 0, {node}, _tree[{node} + {SPLIT_FACTOR} * {child_y} + {child_x}]) AS _at{depth + 1}"
            )
        # Codegen fuses everything up to here into one function, so each point references its page without copying it.
        located_points = join_spread(
            self.probes(points), pages, _PAGE_COLUMNS, "left"
        ).selectExpr("*", *traversal_exprs)
        candidates = with_columns_evaluated_once(
            located_points, _list=f"_lists[-1 - _at{DEPTH}]"
        ).select(*points.columns, "_list")
        sides_sql = f"IF(size(_list) = 1, _list, filter(_list, p -> {contains_point()})).side AS _sides"
        return candidates.selectExpr("* EXCEPT (_list)", sides_sql)


def _assign_to_pages(pieces: DataFrame, page_size: float) -> DataFrame:
    """Assign each trapezoid to the pages of ``page_size`` that it intersects, within its current page if it has one."""
    size_sql = literal(page_size)
    padding_sql = literal(_PAD_FT)

    def explode_page_range(df: DataFrame, axis: str, low: str, high: str) -> DataFrame:
        first_page = f"greatest(floor(({low} - {padding_sql}) / {size_sql}), page_{axis} * {SPLIT_FACTOR})"
        last_page = f"least(floor(({high} + {padding_sql}) / {size_sql}), page_{axis} * {SPLIT_FACTOR} + {SPLIT_FACTOR - 1})"
        return df.filter(f"{first_page} <= {last_page}").selectExpr(
            "*", f"explode(sequence({first_page}, {last_page})) AS {axis}"
        )

    x_bounds = (
        f"x * {size_sql} - {padding_sql}",
        f"(x + 1) * {size_sql} + {padding_sql}",
    )
    lower_ys, upper_ys = (
        ", ".join(height(edge, x) for x in x_bounds) for edge in ("low", "high")
    )
    assigned = explode_page_range(
        explode_page_range(pieces, "x", "p.x1", "p.x2"),
        "y",
        f"least({lower_ys})",
        f"greatest({upper_ys})",
    )
    return assigned.selectExpr(
        f"{size_sql} AS page_size", "x AS page_x", "y AS page_y", "side", "mark", "p"
    )


def build_cover(
    faces: DataFrame,
    label_columns: Sequence[str],
    pieces_per_page: int = PIECES_PER_PAGE,
    pieces_per_cell: int = PIECES_PER_CELL,
) -> CellCover:
    """Build the cell cover of all faces of one overlay, for the caller to persist.

    Only boundaries between different labels are indexed. ``faces`` must include the uncovered faces, which are needed
    to detect points that lie on a boundary.
    """
    corner_fields = ", ".join(f"p.{corner}" for corner in CORNER_COLUMNS)
    pieces = (
        faces.selectExpr(f"struct({', '.join(label_columns)}) AS side", "pieces")
        .selectExpr("*", "xxhash64(to_json(side)) AS mark")
        .selectExpr("side", "mark", "explode(pieces) AS p")
        .selectExpr(
            "side",
            "mark",
            f"struct({corner_fields}) AS p",
            "bigint(NULL) AS page_x",
            "bigint(NULL) AS page_y",
        )
    )
    assigned = _assign_to_pages(pieces, TILE_FT)
    finalized = []
    splits = []
    for level in range(1, MAX_SPLITS + 1):
        oversized_pages, n_oversized = materialize_with_count(
            assigned.groupBy(*PAGE_KEY).count().filter(f"count > {pieces_per_page}")
        )
        if not n_oversized:
            break
        splits.append(oversized_pages.selectExpr(*PAGE_KEY, "true AS is_split"))
        finalized.append(assigned.join(oversized_pages, list(PAGE_KEY), "left_anti"))
        assigned = materialize(
            _assign_to_pages(
                assigned.join(oversized_pages, list(PAGE_KEY), "left_semi"),
                TILE_FT / SPLIT_FACTOR**level,
            )
        )

    trapezoid_ddl = to_ddl(
        {"side": dict(pieces.dtypes)["side"], **dict.fromkeys(CORNER_COLUMNS, "double")}
    )
    schema = f"page_size double, page_x bigint, page_y bigint, tree array<int>, lists array<array<struct<{trapezoid_ddl}>>>"
    pages = (
        reduce(DataFrame.union, finalized, assigned)
        .repartition(*PAGE_KEY)
        .sortWithinPartitions(*PAGE_KEY)
        .selectExpr(*PAGE_KEY, "side", "mark", "p.*")
        .mapInArrow(partial(cut_pages, pieces_per_cell, _PAD_FT), schema)
        .selectExpr("*", "false AS is_split")
    )
    return CellCover(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), splits, pages),
        bool(splits),
    )
