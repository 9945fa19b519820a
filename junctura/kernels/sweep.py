"""Decompose a task's tiles into trapezoids and find the shapes that cover each one.

Vertical cuts through all vertices and edge crossings divide a tile into slabs. Edges never cross inside a slab, so
they can be ordered into a bottom-to-top stack in which each edge enters or exits one shape. Every shape has a random
bit pattern (``mark``); the cumulative XOR of the marks identifies the set of shapes covering a given height.

Every crossing adds a slab, so the total stack size is cubic in the number of overlapping shapes. The size is
therefore checked before the stacks are built: a tile over the limit is returned to the caller for subdivision, or,
if it is already at the minimum size, swept sequentially in vertical strips.

A cut is encoded as the complex number ``tile + x * 1j``, which NumPy sorts by tile and then by x.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from junctura.kernels.batches import (
    columns_to_numpy,
    expand_ranges,
    build_list_array,
    mark_run_starts,
    rebatch_by_group,
)

# Lines closer than this, in feet, are treated as coincident. This is about 100 ULPs at state plane magnitudes.
COINCIDENCE_TOLERANCE = 1e-7
# The two lowest bits of a mark are reserved for the tile itself and the clip window.
IN_TILE, IN_WINDOW = 1, 2
TILE_KEY = ("part", "tile_size", "tile_x", "tile_y")
# A sweep uses about 140 bytes per edge per slab.
MAX_STACKED_EDGES = 1_500_000
MIN_STRIP_WIDTH = 1e-3

ClipWindow = Sequence[tuple[float, float]]


class StackLimitExceeded(Exception):
    """Raised when the edge stacks would exceed the size limit. The argument holds the x of every cut found so far."""


class Edges(NamedTuple):
    """Edges oriented left to right. ``row`` is the input row index, and duplicate edges share a ``line`` id."""

    tile: np.ndarray
    mark: np.ndarray
    row: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray
    line: np.ndarray
    slope: np.ndarray

    def height(self, edge_idx: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Interpolate the y of the given edges at x. The result is exact at their endpoints."""
        dx = x - self.x1[edge_idx]
        interpolated = self.y1[edge_idx] + np.maximum(dx, 0) * self.slope[edge_idx]
        return np.where(
            self.x2[edge_idx] - x < np.minimum(dx, COINCIDENCE_TOLERANCE),
            self.y2[edge_idx],
            interpolated,
        )


class EdgeStack(NamedTuple):
    """One entry per edge and slab it spans, sorted by slab and height, with the edge's y at both slab boundaries."""

    slab: np.ndarray
    edge: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _assign_line_ids(
    x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray
) -> np.ndarray:
    """Hash edges to line ids. Horizontal edges at the same y share an id, so tile borders of any extent cancel out."""
    hashes = np.zeros(len(x1), dtype=np.uint64)
    for coordinate in (x1, y1, x2, y2):
        hashes = (hashes ^ coordinate.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return np.where(y1 == y2, (y1 + 0.0).view(np.int64), hashes.view(np.int64))


def _build_edges(
    batch: pa.RecordBatch, tile_ids: np.ndarray, bounds: np.ndarray, window: ClipWindow
) -> Edges:
    """Return the batch's edges plus the bottom and top edges of every tile and the edges of the clip window."""
    left, bottom, right, top = bounds
    tiles = np.arange(len(left))
    marks, *coordinates = columns_to_numpy(batch, "mark", "x1", "y1", "x2", "y2")
    edge_groups = [
        (tiles, IN_TILE, -1, left, bottom, right, bottom),
        (tiles, IN_TILE, -1, left, top, right, top),
        *(
            (tiles, IN_WINDOW, -1, *min(p, q), *max(p, q))
            for p, q in zip(window, [*window[1:], *window[:1]])
        ),
        (tile_ids, marks << 2, np.arange(len(tile_ids)), *coordinates),
    ]
    columns = [
        np.concatenate(parts)
        for parts in zip(*(np.broadcast_arrays(*group) for group in edge_groups))
    ]
    tile_ids, mark, _, x1, y1, x2, y2 = columns
    line_ids = _assign_line_ids(x1, y1, x2, y2)
    # The first of a group of coincident edges represents the group. This order makes that consistent across tiles.
    order = np.lexsort((line_ids, mark != IN_TILE))
    order = order[
        (np.maximum(x1, left[tile_ids]) < np.minimum(x2, right[tile_ids]))[order]
    ]
    return Edges(
        *(column[order] for column in columns),
        line_ids[order],
        (y2 - y1)[order] / (x2 - x1)[order],
    )


def _stack_edges(
    edges: Edges, endpoints: np.ndarray, cuts: np.ndarray, slabs: np.ndarray
) -> EdgeStack:
    """Sort the edges bottom to top within the given slabs. Slab i lies between cuts i and i + 1."""
    first, last = np.searchsorted(
        slabs, np.searchsorted(cuts, endpoints, side="right") - 1
    )
    edge_idx, positions = expand_ranges(first, last)
    slab = slabs[positions]
    left_y = edges.height(edge_idx, cuts.imag[slab])
    right_y = edges.height(edge_idx, cuts.imag[slab + 1])
    order = np.lexsort((left_y + right_y, slab))
    return EdgeStack(slab[order], edge_idx[order], left_y[order], right_y[order])


def _find_crossings(edges: Edges, cuts: np.ndarray, stack: EdgeStack) -> np.ndarray:
    """Return new cuts where adjacent edges in a stack cross. Any slab with a crossing has at least one such pair."""
    inversion = np.maximum(
        stack.left[:-1] - stack.left[1:], stack.right[:-1] - stack.right[1:]
    )
    idx = np.flatnonzero(
        (stack.slab[:-1] == stack.slab[1:]) & (inversion > COINCIDENCE_TOLERANCE / 10)
    )
    slab = stack.slab[idx]
    lower = stack.edge[idx]
    upper = stack.edge[idx + 1]
    lower_is_flatter = np.abs(edges.slope[lower]) < np.abs(edges.slope[upper])
    flat = np.where(lower_is_flatter, lower, upper)
    steep = np.where(lower_is_flatter, upper, lower)
    y_offset = (
        edges.y1[flat]
        - edges.y1[steep]
        + (edges.x1[steep] - edges.x1[flat]) * edges.slope[flat]
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        x = edges.x1[steep] + y_offset / (edges.slope[steep] - edges.slope[flat])
    in_slab = (x > cuts.imag[slab]) & (x < cuts.imag[slab + 1])
    return np.unique(cuts.real[slab[in_slab]] + 1j * x[in_slab])


def _split_at_crossings(
    edges: Edges, bounds: np.ndarray, max_stacked: float
) -> tuple[np.ndarray, EdgeStack]:
    """Split tiles into slabs at every vertex, then keep splitting until no slab contains an edge crossing."""
    left = bounds[0][edges.tile]
    right = bounds[2][edges.tile]
    x = np.clip([edges.x1, edges.x2], left, right)
    endpoints = edges.tile + 1j * np.where(
        x >= right - 2 * COINCIDENCE_TOLERANCE, right, x
    )
    cuts = np.unique(endpoints)
    cuts = cuts[np.concatenate([[True], np.abs(np.diff(cuts)) > COINCIDENCE_TOLERANCE])]

    def check_stack_limit() -> None:
        if (
            np.diff(np.searchsorted(cuts, endpoints, side="right"), axis=0).sum()
            > max_stacked
        ):
            raise StackLimitExceeded(cuts.imag)

    check_stack_limit()
    stack = _stack_edges(edges, endpoints, cuts, np.arange(len(cuts)))
    new_cuts = _find_crossings(edges, cuts, stack)
    if not len(new_cuts):
        return cuts, stack
    while len(new_cuts):
        cuts = np.insert(cuts, np.searchsorted(cuts, new_cuts), new_cuts)
        check_stack_limit()
        idx = np.searchsorted(cuts, new_cuts)
        new_cuts = _find_crossings(
            edges, cuts, _stack_edges(edges, endpoints, cuts, np.union1d(idx - 1, idx))
        )
    return cuts, _stack_edges(edges, endpoints, cuts, np.arange(len(cuts)))


def _build_trapezoids(
    edges: Edges, cuts: np.ndarray, stack: EdgeStack
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Merge gaps between edges across slabs into trapezoids. Return their stack positions, XOR states and corners."""
    slope_factor = np.hypot(1, edges.slope)[stack.edge]
    is_distinct = np.diff(
        stack.left + stack.right
    ) / 2 > COINCIDENCE_TOLERANCE * np.minimum(slope_factor[:-1], slope_factor[1:])
    group_starts = np.flatnonzero(
        mark_run_starts(stack.slab) | np.concatenate([[True], is_distinct])
    )
    representative = np.minimum.reduceat(stack.edge, group_starts)
    prefix_xor = np.concatenate(
        [[0], np.bitwise_xor.accumulate(edges.mark[stack.edge])]
    )
    slab = stack.slab[group_starts]
    state = (
        prefix_xor[group_starts]
        ^ prefix_xor[np.searchsorted(stack.slab, np.arange(len(cuts)))[slab]]
    )

    gap = np.flatnonzero(state & IN_TILE)
    gap = gap[np.argsort(representative[gap - 1], kind="stable")]
    starts = mark_run_starts(
        representative[gap - 1],
        representative[gap],
        state[gap],
        slab[gap] - np.arange(len(gap)),
    )
    first = gap[starts]
    last = gap[np.roll(starts, -1)]
    x1 = cuts.imag[slab[first]]
    x2 = cuts.imag[slab[last] + 1]
    lower = representative[first - 1]
    upper = representative[first]
    corners = {
        "x1": x1,
        "x2": x2,
        "low1": edges.height(lower, x1),
        "low2": edges.height(lower, x2),
        "high1": edges.height(upper, x1),
        "high2": edges.height(upper, x2),
        "low_line": edges.line[lower],
        "high_line": edges.line[upper],
    }
    return group_starts[first], state[first], corners


def _find_covering_rows(
    edges: Edges, stack: EdgeStack, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (i, input row) pairs for shapes with an odd number of edges below ``positions[i]`` (even-odd rule)."""
    face_ids, positions_below = expand_ranges(
        np.searchsorted(stack.slab, stack.slab[positions]), positions
    )
    edge_idx = stack.edge[positions_below]
    order = np.lexsort((edges.mark[edge_idx], face_ids))
    face_ids = face_ids[order]
    edge_idx = edge_idx[order]
    starts = np.flatnonzero(mark_run_starts(face_ids, edges.mark[edge_idx]))
    odd_starts = starts[
        (np.diff(starts, append=len(face_ids)) % 2 == 1)
        & (edges.row[edge_idx[starts]] >= 0)
    ]
    return face_ids[odd_starts], edges.row[edge_idx[odd_starts]]


def _faces(
    batch: pa.RecordBatch,
    tile_ids: np.ndarray,
    bounds: np.ndarray,
    window: ClipWindow,
    max_stacked: float,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per tile, covering shape set and ``in_window``. ``StackLimitExceeded`` precedes any output."""
    edges = _build_edges(batch, tile_ids, bounds, window)
    cuts, stack = _split_at_crossings(edges, bounds, max_stacked)
    positions, state, corners = _build_trapezoids(edges, cuts, stack)

    trapezoid_tiles = edges.tile[stack.edge[positions]]
    order = np.lexsort((state, trapezoid_tiles))
    starts = mark_run_starts(trapezoid_tiles[order], state[order])
    face_ids = np.cumsum(starts) - 1
    first_in_face = order[starts]
    trapezoids = {name: values[order] for name, values in corners.items()}
    heights = (trapezoids["high1"] - trapezoids["low1"]) + (
        trapezoids["high2"] - trapezoids["low2"]
    )
    tile_keys = (
        batch.select(TILE_KEY)
        .filter(mark_run_starts(tile_ids))
        .take(trapezoid_tiles[first_in_face])
    )
    faces = pa.record_batch(
        {
            **dict(zip(TILE_KEY, tile_keys.columns)),
            "in_window": (state[first_in_face] & IN_WINDOW) != 0,
            "area": np.bincount(
                face_ids, (trapezoids["x2"] - trapezoids["x1"]) * heights / 2
            ),
            "pieces": build_list_array(
                face_ids,
                len(first_in_face),
                pa.record_batch(trapezoids).to_struct_array(),
            ),
        }
    )
    positions = positions[first_in_face]
    edges_below = np.cumsum(
        positions - np.searchsorted(stack.slab, stack.slab[positions])
    )
    chunk_offsets = [
        *np.flatnonzero(
            mark_run_starts(edges_below // min(max_stacked, MAX_STACKED_EDGES))
        ),
        len(positions),
    ]
    for start, stop in pairwise(chunk_offsets):
        covered_face, shape_row = _find_covering_rows(
            edges, stack, positions[start:stop]
        )
        covering_shapes = build_list_array(
            covered_face, stop - start, batch["shape"].take(shape_row)
        )
        yield faces[start:stop].append_column("covers", covering_shapes)


def _sweep_in_strips(
    batch: pa.RecordBatch, bounds: np.ndarray, window: ClipWindow, max_stacked: int
) -> Iterator[pa.RecordBatch]:
    """Yield the faces of one tile, bisecting it between cuts until each vertical strip can be swept."""
    tile_ids = np.zeros(len(batch), dtype=np.int64)
    strips = [(bounds[0, 0], bounds[2, 0])]
    while strips:
        left, right = strips.pop()
        strip_bounds = np.array([[left], bounds[1], [right], bounds[3]])
        try:
            yield from _faces(batch, tile_ids, strip_bounds, window, max_stacked)
            continue
        except StackLimitExceeded as exc:
            (cuts,) = exc.args
        central_cuts = cuts[len(cuts) // 4 : len(cuts) - len(cuts) // 4]
        widest_gap = np.diff(central_cuts).argmax()
        split_x = central_cuts[widest_gap : widest_gap + 2].mean()
        if len(cuts) < 8 or min(split_x - left, right - split_x) < MIN_STRIP_WIDTH:
            yield from _faces(batch, tile_ids, strip_bounds, window, np.inf)
        else:
            strips += [(split_x, right), (left, split_x)]


def sweep(
    window: ClipWindow,
    finest_size: float,
    max_stacked: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute faces from edges sorted by tile. A tile that needs subdividing yields one row with only its key set."""
    for group in rebatch_by_group(batches, TILE_KEY):
        pending = [group]
        while pending:
            batch, tile_ids = pending.pop()
            size, tile_x, tile_y = (
                a[mark_run_starts(tile_ids)]
                for a in columns_to_numpy(batch, "tile_size", "tile_x", "tile_y")
            )
            bounds = np.array([tile_x, tile_y, tile_x + 1, tile_y + 1]) * size
            with suppress(StackLimitExceeded):
                yield from _faces(batch, tile_ids, bounds, window, max_stacked)
                continue
            if len(size) > 1:
                mid = np.searchsorted(tile_ids, len(size) // 2)
                pending += [
                    (batch[mid:], tile_ids[mid:] - tile_ids[mid]),
                    (batch[:mid], tile_ids[:mid]),
                ]
            elif size[0] > finest_size:
                yield pa.RecordBatch.from_pylist(
                    batch.select(TILE_KEY)[:1].to_pylist(), schema
                )
            else:
                yield from _sweep_in_strips(batch, bounds, window, max_stacked)
