"""Kernels that depend on ring vertex order: boundary tracing and simplification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from junctura.kernels.batches import (
    columns_to_numpy,
    expand_ranges,
    polygons,
    extract_rings,
    mark_run_starts,
    rebatch_by_group,
)

# Vertices are treated as equal if their coordinates, in feet, match to this many decimal places.
VERTEX_DECIMALS = 6


def _remove_spikes(ring: np.ndarray) -> np.ndarray:
    """Remove consecutive duplicate vertices and spikes (180-degree turns) from a ring.

    A near-vertical edge amplifies a rounding error in x into a large error in y, so the ring can overshoot along it.
    """
    tolerance = 10.0**-VERTEX_DECIMALS
    while len(ring) >= 3:
        incoming = ring - np.roll(ring, 1)
        drop_mask = np.abs(incoming) < tolerance
        if not drop_mask.any():
            outgoing = np.roll(incoming, -1)
            turn = outgoing * incoming.conj()
            is_spike = (turn.real < 0) & (
                np.abs(turn.imag)
                < tolerance * np.maximum(np.abs(incoming), np.abs(outgoing))
            )
            if not is_spike.any():
                return ring
            drop_mask = is_spike if is_spike.all() else is_spike & ~np.roll(is_spike, 1)
        ring = ring[~drop_mask]
    return ring[:0]


def _split_into_simple_loops(ring: np.ndarray) -> list[np.ndarray]:
    """Split a ring of points ``x + y * 1j`` at repeated vertices, so that no resulting loop is self-touching."""
    ring = _remove_spikes(ring)
    vertices = np.round(ring, VERTEX_DECIMALS).tolist()
    if len(set(vertices)) == len(vertices):
        return [ring]
    loops, path, path_positions = [], [], {}
    for index, vertex in enumerate(vertices):
        if vertex in path_positions:
            start = path_positions[vertex]
            loops.append(path[start:])
            for visited_idx in path[start + 1 :]:
                del path_positions[vertices[visited_idx]]
            del path[start + 1 :]
        else:
            path_positions[vertex] = len(path)
            path.append(index)
    return [_remove_spikes(ring[loop]) for loop in [*loops, path]]


def _complex_to_xy(points: np.ndarray) -> np.ndarray:
    return np.column_stack([points.real, points.imag])


def _build_closed_rings(points: np.ndarray) -> list[np.ndarray]:
    return [
        _complex_to_xy(np.append(loop, loop[0]))
        for loop in _split_into_simple_loops(points)
        if len(loop)
    ]


def trace(
    keys: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one polygon per key from boundary segment endpoints sorted by key, line and x.

    The interior is on the left: exterior rings are anticlockwise and holes clockwise. Vertical edges are implicit.
    Equally many segments end and start on a vertical line, and the n-th lowest end connects to the n-th lowest start.
    """
    for batch, group_ids in rebatch_by_group(batches, keys):
        x, y, step = columns_to_numpy(batch, "x", "y", "step")
        direction = np.cumsum(step)
        idx = np.flatnonzero(direction)
        start = idx + (direction[idx] < 0)
        end = idx + (direction[idx] > 0)
        successors = np.empty(len(idx), dtype=np.int64)
        successors[np.lexsort((y[end], x[end], group_ids[idx]))] = np.lexsort(
            (y[start], x[start], group_ids[idx])
        )

        segments = (x + 1j * y)[np.column_stack([start, end])]
        rings_by_group: list[list[np.ndarray]] = [[] for _ in range(group_ids[-1] + 1)]
        unvisited = dict(enumerate(successors.tolist()))
        for segment, group_id in enumerate(group_ids[idx].tolist()):
            cycle = []
            while segment in unvisited:
                cycle.append(segment)
                segment = unvisited.pop(segment)
            if cycle:
                rings_by_group[group_id] += _build_closed_rings(segments[cycle].ravel())
        yield batch.select(keys).filter(mark_run_starts(group_ids)).append_column(
            "geom", polygons(rings_by_group)
        )


def _merge_chains(chains: pa.RecordBatch) -> pa.RecordBatch:
    entries, exits = chains["entry"].to_pylist(), chains["exit"].to_pylist()
    chain_by_entry = {endpoint: chain for chain, endpoint in enumerate(entries)}
    unvisited = {
        chain: chain_by_entry.get(endpoint) for chain, endpoint in enumerate(exits)
    }
    (x, y), stops = chains["points"].flatten().flatten(), np.cumsum(
        chains["points"].value_lengths().to_numpy()
    )
    points = x.to_numpy() + 1j * y.to_numpy()
    starts = np.append(0, stops[:-1])

    rows = []
    for chain in [*sorted(unvisited.keys() - unvisited.values()), *unvisited]:
        path = []
        while chain in unvisited:
            path.append(chain)
            chain = unvisited.pop(chain)
        if path:
            path_points = points[expand_ranges(starts[path], stops[path])[1]]
            if chain is None:
                rows.append(
                    (
                        path[0],
                        entries[path[0]],
                        exits[path[-1]],
                        _complex_to_xy(path_points),
                    )
                )
            else:
                rows += [
                    (path[0], None, None, ring)
                    for ring in _build_closed_rings(path_points)
                ]
    source_rows, entries, exits = (
        pa.array([row[n] for row in rows], pa.int64()) for n in range(3)
    )
    keys = chains.drop_columns(["entry", "exit", "points"]).take(source_rows)
    return pa.record_batch(
        [*keys, entries, exits, polygons([[row[3] for row in rows]]).values],
        chains.column_names,
    )


def join_chains(
    together: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge chains of ``points`` within each batch by matching ``exit`` to ``entry``. Both are null for a closed ring.

    The input must be sorted by the ``together`` columns. Chains with equal values in them go into the same batch.
    """
    grouped_batches = (
        (batch for batch, _ in rebatch_by_group(batches, together))
        if together
        else filter(len, batches)
    )
    return map(_merge_chains, grouped_batches)


def _find_farthest_vertex(ring: np.ndarray, first: int, last: int) -> tuple[float, int]:
    """Return the distance and index of the vertex between ``first`` and ``last`` that is farthest from their chord."""
    chord = ring[last] - ring[first]
    offsets = ring[first + 1 : last] - ring[first]
    projection = np.clip((offsets / chord).real, 0, 1) if chord else 0
    distances = np.abs(offsets - projection * chord)
    farthest = int(distances.argmax())
    return float(distances[farthest]), first + 1 + farthest


def _simplify_ring(ring: np.ndarray, tolerance: float) -> list[int]:
    """Run Douglas-Peucker seeded with three distinct vertices, then drop any that their neighbours make redundant."""
    last = len(ring) - 1
    second = int(np.abs(ring - ring[0]).argmax())
    distance_sum = np.abs(ring - ring[0]) + np.abs(ring - ring[second])
    third = int(
        np.where((ring != ring[0]) & (ring != ring[second]), distance_sum, -1).argmax()
    )
    pending = sorted({second, third, last}, reverse=True)
    retained = [0]
    while pending:
        error, vertex = (
            _find_farthest_vertex(ring, retained[-1], pending[-1])
            if pending[-1] - retained[-1] > 1
            else (0.0, 0)
        )
        if error > tolerance:
            pending.append(vertex)
        else:
            retained.append(pending.pop())

    n_removable = len(np.unique(ring[retained])) - 3
    simplified = [0]
    for vertex, next_vertex in zip(retained[1:], retained[2:]):
        if (
            n_removable
            and _find_farthest_vertex(ring, simplified[-1], next_vertex)[0] <= tolerance
        ):
            n_removable -= 1
        else:
            simplified.append(vertex)
    return [*simplified, last]


def simplify_rings(
    tolerance: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``kept``: the retained vertex indices per closed ring of ``geom``, empty if under three distinct vertices."""
    for batch in batches:
        geometries = [
            [ring[:, 0] + 1j * ring[:, 1] for ring in extract_rings(polygon)]
            for polygon in batch["geom"]
        ]
        indices = [
            [
                _simplify_ring(ring, tolerance) if len(np.unique(ring)) >= 3 else []
                for ring in rings
            ]
            for rings in geometries
        ]
        yield batch.append_column(
            "kept", pa.array(indices, pa.list_(pa.list_(pa.int32())))
        )
