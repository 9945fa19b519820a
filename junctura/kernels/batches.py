"""Helpers for converting between Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with starts[i] <= j < stops[i], as two arrays."""
    counts = stops - starts
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return range_idx, np.arange(len(range_idx)) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def build_list_array(
    list_idx: np.ndarray, n_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group values into a list array, given each value's list index. ``list_idx`` must be sorted."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(list_idx, np.arange(n_lists + 1)), pa.int32()), values
    )


def polygons(shapes: Sequence[Sequence[np.ndarray]]) -> pa.ListArray:
    """Build a polygon column from lists of rings, each an array of (x, y) rows."""
    rings = [ring for shape in shapes for ring in shape]
    xy = np.concatenate(rings) if rings else np.empty((0, 2))
    points = pa.StructArray.from_arrays(
        [pa.array(xy[:, 0]), pa.array(xy[:, 1])], ["x", "y"]
    )
    ring_column = pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, rings)]), pa.int32()), points
    )
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, shapes)]), pa.int32()), ring_column
    )


def extract_rings(polygon: pa.ListScalar) -> list[np.ndarray]:
    """Return the rings of a polygon scalar, each as an array of (x, y) rows."""
    return [
        np.column_stack([axis.to_numpy() for axis in ring.values.flatten()])
        for ring in polygon.values or []
    ]


def _mark_key_changes(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    change_masks = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.concatenate([[False], np.logical_or.reduce(change_masks)])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by non-null keys so no group spans batches. Yield each batch with per-row group indices.

    Many small groups share a batch, so NumPy call overhead is paid per batch rather than per group.
    """

    def concat_with_group_indices(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.concat_batches(chunks)
        return batch, np.cumsum(_mark_key_changes(batch, keys))

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(_mark_key_changes(batch, keys))
        if len(group_starts):
            yield concat_with_group_indices(
                [*pending, batch.slice(0, group_starts[-1])]
            )
            pending = [batch.slice(group_starts[-1])]
        elif batch.num_rows:
            pending.append(batch)
    if pending:
        yield concat_with_group_indices(pending)
