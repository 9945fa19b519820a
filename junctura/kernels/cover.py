"""Subdivide the index pages of a cell cover into cells, one tree level at a time across all pages in a batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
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

PAGE_KEY = ("page_size", "page_x", "page_y")
CORNER_COLUMNS = ("x1", "x2", "low1", "low2", "high1", "high2")
# A cell is split into 2**CUT_BITS columns and rows, up to DEPTH levels deep.
CUT_BITS, DEPTH = 2, 7
SPLIT_FACTOR = 1 << CUT_BITS
# Splitting cannot separate nearly coincident boundaries, so each page is capped at this many assignments per trapezoid.
MAX_CELL_ASSIGNMENTS = 64


class Cells(NamedTuple):
    page: np.ndarray
    size: np.ndarray
    column: np.ndarray
    row: np.ndarray

    def parts(self, mask: np.ndarray) -> Cells:
        """Return the subcells of each selected cell in row-major order."""
        page, size, column, row = (
            np.repeat(values[mask], SPLIT_FACTOR**2) for values in self
        )
        row_offset, col_offset = np.divmod(
            np.arange(len(page)) % SPLIT_FACTOR**2, SPLIT_FACTOR
        )
        return Cells(
            page,
            size / SPLIT_FACTOR,
            SPLIT_FACTOR * column + col_offset,
            SPLIT_FACTOR * row + row_offset,
        )


def _find_overlapping_subcells(
    low: np.ndarray, high: np.ndarray, size: np.ndarray, cell: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (range index, zero-based subcell offset) pairs for the subcells each range overlaps along one axis."""
    first, last = (
        np.floor(bound / size).astype(np.int64) - SPLIT_FACTOR * cell
        for bound in (low, high)
    )
    first = np.clip(first, 0, SPLIT_FACTOR)
    return expand_ranges(first, np.clip(last + 1, first, SPLIT_FACTOR))


def _assign_to_subcells(
    corners: np.ndarray, cells: Cells, pad: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each trapezoid with the subcells of its cell that lie within ``pad`` of it, as two index arrays."""
    size = cells.size / SPLIT_FACTOR
    trapezoid_idx, col_offset = _find_overlapping_subcells(
        corners[0] - pad, corners[1] + pad, size, cells.column
    )
    (x1, x2, low1, low2, high1, high2), size = (
        corners[:, trapezoid_idx],
        size[trapezoid_idx],
    )
    x_min = (SPLIT_FACTOR * cells.column[trapezoid_idx] + col_offset) * size
    fraction = np.clip(
        (np.stack([x_min - pad, x_min + size + pad]) - x1) / (x2 - x1), 0, 1
    )
    y_min = (low1 + (low2 - low1) * fraction).min(axis=0)
    y_max = (high1 + (high2 - high1) * fraction).max(axis=0)
    strip_idx, row_offset = _find_overlapping_subcells(
        y_min - pad, y_max + pad, size, cells.row[trapezoid_idx]
    )
    return trapezoid_idx[strip_idx], SPLIT_FACTOR * row_offset + col_offset[strip_idx]


def _build_tree_levels(
    cells: Cells,
    cell: np.ndarray,
    corners: np.ndarray,
    label_ids: np.ndarray,
    max_listed: int,
    pad: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per level, each cell's page, split flag and candidate count, plus the leaves' candidate trapezoids."""
    trapezoid_idx = np.arange(len(cell))
    budget = MAX_CELL_ASSIGNMENTS * np.bincount(cell).astype(float)
    for depth in range(DEPTH + 1):
        n_cells = len(cells.page)
        is_cell_start = mark_run_starts(cell)
        n_trapezoids = np.bincount(cell, minlength=n_cells)
        is_border = (
            np.bincount(
                cell[mark_run_starts(label_ids[trapezoid_idx]) & ~is_cell_start],
                minlength=n_cells,
            )
            > 0
        )
        is_split = is_border & (n_trapezoids > max_listed) & (depth < DEPTH)
        budget -= np.bincount(cells.page, n_trapezoids * is_split, len(budget))
        is_split &= budget[cells.page] >= 0
        is_candidate = (is_border[cell] | is_cell_start) & ~is_split[cell]
        yield cells.page, is_split, np.bincount(
            cell[is_candidate], minlength=n_cells
        ), trapezoid_idx[is_candidate]
        if not is_split.any():
            return
        cell, trapezoid_idx = cell[is_split[cell]], trapezoid_idx[is_split[cell]]
        pair, subcell = _assign_to_subcells(
            corners[:, trapezoid_idx], Cells(*(values[cell] for values in cells)), pad
        )
        cell = SPLIT_FACTOR**2 * (np.cumsum(is_split) - 1)[cell[pair]] + subcell
        order = np.argsort(cell, kind="stable")
        cells, cell, trapezoid_idx = (
            cells.parts(is_split),
            cell[order],
            trapezoid_idx[pair[order]],
        )


def _build_index_pages(
    batch: pa.RecordBatch, page: np.ndarray, max_listed: int, pad: float
) -> pa.RecordBatch:
    keys = batch.select(PAGE_KEY).filter(mark_run_starts(page))
    label_ids = batch["mark"].dictionary_encode().indices.to_numpy()
    roots = Cells(np.arange(len(keys)), *columns_to_numpy(keys, *PAGE_KEY))
    levels = _build_tree_levels(
        roots,
        page,
        np.stack(columns_to_numpy(batch, *CORNER_COLUMNS)),
        label_ids,
        max_listed,
        pad,
    )
    page, is_split, n_candidates, candidates = map(np.concatenate, zip(*levels))

    by_page = np.argsort(page, kind="stable")
    local_idx = np.empty_like(by_page)
    local_idx[by_page] = np.arange(len(page)) - np.searchsorted(
        page[by_page], page[by_page]
    )
    tree = np.empty(len(page), dtype=np.int32)
    tree[is_split] = local_idx[len(keys) :: SPLIT_FACTOR**2]

    # Deduplicate lists within a page: interior cells with the same labels share one, as do empty cells.
    leaf = np.flatnonzero(~is_split)
    offsets = np.cumsum(n_candidates) - n_candidates
    dedup_key = np.where(n_candidates > 1, len(label_ids) + 1 + np.arange(len(page)), 0)
    dedup_key[n_candidates == 1] = 1 + label_ids[candidates[offsets[n_candidates == 1]]]
    _, first_idx, list_ids = np.unique(
        page[leaf] << 32 | dedup_key[leaf], return_index=True, return_inverse=True
    )
    unique_leaf = leaf[first_idx]
    tree[leaf] = -1 - (list_ids - np.searchsorted(page[unique_leaf], page[leaf]))
    list_idx, candidate_idx = expand_ranges(
        offsets[unique_leaf], offsets[unique_leaf] + n_candidates[unique_leaf]
    )
    trapezoids = (
        batch.select(["side", *CORNER_COLUMNS])
        .take(candidates[candidate_idx])
        .to_struct_array()
    )
    lists = build_list_array(
        page[unique_leaf],
        len(keys),
        build_list_array(list_idx, len(unique_leaf), trapezoids),
    )
    return keys.append_column(
        "tree", build_list_array(page[by_page], len(keys), tree[by_page])
    ).append_column("lists", lists)


def cut_pages(
    max_listed: int, pad: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one row per page from trapezoids sorted by page, with labels in ``side`` and their hash in ``mark``."""
    for batch, page in rebatch_by_group(batches, PAGE_KEY):
        yield _build_index_pages(batch, page, max_listed, pad)
