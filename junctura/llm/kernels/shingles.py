"""Shingle set construction and exact pairwise comparison between blocks of sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from junctura.kernels.batches import expand_ranges, mark_run_starts
from junctura.kernels.graph import label_connected_components
from junctura.llm.kernels.text import (
    NON_WHITESPACE_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    hash_ngrams,
    mix64,
    release_memory,
    sum_hashes_by_run,
    split_batches,
)

MATRIX_COLUMNS = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with per-text offsets."""
    words = TokenizedTexts(texts, NON_WHITESPACE_TABLE, fold_case=True)
    # Zero-pad each text so that one with fewer than `width` words still produces a single shingle.
    padded = np.zeros(len(words.owner) + width * len(texts), dtype=np.uint64)
    padded[np.arange(len(words.owner)) + width * words.owner] = words.hashes()
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    doc_idx, positions = expand_ranges(starts, starts + counts)
    shingles = hash_ngrams(padded, width)[positions]
    for doc_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        doc_shingles.sort()
    is_distinct = mark_run_starts(doc_idx, shingles)
    return shingles[is_distinct], lengths_to_offsets(
        np.bincount(doc_idx[is_distinct], minlength=len(texts))
    )


def compute_set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return sum_hashes_by_run(shingles, offsets).view(np.int64)


def summarize_sets(
    doc_ids: pa.Array, shingles: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Return the size and two-part fingerprint of each document's shingle set."""
    fingerprint = {
        "set_id": compute_set_ids(shingles, offsets),
        "set_check": compute_set_ids(mix64(shingles), offsets),
    }
    return pa.record_batch(
        {"doc_id": doc_ids, "n_shingles": np.diff(offsets), **fingerprint}
    )


def describe_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        yield summarize_sets(docs["doc_id"], *build_shingle_sets(docs["text"], width))


def list_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``shingles``, a binary column of packed shingle hashes."""
    for docs in split_batches(batches):
        shingles, offsets = build_shingle_sets(docs["text"], width)
        packed = pa.array(
            [
                doc_shingles.tobytes()
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ],
            pa.binary(),
        )
        yield docs.drop_columns("text").append_column("shingles", packed)


def list_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``shingles`` into one (``key``, ``doc_id``) row per hash."""
    for batch in batches:
        for doc_id, shingles in zip(batch["doc_id"], batch["shingles"]):
            keys = np.frombuffer(shingles.as_py(), dtype=np.int64)
            yield pa.record_batch({"key": keys, "doc_id": pa.repeat(doc_id, len(keys))})


def list_atoms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the binary ``shingles`` column with ``atoms``, a list of the unpacked hashes."""
    for batch in batches:
        atoms = [
            np.frombuffer(shingles.as_py(), dtype=np.int64)
            for shingles in batch["shingles"]
        ]
        yield batch.drop_columns("shingles").append_column(
            "atoms", pa.array(atoms, pa.list_(pa.int64()))
        )


def _compute_intersection_sizes(
    shingles: np.ndarray,
    sizes: np.ndarray,
    left: slice,
    right: slice,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Compute optionally weighted intersection sizes between two slices of sets by multiplying incidence matrices."""
    order = np.argsort(shingles, kind="stable")
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    row_idx = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    col_idx = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sizes[left]), len(sizes[right])), dtype=np.int64)
    for col_start in range(0, col_idx.max(initial=-1) + 1, MATRIX_COLUMNS):
        start, stop = np.searchsorted(col_idx, [col_start, col_start + MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(sizes), col_idx[stop - 1] - col_start + 1), dtype=np.float32
        )
        incidence[row_idx[start:stop], col_idx[start:stop] - col_start] = 1
        left_matrix = incidence[left]
        if weights is not None:
            left_matrix = (
                left_matrix
                * weights[order[is_run_start & is_shared]][
                    col_start : col_start + MATRIX_COLUMNS
                ]
            )
        intersections += (left_matrix @ incidence[right].T).astype(np.int64)
    return intersections


def _find_similar_pairs(
    percent: int, block: list[dict], other_block: list[dict] | None
) -> tuple[np.ndarray, ...]:
    """Return document IDs, similar pairs as indices into them, and Jaccard scores, within one block or across two."""
    sets = block + (other_block or [])
    sizes = np.array([len(record["shingles"]) // 8 for record in sets])
    left = slice(0, len(block))
    right = slice(len(block) if other_block else 0, None)
    shingles = np.frombuffer(
        b"".join(record["shingles"] for record in sets), dtype=np.uint64
    )
    intersection = _compute_intersection_sizes(shingles, sizes, left, right)
    union = sizes[left, None] + sizes[None, right] - intersection
    is_similar = 100 * intersection >= percent * union
    a, b = np.nonzero(is_similar if other_block else np.triu(is_similar, 1))
    return (
        np.array([record["doc_id"] for record in sets]),
        a,
        b + right.start,
        intersection[a, b] / union[a, b],
    )


def _compare_block_pairs(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for block, other_block in zip(batch["sets"], batch["other_sets"]):
            yield _find_similar_pairs(percent, block.as_py(), other_block.as_py())
        release_memory()


def similar_pairs(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, a, b, similarity in _compare_block_pairs(percent, batches):
        yield pa.record_batch(
            {
                "a": np.minimum(ids[a], ids[b]),
                "b": np.maximum(ids[a], ids[b]),
                "jaccard": similarity,
            }
        )


def _build_spanning_edges(
    ids: np.ndarray, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    roots = ids[label_connected_components(a, b, len(ids))]
    return pa.record_batch({"a": roots[roots != ids], "b": ids[roots != ids]})


def spanning_links(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per set per block pair, preserving the similarity graph's connected components."""
    return (
        _build_spanning_edges(ids, a, b)
        for ids, a, b, _ in _compare_block_pairs(percent, batches)
        if len(a)
    )


def links_by_need(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like ``spanning_links``, but two sets match when the weight of shared ``atoms`` reaches their mean ``need``."""
    for batch in batches:
        for block, other_block in zip(batch["sets"], batch["other_sets"]):
            sets = (
                pa.concat_arrays([block.values, other_block.values])
                if other_block.is_valid
                else block.values
            )
            ids, thresholds, atoms, weights = sets.flatten()
            left = slice(0, len(block))
            right = slice(len(block) if other_block.is_valid else 0, None)
            sizes = atoms.value_lengths().to_numpy()
            thresholds = thresholds.to_numpy()
            intersection = _compute_intersection_sizes(
                atoms.flatten().to_numpy(),
                sizes,
                left,
                right,
                weights.flatten().to_numpy(),
            )
            is_similar = (
                2 * intersection >= thresholds[left, None] + thresholds[None, right]
            )
            a, b = np.nonzero(
                is_similar if other_block.is_valid else np.triu(is_similar, 1)
            )
            if len(a):
                yield _build_spanning_edges(ids.to_numpy(), a, b + right.start)
        release_memory()
