"""Compute MinHash sketches of shingle sets as half keys, which are combined into LSH table keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from junctura.kernels.batches import build_list_array
from junctura.llm.kernels.shingles import summarize_sets, build_shingle_sets
from junctura.llm.kernels.text import mix64, salt, split_batches


def compute_half_keys(
    shingles: np.ndarray, starts: np.ndarray, n_halves: int, half_size: int, seed: int
) -> np.ndarray:
    """Return one row of ``n_halves`` keys per set, each a hash of ``half_size`` MinHash values.

    ``starts`` gives the offset of each set in ``shingles``. Sets must be non-empty.
    """
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    coefficients = mix64(
        salt(np.arange(n_halves * half_size)) + salt(np.array([seed]))
    ).view(np.uint32)
    half_keys = np.repeat(salt(np.arange(n_halves))[:, None], len(starts), axis=1)
    for i, (multiplier, increment) in enumerate(coefficients.reshape(-1, 2)):
        np.multiply(values, multiplier | np.uint32(1), out=permuted)
        permuted += increment
        half_keys[i // half_size] = mix64(
            half_keys[i // half_size] + np.minimum.reduceat(permuted, starts)
        )
    return half_keys.T.view(np.int64)


def sketch_sets(
    width: int,
    n_halves: int,
    half_size: int,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle set summary with its half keys in ``halves``. Empty sets have no half keys."""
    for docs in split_batches(batches):
        shingles, offsets = build_shingle_sets(docs["text"], width)
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        half_keys = compute_half_keys(
            shingles, offsets[non_empty_idx], n_halves, half_size, seed
        )
        half_key_lists = build_list_array(
            np.repeat(non_empty_idx, n_halves), len(docs), pa.array(half_keys.ravel())
        )
        yield summarize_sets(docs["doc_id"], shingles, offsets).append_column(
            "halves", half_key_lists
        )


def list_halves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``halves`` into one (``key``, ``set_id``) row per half key."""
    for sets in batches:
        set_ids = np.repeat(
            sets["set_id"].to_numpy(), pc.list_value_length(sets["halves"]).to_numpy()
        )
        yield pa.record_batch({"key": sets["halves"].flatten(), "set_id": set_ids})
