"""Compute PartEnum signatures for shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from junctura.kernels.batches import expand_ranges
from junctura.llm.kernels.shingles import compute_set_ids, build_shingle_sets
from junctura.llm.kernels.text import (
    SMALL_SLICE_BYTES,
    lengths_to_offsets,
    mix64,
    sum_hashes_by_run,
    salt,
    split_batches,
)

# The low bits of a signature store its size band index.
BAND_MASK = 31
N_PARTS = 3
PART_SUBSETS = tuple(combinations(range(N_PARTS), N_PARTS - 1))


class PartEnumScheme:
    """PartEnum (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006) for one threshold.

    Two sets are compared in the size band of the larger one. Each band partitions the shingle hash range into
    ``groups`` of three parts, and each pair of parts in a group produces a signature. A shingle present in only one
    set invalidates two signatures in its group, and a second one can invalidate the third. There are enough groups
    for similar sets to share ``spare`` + 1 signatures, so each set can drop its ``spare`` most common signatures
    and still share one with every similar set.
    """

    def __init__(self, threshold_percent: int) -> None:
        self.percent = threshold_percent
        upper_bounds = [8]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(upper_bounds[-1] * max(2, -(-100 // threshold_percent)))
        self.tops = np.array(upper_bounds)
        distances = self.max_differences(self.tops, self.tops)
        self.groups = 2 * distances // 3 + 2
        self.spare = (
            len(PART_SUBSETS) * self.groups - self.spoilt(distances, self.groups) - 1
        )

    def max_differences(self, size: np.ndarray, max_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance from a set of ``size`` to a similar set no larger than ``max_size``."""
        other_size = np.minimum(max_size, 100 * size // self.percent)
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    @staticmethod
    def spoilt(distances: np.ndarray, n_groups: np.ndarray) -> np.ndarray:
        return distances + np.minimum(distances, n_groups)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (set index, band) pairs: each non-empty set's band, plus the next if it could hold a similar set."""
        band = np.searchsorted(self.tops, sizes)
        non_empty_idx = np.flatnonzero(sizes)
        next_band_sets = np.flatnonzero(
            100 * sizes >= self.percent * (self.tops[band] + 1)
        )
        return np.concatenate([non_empty_idx, next_band_sets]), np.concatenate(
            [band[non_empty_idx], band[next_band_sets] + 1]
        )

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (set index, signature) pairs, preferring signatures that cover the most shingles.

        Each set gets only as many signatures as are needed to guarantee that similar sets share one.
        """
        sizes = np.diff(offsets)
        set_idx, band = self.bands(sizes)
        n_parts = N_PARTS * self.groups[band]
        part_offsets = lengths_to_offsets(n_parts)
        entry_idx, shingle_idx = expand_ranges(offsets[set_idx], offsets[set_idx + 1])
        hashes = shingles[shingle_idx]
        # Sets are sorted and parts are hash ranges, so the shingles of each part are contiguous.
        part_idx = part_offsets[entry_idx] + (
            (hashes >> np.uint64(33)).astype(np.int64) * n_parts[entry_idx] >> 31
        )
        counts = np.bincount(part_idx, minlength=part_offsets[-1])

        def sum_by_subset(values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [values[a::N_PARTS] + values[b::N_PARTS] for a, b in PART_SUBSETS]
            ).ravel()

        entry_idx, subset_idx = expand_ranges(np.zeros_like(n_parts), n_parts)
        max_rank = (
            self.spoilt(
                self.max_differences(sizes[set_idx], self.tops[band]), self.groups[band]
            )
            + self.spare[band]
        )
        ranked = np.sort(
            entry_idx << 40
            | (255 - np.minimum(sum_by_subset(counts), 255)) << 32
            | subset_idx
        )
        selected = ranked[subset_idx <= max_rank[entry_idx]]
        entry_idx = selected >> 40
        subset_idx = selected & 0xFFFFFFFF
        subset_hashes = sum_by_subset(
            sum_hashes_by_run(hashes, lengths_to_offsets(counts))
        )[part_offsets[entry_idx] + subset_idx]
        return (
            set_idx[entry_idx],
            mix64(subset_hashes + salt(subset_idx)).view(np.int64) & ~BAND_MASK
            | band[entry_idx],
        )


def sign_sets(
    width: int, scheme: PartEnumScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, SMALL_SLICE_BYTES):
        shingles, offsets = build_shingle_sets(docs["text"], width)
        set_idx, signatures = scheme.signatures(shingles, offsets)
        yield pa.record_batch(
            {"key": signatures, "set_id": compute_set_ids(shingles, offsets)[set_idx]}
        )
