"""Find entries with a duplicate hash ``key``. The other columns identify each entry and define its sort order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from junctura.kernels.batches import columns_to_numpy, build_list_array, mark_run_starts
from junctura.llm.kernels.text import coalesce_batches

# Target size of a coalesced batch, roughly 250,000 entries.
PILE_BYTES = 4 << 20


def _split_first_two_per_key(
    entries: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate entries and split them into the two smallest per key (adjacent and sorted) and the remainder."""
    (keys,) = columns_to_numpy(entries, "key")
    sorted_keys = np.sort(keys)
    # Sorting full rows is slow, so only sort those that share a 24-bit prefix with a duplicate key.
    prefix_bitmap = np.zeros(1 << 24, dtype=bool)
    prefix_bitmap[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40] = True
    is_candidate = prefix_bitmap[keys >> 40]
    candidates = entries.filter(is_candidate).sort_by(
        [(name, "ascending") for name in entries.schema.names]
    )
    candidates = candidates.filter(
        mark_run_starts(*columns_to_numpy(candidates, *candidates.schema.names))
    )
    (keys,) = columns_to_numpy(candidates, "key")
    is_remainder = np.zeros(len(keys), dtype=bool)
    is_remainder[2:] = keys[2:] == keys[:-2]
    return pa.concat_batches(
        [entries.filter(~is_candidate), candidates.filter(~is_remainder)]
    ), candidates.filter(is_remainder)


def _pack_by_bucket(
    entries: pa.RecordBatch, bucket: np.ndarray, settled: bool
) -> pa.RecordBatch:
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    is_bucket_start = mark_run_starts(bucket[order])
    row_idx = np.cumsum(is_bucket_start) - 1
    n_rows = is_bucket_start.sum()
    list_columns = {
        name: build_list_array(row_idx, n_rows, entries[name].take(order))
        for name in entries.schema.names
    }
    return pa.record_batch(
        {
            "bucket": bucket[order][is_bucket_start],
            "settled": np.full(n_rows, settled),
            **list_columns,
        }
    )


def _unpack_entries(parcels: pa.RecordBatch) -> pa.RecordBatch:
    payload = parcels.drop_columns(["bucket", "settled"])
    return pa.record_batch(
        [column.flatten() for column in payload.columns], payload.schema.names
    )


def deal(
    make_entries: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    n_buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition entries into buckets and pack them into list columns.

    Entries after the first two per key are already known to have a duplicate key, so they can go to any bucket.
    """
    for batch in coalesce_batches(make_entries(batches), PILE_BYTES):
        first_two, remainder = _split_first_two_per_key(batch)
        yield _pack_by_bucket(
            first_two, (first_two["key"].to_numpy() >> 8) % n_buckets, False
        )
        yield _pack_by_bucket(
            remainder,
            (remainder["key"].to_numpy() + np.arange(len(remainder))) % n_buckets,
            True,
        )


def _with_is_first(entries: pa.RecordBatch, is_first: bool) -> pa.RecordBatch:
    return entries.append_column("is_first", pa.array(np.full(len(entries), is_first)))


def keep_shared(
    group: tuple[pa.Scalar, ...], parcels: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's entries with duplicate keys, buffering at most two entries per key between batches."""
    first_two = None
    for batch in coalesce_batches(map(_unpack_entries, parcels), PILE_BYTES):
        if not group[1].as_py():
            first_two, batch = _split_first_two_per_key(
                batch if first_two is None else pa.concat_batches([first_two, batch])
            )
        yield _with_is_first(batch, False)
    if first_two is not None:
        second_idx = np.flatnonzero(
            ~mark_run_starts(*columns_to_numpy(first_two, "key"))
        )
        yield _with_is_first(first_two.take(second_idx - 1), True)
        yield _with_is_first(first_two.take(second_idx), False)
