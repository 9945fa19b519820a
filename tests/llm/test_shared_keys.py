from collections import defaultdict
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from junctura.llm.kernels import shared_keys


def _group_into_buckets(entries):
    batches = [
        pa.record_batch({"key": [key], "holder": [holder]}) for key, holder in entries
    ]
    buckets = defaultdict(list)
    for packed_batch in shared_keys.deal(iter, 3, batches):
        for i in range(len(packed_batch)):
            buckets[packed_batch["bucket"][i], packed_batch["settled"][i]].append(
                packed_batch.slice(i, 1)
            )
    return buckets


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.tuples(st.integers(-6, 6).map(lambda n: n * 300), st.integers(0, 5)),
        max_size=40,
    )
)
def test_finds_shared_keys_across_buffer_flushes(entries):
    with patch.object(shared_keys, "PILE_BYTES", 7 * 16):
        shared_batches = [
            batch
            for bucket in _group_into_buckets(entries).items()
            for batch in shared_keys.keep_shared(*bucket)
        ]
    holders_by_key = {
        key: {holder for other_key, holder in entries if other_key == key}
        for key, _ in entries
    }
    expected = {
        (key, holder, holder == min(holders_by_key[key]))
        for key, holder in entries
        if len(holders_by_key[key]) > 1
    }
    assert {
        tuple(row.values()) for batch in shared_batches for row in batch.to_pylist()
    } == expected


def test_hot_key_is_distributed_across_all_buckets():
    sizes = [
        len(batches[0]["key"].flatten())
        for batches in _group_into_buckets([(5, n) for n in range(302)]).values()
    ]
    assert sorted(sizes) == [2, 100, 100, 100]
