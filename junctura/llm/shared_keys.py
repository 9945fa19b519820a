"""Prefilter for self-joins on hash keys: drop the keys that occur only once, which are the vast majority."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from junctura.functions.sql import to_ddl
from junctura.llm.kernels.shared_keys import deal, keep_shared

ENTRIES_PER_BUCKET = 500_000
BUCKETS_PER_PARTITION = 4


def find_shared_key_entries(
    df: DataFrame,
    make_entries: Callable,
    id_schema: Mapping[str, str],
    n_expected: float,
) -> DataFrame:
    """Return ``key``, the ``id_schema`` columns and ``is_first`` for entries whose key is shared by multiple ids.

    ``make_entries`` maps Arrow batches of ``df`` to batches of entries, about ``n_expected`` in total. ``is_first``
    marks the smallest id for each key. Duplicate entries count once, but may be returned more than once.

    Entries are shuffled as one array per bucket and column. At most two entries per key from each buffered batch
    go to that key's hash bucket, so even a hot key present in a third of the corpus causes no task skew.
    """
    # Bucket assignment depends on row order, so sort to keep task retries deterministic.
    df = df.sortWithinPartitions("doc_id")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        BUCKETS_PER_PARTITION * n_partitions, round(n_expected / ENTRIES_PER_BUCKET)
    )
    entry_schema = {"key": "bigint", **id_schema}
    packed_schema = to_ddl(
        {"bucket": "bigint", "settled": "boolean"}
        | {name: f"array<{data_type}>" for name, data_type in entry_schema.items()}
    )
    packed_entries = df.mapInArrow(
        partial(deal, make_entries, n_buckets), packed_schema
    )
    # An explicit count stops AQE from coalescing partitions, since packed rows appear smaller than they are.
    buckets = packed_entries.repartition(
        n_buckets // BUCKETS_PER_PARTITION, "bucket"
    ).groupBy("bucket", "settled")
    return buckets.applyInArrow(
        keep_shared, to_ddl(entry_schema | {"is_first": "boolean"})
    )
