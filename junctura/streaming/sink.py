"""Exactly-once streaming sink for a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from junctura.functions.sql import to_ddl
from junctura.session import run_concurrently
from junctura.sources.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from junctura.sources.warehouse import Transaction, Warehouse

# Readers have this many micro-batches to finish reading a version before a running stream expires it.
RETAINED_COMMITS = 10


def commit_each_batch(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` on each micro-batch's new rows in a single transaction.

    The ``key_cols`` of every processed row are written to ``<name>_keys`` in the same commit. Deduplicating against
    that table handles both arbitrarily late duplicates and batches that Spark replays after a restart. The stream
    itself is stateless. The caller sets the trigger and starts the writer.
    """
    key_cols, keys_table = list(key_cols), f"{name}_keys"
    warehouse.declare(keys_table, to_ddl(dict(stream_df.select(*key_cols).dtypes)))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            staged_df, key_range = materialize_with_metrics(
                batch_df, f"min({key_cols[0]}) AS low", f"max({key_cols[0]}) AS high"
            )
            if key_range["low"] is None:
                return
            # Re-read in the warehouse session: the streaming session disables AQE, and with it skew handling.
            input_df = warehouse.spark.read.schema(staged_df.schema).parquet(
                *map(unquote, staged_df.inputFiles())
            )
            # The range filter lets the scan skip files outside this batch's key range.
            seen_keys_df = warehouse.read(keys_table).filter(
                f"{key_cols[0]} BETWEEN {key_range['low']} AND {key_range['high']}"
            )
            new_df, n_new = materialize_with_count(
                input_df.dropDuplicates(key_cols).join(
                    seen_keys_df, key_cols, "left_anti"
                )
            )
            if n_new:
                with warehouse.commit(batch=batch_id) as txn:
                    new_keys_df = new_df.select(*key_cols).sortWithinPartitions(
                        *key_cols
                    )
                    run_concurrently(
                        warehouse.spark,
                        lambda: process_batch(new_df, txn),
                        lambda: txn.append(keys_table, new_keys_df),
                    )
                warehouse.expire_own(RETAINED_COMMITS)

    checkpoint_path = f"{warehouse.location}/_checkpoints/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(commit_batch)


def merge_aggregates(
    updates_df: DataFrame,
    key_col: str,
    combine: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    table: str,
    txn: Transaction,
) -> None:
    """Upsert into an aggregate table. ``combine`` reduces existing and new rows to one row per ``key_col``."""
    existing_df = warehouse.read(table).join(
        updates_df.select(key_col).distinct(), key_col, "left_semi"
    )
    txn.merge(
        table, existing_df.select(key_col), combine(existing_df.unionByName(updates_df))
    )
