"""Pairwise comparison of blocks of sets. A tile is a pair of blocks, processed entirely within one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

EDGE_SCHEMA = "a bigint, b bigint"


def deduplicate_block_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct unordered (``block``, ``other``) pairs."""
    return pairs.selectExpr(
        "least(block, other) AS block", "greatest(block, other) AS other"
    ).distinct()


def compare(
    tiles: DataFrame,
    blocks: DataFrame,
    kernel: Callable,
    within: bool,
    schema: str = EDGE_SCHEMA,
) -> DataFrame:
    """Apply ``kernel`` to each pair of distinct blocks in ``tiles`` and, if ``within`` is set, within each block."""
    other_blocks = blocks.selectExpr("block AS other", "sets AS other_sets")
    # Force sort-merge joins: block rows are large, so a broadcast or hash join based on size estimates is unsafe.
    kernel_input = (
        tiles.join(blocks.hint("merge"), "block")
        .join(other_blocks.hint("merge"), "other")
        .select("sets", "other_sets")
    )
    if within:
        kernel_input = kernel_input.unionByName(
            blocks.filter("size(sets) > 1").select("sets"), allowMissingColumns=True
        )
    return kernel_input.mapInArrow(kernel, schema)
