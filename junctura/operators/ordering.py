"""Sorting, window and row-numbering operations that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from junctura.functions.geometry import z_order
from junctura.functions.sql import exprs, literal
from junctura.sources.scratch import materialize

# Groups are split into chunks of this many consecutive sort key values. With a 32-bit sort key that is unique within
# its group, both a single chunk and the list of a group's chunks fit in one task.
CHUNK_SIZE = 16384
CELL_FT = 1000.0

ColumnGroups = Sequence[Sequence[str]]


def _repartition_by_chunk(
    df: DataFrame, group_key: str, order_by: str, chunk_size: int
) -> DataFrame:
    # Repartition on both columns, or a window would reuse an earlier join's partitioning on the group key alone.
    return df.selectExpr(
        "*", f"floor({order_by} / {chunk_size}) AS _stretch"
    ).repartition(group_key, "_stretch")


def sort_within_groups(df: DataFrame, group_key: str, order_by: str) -> DataFrame:
    """Co-locate and sort each group's rows for writing, splitting very large groups into chunks."""
    return (
        _repartition_by_chunk(df, group_key, order_by, CHUNK_SIZE)
        .sortWithinPartitions(group_key, order_by)
        .drop("_stretch")
    )


def with_previous(
    df: DataFrame,
    group_key: str,
    order_by: str,
    value: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add ``previous``, the non-null ``value`` of the preceding row in the group; NULL for a group's first row.

    The lag is computed per chunk. Only the first and last row of each chunk go through a window over the whole group.
    """
    chunk_window = f"OVER (PARTITION BY {group_key}, _stretch ORDER BY {order_by})"
    lagged = _repartition_by_chunk(df, group_key, order_by, chunk_size).selectExpr(
        "* EXCEPT (_stretch)",
        f"lag({value}) {chunk_window} AS previous",
        f"lead({order_by}) {chunk_window} IS NULL AS _closes",
    )
    chunk_first_rows = (
        lagged.filter("previous IS NULL OR _closes")
        .selectExpr(
            "*",
            f"lag({value}) OVER (PARTITION BY {group_key} ORDER BY {order_by}) AS _across",
        )
        .filter("previous IS NULL")
        .selectExpr("* EXCEPT (previous, _closes, _across)", "_across AS previous")
    )
    return lagged.filter("previous IS NOT NULL").drop("_closes").union(chunk_first_rows)


def with_running_total(
    df: DataFrame,
    group_key: str,
    order_by: str,
    value: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value`` within the group, including the current row."""
    df = _repartition_by_chunk(df, group_key, order_by, chunk_size)
    chunk_offsets = (
        df.groupBy(group_key, "_stretch")
        .agg(*exprs(f"sum({value}) AS total"))
        .selectExpr(
            group_key,
            "_stretch",
            f"sum(total) OVER (PARTITION BY {group_key} ORDER BY _stretch) - total AS _carried",
        )
        .filter("_carried != 0")
    )
    chunk_running_total = f"sum({value}) OVER (PARTITION BY {group_key}, _stretch ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return df.join(chunk_offsets, [group_key, "_stretch"], "left").selectExpr(
        "* EXCEPT (_stretch, _carried)",
        f"coalesce(_carried, 0) + {chunk_running_total} AS running_total",
    )


def _repartition_by_range(
    df: DataFrame, order_by: Sequence[str], column_groups: ColumnGroups
) -> DataFrame:
    """Range-partition by ``order_by``. Each of the ``column_groups`` lists columns whose values tend to repeat together.

    Each group is shuffled as a single struct, so repeated values have identical bytes and compress as a unit.
    """
    field_paths = {
        column: f"_pack_{i}.{column}"
        for i, group in enumerate(column_groups)
        for column in group
    }
    struct_exprs = (
        f"struct({', '.join(group)}) AS _pack_{i}"
        for i, group in enumerate(column_groups)
    )
    partitioned = (
        df.selectExpr("*", *struct_exprs)
        .drop(*field_paths)
        .repartitionByRange(*(field_paths.get(name, name) for name in order_by))
    )
    return partitioned.select(
        *(field_paths.get(column, f"`{column}`") for column in df.columns)
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    after: int = 0,
    column_groups: ColumnGroups = (),
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers from ``after + 1`` in a total order, and also return the last number.

    Range partitions are sorted and counted in parallel. They are materialized first, so a task retry cannot produce
    range boundaries that differ from those that were counted.
    """
    sorted_df = _repartition_by_range(df, order_by, column_groups).sortWithinPartitions(
        *order_by
    )
    # The ID holds the partition ID in its upper bits and the position within the partition in its lower 33 bits.
    indexed = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    partition_sql = "CAST(shiftright(_place, 33) AS int)"
    position_sql = f"(_place & {(1 << 33) - 1})"
    partition_sizes = dict(indexed.groupBy(*exprs(partition_sql)).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(p, 0)
                for p in range(max(partition_sizes, default=0) + 1)
            ),
            initial=after,
        )
    )
    numbered = indexed.selectExpr(
        "* EXCEPT (_place)",
        f"{literal(offsets)}[{partition_sql}] + {position_sql} + 1 AS {output_column}",
    )
    return numbered, offsets[-1]


def with_cells(points: DataFrame, cell_ft: float = CELL_FT) -> DataFrame:
    """Set ``cell_x``, ``cell_y`` and their Z-order key ``z_key``, all NULL for rows without a position."""
    cells = points.drop("cell_x", "cell_y", "z_key").selectExpr(
        "*",
        f"floor(x / {literal(cell_ft)}) AS cell_x",
        f"floor(y / {literal(cell_ft)}) AS cell_y",
    )
    return cells.selectExpr("*", f"{z_order('cell_x', 'cell_y')} AS z_key")


def cluster_spatially(
    points: DataFrame,
    secondary_keys: Sequence[str],
    cell_ft: float = CELL_FT,
    skip_repartition: bool = False,
) -> DataFrame:
    """Cluster rows by Z-order key. ``secondary_keys`` allow an oversized cell to be split across several files.

    ``skip_repartition`` sorts within the existing partitions, for input that is already spatially partitioned.
    """
    cells = with_cells(points, cell_ft)
    order_by = ["z_key", *secondary_keys]
    return (
        cells if skip_repartition else cells.repartitionByRange(*order_by)
    ).sortWithinPartitions(*order_by)
