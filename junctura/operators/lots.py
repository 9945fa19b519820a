"""Spatial bucketing and bucket-local lookups for rows with a position.

Nearby rows repeat the same few street names, positions and labels, so co-locating them improves shuffle and file
compression. Lookup results are sent to each bucket once, which avoids reshuffling the rows for every join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.functions.geometry import z_order
from junctura.functions.sql import exprs, literal
from junctura.operators.ordering import CELL_FT
from junctura.sources.parquet import ROWS_PER_LOT, get_bucket_count
from junctura.sources.scratch import materialize_with_metrics

_MIN_ROWS_PER_TASK = 10_000
# A cell spans 16 by 16 Z-order positions, and a tile spans 32 by 32 cells.
_SPOT_BITS, _CELL_BITS, _SHARE_BITS = 8, 10, 22


class Grid(NamedTuple):
    """A spatial grid defined by two coordinate columns and a cell side length in the same unit."""

    x: str = "x"
    y: str = "y"
    side: float = CELL_FT

    def spot(self) -> str:
        """Return SQL for the Z-order key, which is -1 for rows without a position."""
        resolution = literal(self.side / 2 ** (_SPOT_BITS // 2))
        return f"coalesce({z_order(f'floor({self.x} / {resolution})', f'floor({self.y} / {resolution})')}, -1)"

    def cell(self) -> str:
        return f"shiftright({self.spot()}, {_SPOT_BITS})"

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort rows by Z-order key within each partition."""
        return (
            df.selectExpr("*", f"{self.spot()} AS _spot")
            .sortWithinPartitions("_spot", self.x)
            .drop("_spot")
        )


class Lookup(NamedTuple):
    """A keyed lookup: ``find`` adds the ``values`` columns to rows with ``key`` columns and may drop unmatched rows.

    ``uses`` maps each output column prefix to the input columns that hold the lookup key.
    """

    key: Sequence[str]
    values: Sequence[str]
    find: Callable[[DataFrame], DataFrame]
    uses: Mapping[str, Sequence[str]]


def with_spatial_buckets(
    stored_df: DataFrame, salt_columns: Sequence[str], grid: Grid = Grid()
) -> tuple[DataFrame, int]:
    """Add the bucket ID ``_lot``, ascending in Z-order, and also return the number of tasks the buckets need.

    Each tile is one bucket. Oversized tiles are split into cells, and oversized cells are salted by ``salt_columns``.
    """
    cell_counts = stored_df.groupBy(*exprs(f"{grid.cell()} AS _cell")).count()
    cell_counts, metrics = materialize_with_metrics(
        cell_counts, "coalesce(sum(count), 0) AS n"
    )
    min_tasks = min(
        stored_df.sparkSession.sparkContext.defaultParallelism,
        metrics["n"] // _MIN_ROWS_PER_TASK,
    )
    n_tasks = max(min_tasks, metrics["n"] // ROWS_PER_LOT + 1)
    tile_sql = f"_cell & {-1 << _CELL_BITS} AS _tile"

    df = stored_df.selectExpr("*", f"{grid.cell()} AS _cell", tile_sql)
    bucket_sql = f"shiftleft(_tile, {_SHARE_BITS})"
    if metrics["n"] > ROWS_PER_LOT:
        # Each row in these two tables represents more than a full bucket, so they are small enough to broadcast.
        oversized_tiles = (
            cell_counts.groupBy(*exprs(tile_sql))
            .agg(*exprs(f"sum(count) > {ROWS_PER_LOT} AS _is_cut"))
            .filter("_is_cut")
        )
        oversized_cells = cell_counts.selectExpr(
            "_cell", f"ceil(count / {ROWS_PER_LOT}) AS _n_shares"
        ).filter("_n_shares > 1")
        df = df.join(F.broadcast(oversized_tiles), "_tile", "left").join(
            F.broadcast(oversized_cells), "_cell", "left"
        )
        salt_sql = f"IF(_n_shares > 1, pmod(xxhash64({', '.join(salt_columns)}), _n_shares), 0)"
        bucket_sql = f"shiftleft(IF(_is_cut, _cell, _tile), {_SHARE_BITS}) + {salt_sql}"
    return (
        df.selectExpr(
            *(f"`{name}`" for name in stored_df.columns), f"{bucket_sql} AS _lot"
        ),
        n_tasks,
    )


def _resolve_bucket_keys(df: DataFrame, lookup: Lookup, name: str) -> DataFrame:
    """Look up each bucket's distinct keys, returning the key in every use's columns and the values as struct ``name``."""
    key_column_groups = lookup.uses.values()
    keys_sql = f"stack({len(key_column_groups)}, {', '.join(chain(*key_column_groups))}) AS ({', '.join(lookup.key)})"
    return lookup.find(df.selectExpr("_lot", keys_sql).distinct()).selectExpr(
        "_lot",
        *(
            f"{key_column} AS {column}"
            for group in key_column_groups
            for key_column, column in zip(lookup.key, group)
        ),
        f"struct({', '.join(lookup.values)}) AS {name}",
    )


def apply_lookups(stored_df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Set the value columns of all lookups on rows with ``x`` and ``y``, NULL if unmatched, keeping every row once.

    Input that is already bucketed is not shuffled. Any other input is shuffled once, range-partitioned by Z-order.
    Each output partition is sorted in Z-order.
    """
    lookups_by_name = {f"_answer_{i}": lookup for i, lookup in enumerate(lookups)}
    uses = [
        (name, prefix, key_columns)
        for name, lookup in lookups_by_name.items()
        for prefix, key_columns in lookup.uses.items()
    ]
    value_paths = {
        prefix + value: f"{name}_{prefix}.{value}"
        for name, prefix, _ in uses
        for value in lookups_by_name[name].values
    }
    stored_df, union_by_name = stored_df.drop(*value_paths), partial(
        DataFrame.unionByName, allowMissingColumns=True
    )
    input_columns = {
        f"`{name}`": dtype for name, dtype in stored_df.dtypes if name != "_lot"
    }

    def resolve_lookups(df: DataFrame) -> DataFrame:
        return reduce(
            union_by_name,
            (
                _resolve_bucket_keys(df, lookup, name)
                for name, lookup in lookups_by_name.items()
            ),
        )

    if n_buckets := get_bucket_count(stored_df):
        combined = union_by_name(
            stored_df, resolve_lookups(stored_df).repartition(n_buckets, "_lot")
        )
    else:
        bucketed, n_tasks = with_spatial_buckets(
            stored_df,
            [name for name, dtype in input_columns.items() if "map<" not in dtype],
        )
        combined = union_by_name(
            bucketed, resolve_lookups(bucketed)
        ).repartitionByRange(n_tasks, "_lot")
    window_exprs = (
        f"first({name}, true) OVER (PARTITION BY _lot, {', '.join(key_columns)}) AS {name}_{prefix}"
        for name, prefix, key_columns in uses
    )
    return Grid().sort(
        combined.selectExpr("*", *window_exprs)
        .filter(" AND ".join(f"{name} IS NULL" for name in lookups_by_name))
        .selectExpr(
            *input_columns, *(f"{path} AS {name}" for name, path in value_paths.items())
        )
    )
