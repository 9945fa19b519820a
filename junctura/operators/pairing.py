"""Generate the ordered street name pairs at each junction. The pair count is quadratic in the number of names.

At a large junction, names are grouped by the set of ways that can supply them as ``street_2``. The group id, ``kin``,
is a 64-bit hash of those ways' name lists. Names in the same group never pair, and names in different groups pair in
at least one order. The cost therefore scales with the number of pairs, even when one way has thousands of names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from junctura.functions.projection import STATE_PLANE
from junctura.functions.sql import exprs
from junctura.operators.lots import Grid, with_spatial_buckets
from junctura.operators.skew import join_spread
from junctura.session import run_concurrently
from junctura.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A junction is large if its ways have more names than this in total. Its names are split into blocks of about this size.
NAMES_PER_BLOCK = 256
TILES_PER_TASK = 64
_TILE_KEY = ("block_1", "block_2")
_POSITION_AGGS = ("first(lon) AS lon", "first(lat) AS lat")
# Cells of about a thousand feet.
_GRID = Grid("lon", "lat", 0.003)


def _pair_small_junctions(ways: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build pairs from one aggregated row per junction.

    The single shuffle co-locates nearby junctions, which share names.
    """
    bucketed, n_tasks = with_spatial_buckets(
        ways.select(*key, "lon", "lat", "names", "has_null_name"), key, _GRID
    )
    junctions = (
        bucketed.repartitionByRange(n_tasks, "_lot")
        .groupBy("_lot", *key)
        .agg(
            *exprs(
                *_POSITION_AGGS, "collect_set(struct(names, has_null_name)) AS lists"
            )
        )
    )
    return (
        STATE_PLANE.project(_GRID.sort(junctions.filter("size(lists) > 1")))
        .selectExpr(
            "_lot",
            *key,
            "x",
            "y",
            "lists",
            "array_distinct(flatten(lists.names)) AS present",
        )
        .selectExpr("* EXCEPT (lists)", "inline(lists)")
        .filter("NOT has_null_name")
        .selectExpr(
            "_lot",
            *key,
            "explode(array_except(present, names)) AS street_1",
            "names",
            "x",
            "y",
        )
        .selectExpr("_lot", *key, "street_1", "explode(names) AS street_2", "x", "y")
        .distinct()
        .drop("_lot")
    )


def _explode_name_lists(ways: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode each distinct name list at a junction. ``list_id`` is NULL if the list cannot supply ``street_2``."""
    name_lists = ways.groupBy(*key, "names", "has_null_name").agg(
        *exprs(*_POSITION_AGGS)
    )
    lists_with_ids = name_lists.selectExpr(
        "*",
        "IF(has_null_name, NULL, xxhash64(names)) AS list_id",
        "size(names) AS list_size",
    )
    return materialize(lists_with_ids).selectExpr(
        *key, "lon", "lat", "list_id", "list_size", "explode(names) AS name"
    )


def _find_cooccurring_groups(
    list_entries: DataFrame, names: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``companions`` of each group that can supply ``street_2``.

    These are the groups, itself included, that occur in all of its lists. A ``street_2`` pairs with every name outside
    those groups, so no duplicate pairs are generated. Candidates come only from the group's shortest list; longer
    lists are only used for lookups.
    """
    group_key = [*key, "kin"]
    list_key = [*key, "list_id"]
    entries_with_group = join_spread(
        list_entries.filter("list_id IS NOT NULL"),
        names.select(*group_key, "name"),
        [*key, "name"],
    )
    memberships = materialize(
        entries_with_group.select(*list_key, "list_size", "kin").distinct()
    )
    list_aggs = exprs(
        "count(*) AS n_lists", "min(struct(list_size, list_id)).list_id AS list_id"
    )
    shortest_lists = (
        memberships.groupBy(group_key)
        .agg(*list_aggs)
        .repartition(_get_shuffle_partitions(names), *group_key)
    )
    other_groups = memberships.selectExpr(*list_key, "kin AS other")
    candidates = join_spread(shortest_lists, other_groups, list_key).drop("list_id")
    cooccurrences = join_spread(
        candidates, memberships.select(*group_key, "list_id"), group_key
    ).join(other_groups, [*list_key, "other"])
    in_all_lists = (
        cooccurrences.groupBy(*group_key, "other", "n_lists")
        .count()
        .filter("count = n_lists")
    )
    return in_all_lists.groupBy(group_key).agg(
        *exprs("collect_list(other) AS companions")
    )


def _assign_groups_to_blocks(
    names: DataFrame, key: Sequence[str], names_per_block: int
) -> tuple[DataFrame, int]:
    """Return the block assignment of each group and the total number of tiles.

    A group spans ``n_blocks`` blocks from ``first_block``, each paired with ``n_met`` blocks. A group larger than one
    block gets dedicated blocks, which need not be paired with each other. Small groups share blocks.
    """
    is_large = f"count > {names_per_block}"
    bucket_key = [*key, "is_large", "lot"]
    group_sizes = names.groupBy(*key, "kin").count()
    groups = group_sizes.selectExpr(
        "*", f"{is_large} AS is_large", f"IF({is_large}, kin, 0) AS lot"
    )
    junction_window = f"PARTITION BY {', '.join(key)}"
    buckets = (
        groups.groupBy(bucket_key)
        .agg(*exprs(f"ceil(sum(count) / {names_per_block}) AS n_blocks"))
        .selectExpr(
            "*",
            f"sum(n_blocks) OVER ({junction_window} ORDER BY is_large, lot) - n_blocks AS first_block",
        )
        .selectExpr("*", f"sum(n_blocks) OVER ({junction_window}) AS all_blocks")
        .selectExpr("*", "all_blocks - IF(is_large, n_blocks, 0) AS n_met")
    )
    buckets, metrics = materialize_with_metrics(
        buckets.filter("n_met > 0"), "coalesce(sum(n_blocks * n_met), 0) AS tiles"
    )
    return join_spread(groups, buckets, bucket_key), metrics["tiles"]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_names_to_tiles(
    ways: DataFrame, key: Sequence[str], names_per_block: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the ``street_1`` and ``street_2`` names of every tile (pair of blocks), and the number of tasks needed.

    Names are repartitioned across those tasks before replication, so each task writes an equal share of the replicas.
    """
    list_entries = _explode_name_lists(ways, key)
    group_key = [*key, "kin"]
    names = materialize(
        list_entries.groupBy(*key, "name").agg(
            *exprs(*_POSITION_AGGS, "coalesce(bit_xor(list_id), 0) AS kin")
        )
    )
    (blocks, n_tiles), cooccurring_groups = run_concurrently(
        ways.sparkSession,
        lambda: _assign_groups_to_blocks(names, key, names_per_block),
        lambda: materialize(_find_cooccurring_groups(list_entries, names, key)),
    )
    n_tasks = max(
        1, min(n_tiles, max(_get_shuffle_partitions(ways), n_tiles // TILES_PER_TASK))
    )
    names_with_blocks = materialize(join_spread(names, blocks, group_key))

    def replicate_to_tiles(
        df: DataFrame, own_block_col: str, other_block_col: str, *columns: str
    ) -> DataFrame:
        own_block = "first_block + pmod(xxhash64(name), n_blocks)"
        other_block = "(first_block + n_blocks + step) % all_blocks"
        replicated = df.repartition(n_tasks, *key, "name").selectExpr(
            "*", "explode(sequence(0, n_met - 1)) AS step"
        )
        return replicated.selectExpr(
            *key,
            f"{own_block} AS {own_block_col}",
            f"{other_block} AS {other_block_col}",
            *columns,
        )

    left = replicate_to_tiles(
        names_with_blocks, "block_1", "block_2", "name AS street_1", "kin"
    )
    right_names = STATE_PLANE.project(
        join_spread(names_with_blocks, cooccurring_groups, group_key)
    )
    return (
        left,
        replicate_to_tiles(
            right_names,
            "block_2",
            "block_1",
            "name AS street_2",
            "companions",
            "x",
            "y",
        ),
        n_tasks,
    )


def _pair_large_junctions(
    ways: DataFrame, key: Sequence[str], names_per_block: int
) -> DataFrame:
    *sides, n_tasks = assign_names_to_tiles(ways, key, names_per_block)
    # Tiles are small but expand into many pairs, so they must not be coalesced into one task or broadcast.
    left, right = (
        side.repartition(n_tasks, *key, *_TILE_KEY).hint("merge") for side in sides
    )
    pairs = left.join(right, [*key, *_TILE_KEY]).filter(
        "NOT array_contains(companions, kin)"
    )
    return pairs.select(*key, "street_1", "street_2", "x", "y")


def build_street_pairs(
    ways: DataFrame,
    key: Sequence[str] = ("xstr_id",),
    names_per_block: int = NAMES_PER_BLOCK,
) -> DataFrame:
    """Build the ordered pairs ``street_1, street_2`` and their position ``x, y`` from the ways at each junction ``key``.

    Every name at a junction is paired with each name of any way that does not also have it, so a street that is only
    split produces no pairs. A way with a NULL name never supplies ``street_2``.

    The names of a large junction are never collected into one row; they are paired with a block join instead. The same
    applies to a junction whose rows have inconsistent positions, since spatial bucketing would not co-locate them.
    """
    needs_block_join = (
        f"sum(size(names)) > {names_per_block} OR min(cell) != max(cell) AS is_crowded"
    )
    flagged = (
        ways.selectExpr("*", f"{_GRID.cell()} AS cell")
        .groupBy(*key)
        .agg(*exprs(needs_block_join))
    )
    large_keys, n_large = materialize_with_count(
        flagged.filter("is_crowded").select(*key)
    )
    if not n_large:
        return _pair_small_junctions(ways, key)
    small, large = (
        join_spread(ways, large_keys, key, how) for how in ("left_anti", "left_semi")
    )
    return _pair_small_junctions(small, key).union(
        _pair_large_junctions(large, key, names_per_block)
    )
