"""Similarity linking for skewed groups: sets that share signatures but are mostly dissimilar, e.g. templated pages.

Within a logical *partition* (the ``part`` column), each set is encoded as its difference from the majority: the rare
shingles it contains and the common ones it lacks. Shingles that occur in exactly the same sets are merged into one
*atom* with their combined weight. This encoding preserves distances. Each member has an overlap threshold, ``need``,
such that two members are similar if and only if the weight of their shared atoms is at least the mean of their
thresholds.

Each partition is then split by the rarest atom a pair shares (prefix filtering). A member is assigned only to child
partitions where its more frequent atoms can still meet its threshold, and keeps only those atoms. A child has at most
half of its parent's members, so partitions quickly become small enough to compare. If splitting a partition would
cost more, it is compared block by block instead.

A member row has ``part``, ``doc_id``, its current ``component``, ``need``, ``reach`` (the maximum slack of any match),
``atoms`` and their ``weights`` in descending order of frequency, ``n_atoms`` and the ``total`` weight.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from junctura.functions.sql import exprs
from junctura.llm import tiles
from junctura.llm.corpus import stage, stage_with_metrics
from junctura.llm.kernels import shingles
from junctura.operators.graph import connected_components, build_star_edges
from junctura.operators.skew import join_spread

SETS_PER_BLOCK = 256
ATOMS_PER_BLOCK = 65_536
# Approximate cost of shuffling one member, measured in pairwise comparisons.
SHIPPING_COST = 128

_MEMBER_COLUMNS = ("part", "doc_id", "component", "need", "reach", "n_atoms", "total")
_SUMMARY_COLUMNS = ("size", "n_open", "main", "volume")


def _diff_against_majority(members: DataFrame) -> DataFrame:
    """Encode each member as its difference from the partition's majority, dropping atoms unique to one member."""
    member_atoms = members.selectExpr(
        "part", "doc_id", "inline(arrays_zip(atoms, weights)) AS (atom, weight)"
    )
    merged_atoms = (
        member_atoms.groupBy("part", "atom", "weight")
        .agg(*exprs("count(*) AS n", "bit_xor(xxhash64(doc_id)) AS holders"))
        .filter("n > 1")
        .groupBy("part", "n", "holders")
        .agg(
            *exprs(
                "min(atom) AS atom",
                "collect_list(atom) AS twins",
                "sum(weight) AS weight",
            )
        )
    )
    atom_stats = stage(
        join_spread(merged_atoms, members.groupBy("part").count(), "part").selectExpr(
            "part",
            "atom",
            "twins",
            "weight",
            "least(n, count - n) AS n",
            "2 * n > count AS is_usual",
        )
    )
    # These lists are bounded: the number of majority atoms is at most twice the average atom count per member.
    majority_aggs = exprs(
        "collect_list(atom) AS usual",
        "flatten(collect_list(twins)) AS twins",
        "sum(weight) AS granted",
    )
    diff_expr = "IF(usual IS NULL, atoms, concat(array_except(atoms, twins), array_except(usual, atoms)))"
    member_cols = ["part", "doc_id", "component", "reach"]
    diffs = join_spread(
        members,
        stage(atom_stats.filter("is_usual").groupBy("part").agg(*majority_aggs)),
        "part",
        "left",
    )
    diffs = diffs.selectExpr(
        *member_cols,
        "need - coalesce(granted, 0) AS need",
        f"explode_outer({diff_expr}) AS atom",
    )
    member_aggs = exprs(
        "sort_array(collect_list(IF(weight IS NULL, NULL, struct(n, atom, weight))), false) AS own",
        "coalesce(sum(weight), 0) AS total",
        "sum(IF(is_usual, weight, 0)) AS lacking",
    )
    output_exprs = (
        "need + 2 * lacking AS need",
        "own.atom AS atoms",
        "own.weight AS weights",
        "size(own) AS n_atoms",
    )
    weighted_diffs = join_spread(diffs, atom_stats, ["part", "atom"], "left")
    return stage(
        weighted_diffs.groupBy(*member_cols, "need")
        .agg(*member_aggs)
        .selectExpr(*member_cols, *output_exprs, "total")
    )


def _link_to_centres(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Connect pairs that are similar without sharing an atom. Return the edges and members with updated components.

    Both members of such a pair are also similar to the centre, the member with the lowest ``need``, so edges to the
    centre are sufficient.
    """
    centres = members.groupBy("part").agg(
        *exprs("min(struct(need, doc_id, component)) AS centre")
    )
    with_centre = join_spread(members, stage(centres), "part").selectExpr(
        "*", "need + centre.need <= 0 AS is_close"
    )
    edges = with_centre.filter("is_close AND component != centre.component").selectExpr(
        "doc_id AS a", "centre.doc_id AS b"
    )
    component_expr = "IF(is_close, centre.component, component) AS component"
    return edges, with_centre.selectExpr(
        "* EXCEPT (centre, is_close, component)", component_expr
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep the members that can still gain an edge, and add their partition's summary columns.

    ``n_open`` counts the members outside ``main``, the partition's largest component.
    """
    bound_aggs = exprs(
        "min(need) AS least_need",
        "max(2 * total - need) AS most_offered",
        "max(total - need) AS most_spare",
    )
    candidates = (
        join_spread(members, stage(members.groupBy("part").agg(*bound_aggs)), "part")
        .filter(
            "need <= most_offered AND 2 * total - need >= least_need AND total - need + most_spare >= 0"
        )
        .select(*members.columns)
    )
    component_stats = candidates.groupBy("part", "component").agg(
        *exprs("count(*) AS n", "sum(n_atoms + 1) AS volume")
    )
    summary_exprs = (
        "sum(n)",
        "sum(n) - max(n)",
        "max(struct(n, component)).component",
        "sum(volume)",
    )
    partition_stats = stage(
        component_stats.groupBy("part")
        .agg(*exprs(*summary_exprs))
        .toDF("part", *_SUMMARY_COLUMNS)
        .filter("n_open > 0")
    )
    return join_spread(candidates, partition_stats, "part")


def _build_prefix_entries(members: DataFrame) -> DataFrame:
    """Assign each member to a child partition for every atom that could be the rarest it shares with a match.

    The entries omit the ``atoms`` and ``weights`` arrays.
    """
    total_expr = "sum(weight) OVER (PARTITION BY part, doc_id ORDER BY n_atoms) - weight AS total"
    return (
        members.selectExpr(
            *_MEMBER_COLUMNS[:-2],
            "posexplode(arrays_zip(atoms, weights)) AS (n_atoms, own)",
        )
        .selectExpr("*", "own.weights AS weight")
        .selectExpr("* EXCEPT (need)", total_expr, "need - weight AS need")
        .filter("total - need + reach >= 0")
        .selectExpr(
            "part AS parent", "xxhash64(part, own.atoms) AS part", *_MEMBER_COLUMNS[1:]
        )
    )


def _regroup_independent_members(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Regroup members into partitions that no similar pair can span, so each template gets its own majority."""
    assignments = connected_components(
        stage(build_star_edges(entries, "doc_id", ["part"]))
    ).toDF("doc_id", "part")
    return members.drop("part", *_SUMMARY_COLUMNS).join(assignments, "doc_id")


def _split_partitions(
    members: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split partitions where that at least halves the cost. Return the members of child and of unsplit partitions."""
    cost_expr = f"double(n_atoms + 1) * (n_open + {SHIPPING_COST})"
    costs = members.selectExpr("part", f"-{cost_expr} AS cost").union(
        entries.selectExpr("parent", f"2 * {cost_expr}")
    )
    unsplit_partitions = stage(
        costs.groupBy("part")
        .agg(*exprs("sum(cost) AS cost"))
        .filter("cost > 0")
        .select("part")
    )
    parents = members.join(unsplit_partitions, "part", "left_anti").selectExpr(
        "part AS parent", "doc_id", "atoms", "weights"
    )
    slice_exprs = (
        f"slice({column}, 1, n_atoms) AS {column}" for column in ("atoms", "weights")
    )
    children = entries.join(parents, ["parent", "doc_id"]).selectExpr(
        *_MEMBER_COLUMNS, *slice_exprs
    )
    return stage(children), join_spread(
        members, unsplit_partitions, "part", "left_semi"
    )


def _compare_within_partitions(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Find edges by pairwise comparison within each partition, skipping pairs inside its largest component."""
    n_blocks = f"greatest(size / {sets_per_block}, volume / {ATOMS_PER_BLOCK})"
    bucket_expr = f"pmod(xxhash64(doc_id), ceil({n_blocks} * IF(is_main, size - n_open, n_open) / size))"
    blocks = stage(
        members.selectExpr("*", f"component = main AND {n_blocks} > 1 AS is_main")
        .selectExpr("*", f"xxhash64(part, is_main, {bucket_expr}) AS block")
        .repartition("block")
        .groupBy("part", "is_main", "block")
        .agg(*exprs("collect_list(struct(doc_id, need, atoms, weights)) AS sets"))
    )
    non_main_blocks = blocks.filter("NOT is_main").select("part", "block")
    block_pairs = non_main_blocks.join(
        blocks.selectExpr("part", "block AS other"), "part"
    ).filter("block != other")
    return tiles.compare(
        tiles.deduplicate_block_pairs(block_pairs),
        blocks,
        shingles.links_by_need,
        within=True,
    )


def link_skewed_sets(
    sets: DataFrame, percent: int, sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return edges ``a``, ``b`` that, combined with ``component``, yield the same components as all similar pairs.

    A partition counts as small, and is compared without further splitting, if the members outside its largest
    component fit in one block.
    """
    members = sets.mapInArrow(
        shingles.list_atoms, "doc_id bigint, component bigint, atoms array<bigint>"
    ).selectExpr(
        "0L AS part",
        "*",
        f"array_repeat({100 + percent}L, size(atoms)) AS weights",
        f"{2 * percent}L * size(atoms) AS need",
        f"{100 - percent} * (100L * size(atoms) div {percent}) AS reach",
    )
    edge_dfs = []
    dfs_to_compare = []
    is_small = f"n_open <= {sets_per_block}"

    def defer_small_partitions(candidates: DataFrame) -> DataFrame | None:
        unresolved, metrics = stage_with_metrics(
            _filter_unresolved_members(candidates),
            f"count_if({is_small}) AS small",
            "count(*) AS n",
        )
        if metrics["small"]:
            dfs_to_compare.append(unresolved.filter(is_small))
        return (
            unresolved.filter(f"NOT {is_small}")
            if metrics["n"] > metrics["small"]
            else None
        )

    for depth in count():
        centre_edges, members = _link_to_centres(_diff_against_majority(members))
        edge_dfs.append(centre_edges)
        if (members := defer_small_partitions(members)) is None:
            break
        entries = stage(
            _filter_unresolved_members(stage(_build_prefix_entries(members)))
        )
        if depth:
            members, unsplit_members = _split_partitions(members, entries)
            dfs_to_compare.append(unsplit_members)
        else:
            members = _regroup_independent_members(members, entries)
        if (members := defer_small_partitions(members)) is None:
            break
    if dfs_to_compare:
        edge_dfs.append(
            _compare_within_partitions(
                reduce(DataFrame.unionByName, dfs_to_compare), sets_per_block
            )
        )
    return reduce(DataFrame.union, edge_dfs)
