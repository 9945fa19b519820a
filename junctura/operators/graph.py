"""Connected components, nearest sources and PageRank over edge tables with the columns ``a`` and ``b``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame

from junctura.functions.sql import exprs, literal
from junctura.kernels.graph import contract, mark_border_edges, relax
from junctura.operators.skew import join_spread
from junctura.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

EDGES_PER_TASK = 1_000_000
EDGES_PER_BLOCK = 250_000
CHECKPOINT_INTERVAL = 5


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``vertex`` in the edge table with its ``component``, the smallest vertex connected to it.

    Each task contracts its edges locally, so the edges of a high-degree vertex need not share a partition. Each vertex
    then merges into the leader with the lowest random priority found by any task, and the remaining edges between
    leaders form the next, smaller graph. Random priorities shrink the graph by a constant factor per iteration,
    regardless of path length (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
    Contractions", 2018).
    """
    id_type = dict(edges.dtypes)["a"]
    schema = f"vertex {id_type}, smallest {id_type}, leader {id_type}, draw bigint, opens_share boolean"
    leader_maps = []
    for seed in count():
        hashed_edges = edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS draw_a", f"xxhash64({seed}, b) AS draw_b"
        )
        stars = hashed_edges.mapInArrow(partial(contract, edges_per_task), schema)
        stars, metrics = materialize_with_metrics(
            stars, "count_if(opens_share) AS shares", "count(*) AS rays"
        )
        if metrics["shares"] <= 1:
            break
        if metrics["rays"] <= edges_per_task:
            edges = stars.selectExpr("vertex AS a", "leader AS b").coalesce(1)
            continue
        leader_map = materialize(
            stars.groupBy("vertex").agg(*exprs("min_by(leader, draw) AS target"))
        )
        leader_maps.append(leader_map)
        edges, n_edges = materialize_with_count(
            stars.join(leader_map, "vertex")
            .selectExpr("leader AS vertex", "target AS a")
            .distinct()
            .join(leader_map, "vertex")
            .filter("a != target")
            .selectExpr("least(a, target) AS a", "greatest(a, target) AS b")
            .distinct()
        )
        edges = edges.repartitionByRange(
            math.ceil((n_edges + 1) / edges_per_task), "a", "b"
        )

    labels = stars.selectExpr("vertex", "smallest AS component")
    if not leader_maps:
        return labels
    for leader_map in reversed(leader_maps):
        labels = leader_map.join(
            labels.withColumnRenamed("vertex", "target"), "target", "left"
        ).selectExpr("vertex", "coalesce(component, target) AS component")
    labels = materialize(labels)
    min_vertices = labels.groupBy("component").agg(*exprs("min(vertex) AS smallest"))
    return join_spread(labels, min_vertices, "component").selectExpr(
        "vertex", "smallest AS component"
    )


def with_component(
    df: DataFrame, vertex_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component ID of ``vertex_col`` as ``output_col``. An isolated vertex is its own component."""
    components = connected_components(edges).withColumnRenamed("vertex", vertex_col)
    return df.join(components, vertex_col, "left").selectExpr(
        "* EXCEPT (component)", f"coalesce(component, {vertex_col}) AS {output_col}"
    )


def build_star_edges(
    df: DataFrame, vertex_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Connect each vertex to the smallest vertex in its ``group_cols`` group, avoiding all-pairs edges."""
    hubs = (
        df.groupBy(*group_cols)
        .agg(*exprs(f"min({vertex_col}) AS a", f"max({vertex_col}) AS last"))
        .filter("a != last")
    )
    return (
        join_spread(df, hubs, group_cols)
        .filter(f"a != {vertex_col}")
        .selectExpr("a", f"{vertex_col} AS b")
        .distinct()
    )


def _regroup_boundary_edges(
    edges: DataFrame, sources: DataFrame, edges_per_block: int
) -> DataFrame:
    """Reassign edges whose shortest paths may depend on another block to dedicated boundary blocks.

    A shortest path never passes through a second source, so only edges that reach a shared node without passing a
    source are affected. With dense sources there are few of these, and later supersteps skip all other edges.
    """
    node_blocks = edges.selectExpr("block", "explode(array(a, b)) AS node").distinct()
    flagged_nodes = (
        node_blocks.selectExpr("*", "count(*) OVER (PARTITION BY node) AS n_blocks")
        .join(sources.selectExpr("node", "true AS listed"), "node", "left")
        .filter("listed OR n_blocks > 1")
        .selectExpr("block AS home", "node", "listed IS NOT NULL AS is_source")
    )
    blocks = edges.groupBy("block").cogroup(flagged_nodes.groupBy("home"))
    schema = "a bigint, b bigint, length double, block int, at_border boolean"
    marked_edges = materialize(blocks.applyInArrow(mark_border_edges, schema))
    # Pack the boundary edges of neighbouring blocks into full-size blocks. The global window has only one row per block.
    pool_expr = f"int(-1 - (sum(count) OVER (ORDER BY block) - count) div {edges_per_block}) AS pool"
    block_map = materialize(
        marked_edges.filter("at_border")
        .groupBy("block", "at_border")
        .count()
        .selectExpr("*", pool_expr)
    )
    mapped_edges = marked_edges.join(block_map, ["block", "at_border"], "left")
    return mapped_edges.selectExpr("a", "b", "length", "coalesce(pool, block) AS block")


def nearest_sources(
    edges: DataFrame,
    sources: DataFrame,
    tie_tolerance: float,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` for each ``node`` reachable from a ``node`` in ``sources``.

    Edges are undirected, have a ``length`` and belong to a ``block`` that fits in one task. Each block computes local
    shortest paths and sends updates for shared nodes to the other blocks until convergence. The number of supersteps
    depends on how many block boundaries a path crosses, not on its edge count, so blocks should group nearby edges.
    Among sources within ``tie_tolerance`` of the minimum distance, the smallest ID is chosen.
    """
    sources = materialize(sources)
    edges = _regroup_boundary_edges(edges, sources, edges_per_block)
    node_blocks = materialize(
        edges.selectExpr("block", "explode(array(a, b)) AS node").distinct()
    )
    initial_paths = sources.selectExpr("0D AS distance", "node AS source", "node")
    schema = "distance double, source bigint, node bigint, offered boolean, block int"
    messages, n_messages = materialize_with_count(
        initial_paths.join(node_blocks, "node")
    )
    results: list[DataFrame] = []
    while n_messages:
        active_blocks = messages.select("block").distinct()
        known_paths = [
            df.join(active_blocks, "block").selectExpr(
                "* EXCEPT (offered)", "false AS offered"
            )
            for df in results
        ]
        paths = reduce(
            DataFrame.unionByName,
            known_paths,
            messages.selectExpr("*", "true AS offered"),
        )
        blocks = (
            edges.join(active_blocks, "block", "left_semi")
            .groupBy("block")
            .cogroup(paths.groupBy("block"))
        )
        updates = materialize(
            blocks.applyInArrow(partial(relax, tie_tolerance), schema)
        )
        if len(results) >= CHECKPOINT_INTERVAL:
            results = [materialize(reduce(DataFrame.union, results))]
        results.append(updates)
        messages, n_messages = materialize_with_count(
            updates.filter("NOT offered")
            .selectExpr("distance", "source", "node", "block AS sender")
            .join(node_blocks, "node")
            .filter("block != sender")
            .groupBy("node", "block", "source")
            .agg(*exprs("min(distance) AS distance"))
        )

    paths = reduce(
        DataFrame.union,
        (df.select("distance", "source", "node") for df in results),
        initial_paths,
    )
    return (
        paths.selectExpr("*", "min(distance) OVER (PARTITION BY node) AS least")
        .filter(f"distance <= least + {literal(tie_tolerance)}")
        .groupBy("node")
        .agg(*exprs("min(source) AS source", "min(distance) AS distance"))
    )


def page_rank(edges: DataFrame, n_iterations: int, damping: float) -> DataFrame:
    """Run PageRank on an undirected graph for ``n_iterations`` and return ``vertex``, ``degree`` and ``score``."""
    arcs = materialize(
        edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        ).distinct()
    )
    degrees, n_vertices = materialize_with_count(
        arcs.groupBy("a").agg(*exprs("count(*) AS degree"))
    )
    scores = degrees.selectExpr("*", f"1D / {max(n_vertices, 1)} AS score")
    score_expr = f"{literal((1 - damping) / max(n_vertices, 1))} + {literal(damping)} * sum(score / degree) AS score"
    for iteration in range(1, n_iterations + 1):
        # Arcs are symmetric, so counting a vertex's incoming contributions gives its degree without another join.
        scores = (
            join_spread(arcs, scores, "a")
            .groupBy(*exprs("b AS a"))
            .agg(*exprs(score_expr, "count(*) AS degree"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < n_iterations:
            scores = materialize(scores)
    return scores.selectExpr("a AS vertex", "degree", "score")
