"""Verify near-duplicate candidates on their full shingle sets, independently of the signature scheme.

Words are split on ASCII whitespace and A-Z is case-insensitive. A text shorter than the shingle size is a single
shingle. Null and empty texts have no shingles and match nothing. The similarity threshold is inclusive.
See ``junctura.llm`` for other input edge cases.

Documents with identical sets are deduplicated to one representative. Sets that share a signature are packed into
blocks of bounded size, and each pair of blocks that share a signature (a tile) is compared exactly within one task.
This spreads a large near-duplicate cluster over many tasks without materializing its candidate pairs as rows.
Sets with hot signatures, which would produce too many block pairs, are resolved first by ``junctura.llm.crowds``.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from junctura.functions.sql import exprs
from junctura.llm import tiles
from junctura.llm.corpus import BitmapFilter, stage, stage_with_metrics
from junctura.llm.crowds import link_skewed_sets
from junctura.llm.kernels import shingles
from junctura.llm.shared_keys import find_shared_key_entries
from junctura.operators.graph import connected_components
from junctura.operators.skew import join_spread

SET_SUMMARY_SCHEMA = "doc_id bigint, n_shingles bigint, set_id bigint, set_check bigint"
SHINGLES_PER_BLOCK = 65_536
SETS_PER_BLOCK = 1024
# A signature spanning more blocks than this is a hot key, and its blocks are not compared pairwise.
HOT_KEY_BLOCK_THRESHOLD = 16


class CandidateBlocks(NamedTuple):
    documents: DataFrame  # doc_id, n_shingles, set_id, representative
    probes: DataFrame  # key, block, doc_id: the signatures used to find candidates for each representative
    blocks: DataFrame  # block, sets


def validate_settings(shingle_words: int, threshold_pct: int) -> None:
    if not 0 < threshold_pct <= 100 or shingle_words < 1:
        raise ValueError(
            "the similarity must be from 1 to 100 percent, and a shingle at least one word"
        )


def with_shared_key_stats(set_keys: DataFrame) -> DataFrame:
    """Filter distinct (``key``, ``set_id``) rows to shared keys; add set count (``crowd``) and min id (``hub``)."""
    key_stats = set_keys.groupBy("key").agg(
        *exprs("count(*) AS crowd", "min(set_id) AS hub")
    )
    return join_spread(set_keys, key_stats.filter("crowd > 1"), "key")


def _with_representatives(sets: DataFrame) -> DataFrame:
    fingerprint_cols = ["set_id", "set_check"]
    min_doc_ids = (
        sets.filter("n_shingles > 0")
        .groupBy(fingerprint_cols)
        .agg(*exprs("min(doc_id) AS smallest"))
    )
    return join_spread(sets, min_doc_ids, fingerprint_cols, "left").selectExpr(
        "doc_id", "n_shingles", "set_id", "coalesce(smallest, doc_id) AS representative"
    )


def _assign_blocks(
    signatures: DataFrame, documents: DataFrame, shingles_per_block: int
) -> DataFrame:
    """Assign representatives to blocks, co-locating sets with a common neighbour. Any assignment would be correct."""
    set_hubs = signatures.groupBy("set_id").agg(*exprs("min(hub) AS home"))
    representatives = set_hubs.join(
        documents.filter("doc_id = representative"), "set_id"
    )
    total_size_sql = (
        f"sum(greatest(n_shingles, {shingles_per_block // SETS_PER_BLOCK}))"
    )
    block_counts = representatives.groupBy("home").agg(
        *exprs(f"ceil({total_size_sql} / {shingles_per_block}) AS n_blocks")
    )
    block_sql = "xxhash64(home, pmod(set_id, n_blocks)) AS block"
    return join_spread(representatives, block_counts, "home").selectExpr(
        "set_id", "doc_id", block_sql
    )


def pack_blocks(
    texts: DataFrame,
    sets: DataFrame,
    signatures: DataFrame,
    shingle_words: int,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> CandidateBlocks:
    """Pack the ``sets`` in ``signatures`` (from ``with_shared_key_stats``) into blocks, re-shingling only those."""
    documents = stage(_with_representatives(sets))
    signatures = stage(signatures.select("key", "set_id", "hub"))
    assignments = stage(_assign_blocks(signatures, documents, shingles_per_block))
    blocks = (
        BitmapFilter(assignments, "doc_id")
        .passing(texts, "doc_id")
        .join(assignments.select("doc_id", "block"), "doc_id")
        .mapInArrow(
            partial(shingles.list_sets, shingle_words),
            "doc_id bigint, block bigint, shingles binary",
        )
        .repartition("block")
        .groupBy("block")
        .agg(*exprs("collect_list(struct(doc_id, shingles)) AS sets"))
    )
    probes = stage(
        signatures.join(assignments, "set_id").select("key", "block", "doc_id")
    )
    return CandidateBlocks(documents, probes, stage(blocks))


def _build_star_block_pairs(probes: DataFrame) -> DataFrame:
    """Pair each block with the densest block of its most frequent signature, which likely contains its cluster."""
    key_block_counts = probes.groupBy("key", "block").count()
    key_stats = key_block_counts.groupBy("key").agg(
        *exprs("sum(count) AS crowd", "max(struct(count, block)) AS densest")
    )
    multi_block_keys = key_stats.filter("crowd > densest.count").selectExpr(
        "key", "crowd", "densest.block AS other"
    )
    candidate_pairs = join_spread(key_block_counts, multi_block_keys, "key").filter(
        "block != other"
    )
    return tiles.deduplicate_block_pairs(
        candidate_pairs.groupBy("block").agg(
            *exprs("max(struct(crowd, key, other)).other AS other")
        )
    )


def _find_unresolved_blocks(labelled_probes: DataFrame) -> DataFrame:
    """Return blocks and their component id ranges for signatures that span multiple blocks and components."""
    block_aggs = exprs(
        "min(component) AS low", "max(component) AS high", "count(*) AS n"
    )
    block_stats = labelled_probes.groupBy("key", "block").agg(*block_aggs)
    key_aggs = exprs(
        "max(struct(n, low)).low AS main",
        "count(*) AS n_blocks",
        "min(low) != max(high) AS is_open",
    )
    return join_spread(
        block_stats,
        block_stats.groupBy("key").agg(*key_aggs).filter("is_open AND n_blocks > 1"),
        "key",
    )


def _filter_by_min_overlap(blocks: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``doc_id`` for sets with at least ``threshold_pct`` of their shingles in other sets; only these can match."""
    sets = blocks.selectExpr("inline(sets)")
    set_sizes, metrics = stage_with_metrics(
        sets.selectExpr("doc_id", "length(shingles) div 8 AS size"), "sum(size) AS n"
    )
    shared_counts = (
        find_shared_key_entries(
            sets, shingles.list_shingles, {"doc_id": "bigint"}, metrics["n"]
        )
        .groupBy("doc_id")
        .count()
    )
    return (
        set_sizes.join(shared_counts, "doc_id")
        .filter(f"100 * count >= {threshold_pct} * size")
        .select("doc_id")
    )


def _resolve_hot_keys(
    labelled_probes: DataFrame, blocks: DataFrame, threshold_pct: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the blocks still unresolved after handling hot keys, and any edges found among the hot keys' sets."""
    is_hot_key_sql = f"n_blocks > {HOT_KEY_BLOCK_THRESHOLD}"
    unresolved, hot_key_metrics = stage_with_metrics(
        _find_unresolved_blocks(labelled_probes), f"count_if({is_hot_key_sql}) AS n"
    )
    if hot_key_metrics["n"]:
        affected_blocks = blocks.join(
            unresolved.select("block").distinct(), "block", "left_semi"
        )
        labelled_probes = stage(
            labelled_probes.join(
                _filter_by_min_overlap(affected_blocks, threshold_pct), "doc_id"
            )
        )
        unresolved, hot_key_metrics = stage_with_metrics(
            _find_unresolved_blocks(labelled_probes), f"count_if({is_hot_key_sql}) AS n"
        )
    if not hot_key_metrics["n"]:
        return unresolved, []
    hot_key_probes = join_spread(
        labelled_probes,
        unresolved.filter(is_hot_key_sql).select("key").distinct(),
        "key",
    )
    hot_key_docs = stage(hot_key_probes.select("doc_id", "component").distinct())
    hot_key_edges = link_skewed_sets(
        stage(blocks.selectExpr("inline(sets)").join(hot_key_docs, "doc_id")),
        threshold_pct,
    )
    # Hot-key sets need no further comparison with each other, so give them one sentinel component above every id.
    merged_probes = labelled_probes.join(
        hot_key_docs.selectExpr("doc_id", f"{2**63} AS as_one"), "doc_id", "left"
    )
    return stage(
        _find_unresolved_blocks(
            merged_probes.selectExpr(
                "key", "block", "coalesce(as_one, component) AS component"
            )
        )
    ), [hot_key_edges]


def _remaining_similarity_edges(
    candidates: CandidateBlocks,
    components: DataFrame,
    compared_pairs: DataFrame,
    threshold_pct: int,
) -> list[DataFrame]:
    """Return the edges between sets that share a signature but are not yet in the same component."""
    labelled_probes = candidates.probes.join(
        components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left"
    ).selectExpr("key", "block", "doc_id", "coalesce(component, doc_id) AS component")
    unresolved, extra_edges = _resolve_hot_keys(
        labelled_probes, candidates.blocks, threshold_pct
    )
    other_blocks = unresolved.selectExpr(
        "key", "block AS other", "low AS other_low", "high AS other_high"
    )
    pairs = unresolved.filter("low != main OR high != main").join(other_blocks, "key")
    pending_pairs = tiles.deduplicate_block_pairs(
        pairs.filter("block != other AND (low != other_high OR high != other_low)")
    )
    pending_pairs, metrics = stage_with_metrics(
        pending_pairs.join(compared_pairs, ["block", "other"], "left_anti"),
        "count(*) AS n",
    )
    if metrics["n"]:
        extra_edges.append(
            tiles.compare(
                pending_pairs,
                candidates.blocks,
                partial(shingles.spanning_links, threshold_pct),
                within=False,
            )
        )
    return extra_edges


def find_similarity_components(
    candidates: CandidateBlocks, threshold_pct: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative`` for each document.

    The first pass compares each block with itself and one other block, connecting a near-duplicate cluster in linear
    work. The second pass runs the remaining comparisons that could still merge components.
    """
    star_pairs = stage(_build_star_block_pairs(candidates.probes))
    kernel = partial(shingles.spanning_links, threshold_pct)
    components = connected_components(
        stage(tiles.compare(star_pairs, candidates.blocks, kernel, within=True))
    )
    if extra_edges := _remaining_similarity_edges(
        candidates, components, star_pairs, threshold_pct
    ):
        components = connected_components(
            reduce(DataFrame.union, map(stage, extra_edges)).union(components)
        )
    components = components.withColumnRenamed("vertex", "representative")
    return join_spread(
        candidates.documents, components, "representative", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, representative) AS component_id",
        "representative",
    )


def find_similarity_edges(candidates: CandidateBlocks, threshold_pct: int) -> DataFrame:
    """Return all similarity edges between representatives that share a signature, as ``a`` < ``b`` and ``jaccard``."""
    key_blocks = candidates.probes.select("key", "block").distinct()
    block_pairs = tiles.deduplicate_block_pairs(
        key_blocks.join(key_blocks.withColumnRenamed("block", "other"), "key").filter(
            "block < other"
        )
    )
    kernel = partial(shingles.similar_pairs, threshold_pct)
    return tiles.compare(
        block_pairs,
        candidates.blocks,
        kernel,
        within=True,
        schema=f"{tiles.EDGE_SCHEMA}, jaccard double",
    )
