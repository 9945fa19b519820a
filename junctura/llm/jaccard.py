"""Exact Jaccard similarity self-join over the word shingles of documents, using PartEnum signatures.

See ``junctura.llm.similar_sets`` for tokenization, ties, edge cases and candidate verification.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from junctura.functions.sql import literal
from junctura.llm import similar_sets
from junctura.llm.corpus import stage, stage_with_metrics, select_texts
from junctura.llm.kernels import partenum, shingles
from junctura.llm.shared_keys import find_shared_key_entries
from junctura.llm.similar_sets import SHINGLES_PER_BLOCK, CandidateBlocks


def _drop_most_common_signatures(
    signatures: DataFrame, scheme: partenum.PartEnumScheme
) -> DataFrame:
    """Drop each set's most frequent signatures, up to the number the scheme can safely omit.

    For most sets that contain boilerplate, this removes all of their shared signatures.
    """
    band_expr = f"int(key & {partenum.BAND_MASK})"
    return (
        similar_sets.with_shared_key_stats(signatures)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY set_id, {band_expr} ORDER BY crowd DESC, key) AS commonness",
        )
        .filter(f"commonness > {literal(scheme.spare.tolist())}[{band_expr}]")
    )


def _build_candidates(
    docs: DataFrame, shingle_words: int, percent: int, shingles_per_block: int
) -> CandidateBlocks:
    similar_sets.validate_settings(shingle_words, percent)
    texts = select_texts(docs)
    scheme = partenum.PartEnumScheme(percent)
    set_summaries = texts.mapInArrow(
        partial(shingles.describe_sets, shingle_words), similar_sets.SET_SUMMARY_SCHEMA
    )
    sets, metrics = stage_with_metrics(set_summaries, "sum(n_shingles) AS shingles")
    compute_signatures = partial(partenum.sign_sets, shingle_words, scheme)
    shared_signatures = find_shared_key_entries(
        texts, compute_signatures, {"set_id": "bigint"}, metrics["shingles"] or 0
    )
    pruned_signatures = _drop_most_common_signatures(
        stage(shared_signatures.select("key", "set_id").distinct()), scheme
    )
    return similar_sets.pack_blocks(
        texts, sets, pruned_signatures, shingle_words, shingles_per_block
    )


def find_jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative``.

    Two documents are connected if their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the
    smallest id in the connected component, and ``representative`` is the smallest id with an identical shingle set.
    """
    return similar_sets.find_similarity_components(
        _build_candidates(docs, shingle_words, percent, shingles_per_block), percent
    )


def find_jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives, and a mapping from ``doc_id`` to ``representative``.

    Pairs have the columns ``a``, ``b`` and ``jaccard``, with ``a`` < ``b``. Their number is quadratic in the size of a
    near-duplicate group; ``find_jaccard_groups`` avoids enumerating them.
    """
    candidates = _build_candidates(docs, shingle_words, percent, shingles_per_block)
    return similar_sets.find_similarity_edges(
        candidates, percent
    ), candidates.documents.select("doc_id", "representative")
