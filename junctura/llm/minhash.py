"""Near-duplicate detection using MinHash LSH with tensored banding, verified on the full shingle sets.

Standard banding computes new MinHash values for every hash table. Here each set has a small number of half keys, and
each pair of them forms the key for one table (Andoni and Indyk, "Efficient Algorithms for Substring Near Neighbor
Problem", 2006). The number of MinHash values therefore grows only with the square root of the number of tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from junctura.functions.sql import exprs
from junctura.llm import similar_sets
from junctura.llm.corpus import stage, stage_with_metrics, select_texts
from junctura.llm.kernels.minhash import list_halves, sketch_sets
from junctura.llm.shared_keys import find_shared_key_entries
from junctura.operators.skew import join_spread


@dataclass(frozen=True)
class LshBanding:
    """``n_halves`` half keys of ``half_size`` MinHash values each. Two sets are candidates if two half keys match."""

    n_halves: int
    half_size: int

    @classmethod
    def for_threshold(
        cls,
        threshold_pct: int,
        max_false_negative_rate: float = 1e-5,
        half_size: int = 4,
    ) -> LshBanding:
        """Return the banding with the fewest half keys that meets the false negative limit at the threshold."""
        if (
            not 0 < max_false_negative_rate < 1
            or half_size < 1
            or not 0 < threshold_pct <= 100
        ):
            raise ValueError(
                "no banding has this threshold, chance of a miss and size of a half key"
            )
        bandings = (cls(n_halves, half_size) for n_halves in count(2))
        return next(
            banding
            for banding in bandings
            if banding.miss_chance(threshold_pct / 100) <= max_false_negative_rate
        )

    @property
    def n_tables(self) -> int:
        return math.comb(self.n_halves, 2)

    @property
    def n_minimums(self) -> int:
        return self.n_halves * self.half_size

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity do not collide in any table."""
        match_prob = similarity**self.half_size
        return (1 - match_prob) ** (self.n_halves - 1) * (
            1 - match_prob + self.n_halves * match_prob
        )


def _build_lsh_keys(sketches: DataFrame, n_expected: int) -> DataFrame:
    """Return ``key`` and ``set_id`` for the buckets of all LSH tables, pruning trivially redundant ones.

    Half keys unique to one set cannot be part of a shared key and are dropped. The rest are replaced by a hash of
    the sets containing them, which collapses buckets with identical members across tables into one.
    """
    half_keys = stage(
        find_shared_key_entries(sketches, list_halves, {"set_id": "bigint"}, n_expected)
        .drop("is_first")
        .distinct()
    )
    member_hashes = half_keys.groupBy("key").agg(
        *exprs("bit_xor(xxhash64(set_id)) AS holders")
    )
    hashed_halves = join_spread(half_keys, member_hashes, "key")
    halves_by_set = hashed_halves.groupBy("set_id").agg(
        *exprs("sort_array(collect_list(holders)) AS halves")
    )
    pair_keys_sql = "transform(halves, (a, n) -> transform(slice(halves, n + 2, size(halves)), b -> xxhash64(a, b)))"
    return halves_by_set.selectExpr(
        f"explode(array_distinct(flatten({pair_keys_sql}))) AS key", "set_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    banding: LshBanding | None = None,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents share an edge if the Jaccard similarity of their word shingles is at least ``threshold_pct``.
    ``component_id`` is the smallest id in the connected component, and only that document is marked ``kept``.
    Edges are verified on the full sets, so there are no false positives. The default banding misses one edge in
    100,000 at the threshold and far fewer above it; at 80 percent it builds 378 tables from 112 MinHash values.
    Bucket sizes are not capped. See ``junctura.llm.similar_sets`` for tokenization, ties and input edge cases.
    """
    similar_sets.validate_settings(shingle_words, threshold_pct)
    texts = select_texts(docs)
    banding = banding or LshBanding.for_threshold(threshold_pct)
    sketch_fn = partial(
        sketch_sets, shingle_words, banding.n_halves, banding.half_size, seed
    )
    sketches = texts.mapInArrow(
        sketch_fn, f"{similar_sets.SET_SUMMARY_SCHEMA}, halves array<bigint>"
    )
    sketches, metrics = stage_with_metrics(
        sketches, f"count(*) * {banding.n_halves} AS halves"
    )
    lsh_keys = stage(
        _build_lsh_keys(
            sketches.select("doc_id", "set_id", "halves"), metrics["halves"]
        )
    )
    candidates = similar_sets.pack_blocks(
        texts, sketches, similar_sets.with_shared_key_stats(lsh_keys), shingle_words
    )
    return similar_sets.find_similarity_components(
        candidates, threshold_pct
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )
