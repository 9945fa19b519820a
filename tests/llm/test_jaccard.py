import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from junctura.llm import tiles
from junctura.llm.jaccard import find_jaccard_groups, find_jaccard_pairs
from junctura.llm.kernels.partenum import BAND_MASK, PartEnumScheme
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    edited,
    random_words,
)


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(texts, width=5, threshold_pct=80):
    pairs = combinations(enumerate(get_shingles(text, width) for text in texts), 2)
    sizes = {
        (i, j): (len(a & b), len(a | b))
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b)
    }
    return {
        pair: intersection / union
        for pair, (intersection, union) in sizes.items()
        if 100 * intersection >= threshold_pct * union
    }


def connected_components(n_documents, edges):
    labels = list(range(n_documents))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def _make_corpus():
    rng, texts = random.Random(1), []
    for n_words in [3, 5, 6, 8, 9, 12, 13, 20, 36, 68, 70, 132, 140, 260, 1100]:
        words = random_words(rng, n_words)
        prefix_at_threshold = words[: (n_words - 4) * 4 // 5 + 4]
        texts += [
            words,
            prefix_at_threshold,
            *(edited(rng, words, 1 + n * n_words // 150) for n in range(6)),
        ]
    chain_words = random_words(rng, 200)
    texts += [chain_words[start : start + 60] for start in range(0, 140, 5)]
    cluster_base = random_words(rng, 120)
    boilerplate = random_words(rng, 60)
    texts += [edited(rng, cluster_base, rng.randrange(6)) for _ in range(120)]
    texts += [boilerplate + random_words(rng, rng.randrange(40)) for _ in range(40)]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + [" ".join(cluster_base).upper().replace(" ", "\n ")]
    )
    rng.shuffle(texts)
    return texts


TEXTS = _make_corpus()


@pytest.mark.parametrize("shingles_per_block", [65_536, 400])
def test_groups_match_brute_force_regardless_of_block_size(spark, shingles_per_block):
    result_df = find_jaccard_groups(
        documents(spark, TEXTS), shingles_per_block=shingles_per_block
    )
    sizes = [len(get_shingles(text)) for text in TEXTS]
    components = connected_components(len(TEXTS), similar_pairs(TEXTS))
    assert collect_by_doc_id(result_df, "n_shingles", "component_id") == list(
        zip(sizes, components)
    )


def test_near_duplicate_and_boilerplate_skew_requires_few_block_pairs(
    spark, monkeypatch
):
    rng = random.Random(8)
    original_compare = tiles.compare
    sizes = []
    cluster_base = random_words(rng, 200)
    boilerplate = random_words(rng, 150)
    texts = [edited(rng, cluster_base, 1) for _ in range(1500)] + [
        boilerplate + random_words(rng, 50) for _ in range(1500)
    ]

    def spy_compare(pairs, blocks, kernel, **kwargs):
        sizes.append((pairs.count(), blocks.count()))
        return original_compare(pairs, blocks, kernel, **kwargs)

    monkeypatch.setattr(tiles, "compare", spy_compare)
    result_df = find_jaccard_groups(
        documents(spark, [" ".join(words) for words in texts]), shingles_per_block=4000
    )
    assert collect_by_doc_id(result_df, "component_id") == [0] * 1500 + list(
        range(1500, 3000)
    )
    assert (
        sizes[0][1] > 100
        and sum(n_block_pairs for n_block_pairs, _ in sizes) < 2 * sizes[0][1]
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 35)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, width, percent):
    pairs_df, membership_df = find_jaccard_pairs(
        documents(spark, TEXTS), width, percent, shingles_per_block=2000
    )
    sets = [get_shingles(text, width) for text in TEXTS]
    representatives = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    expected = [
        (a, b, j)
        for (a, b), j in similar_pairs(TEXTS, width, percent).items()
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert collect_by_doc_id(membership_df, "representative") == representatives
    assert sorted(map(tuple, pairs_df.collect())) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.integers(0, 1000),
)
def test_sets_at_threshold_share_more_signatures_than_can_be_dropped(
    n_common, split_ratio, threshold_pct, seed
):
    n_different = 100 * n_common // threshold_pct - n_common
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_different, dtype=np.uint64
    )
    n_only_a = round(split_ratio * n_different)
    a = np.sort(hashes[: n_common + n_only_a])
    b = np.sort(hashes[n_only_a:])
    scheme = PartEnumScheme(threshold_pct)
    set_indices, signatures = scheme.signatures(
        np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)])
    )
    band = np.searchsorted(scheme.tops, max(len(a), len(b)))
    shared = np.intersect1d(signatures[set_indices == 0], signatures[set_indices == 1])
    assert np.sum(shared & BAND_MASK == band) > scheme.spare[band]
