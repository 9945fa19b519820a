import random

import numpy as np
import pytest

from junctura.llm.kernels.minhash import compute_half_keys
from junctura.llm.minhash import LshBanding, find_near_duplicates
from tests.llm.corpora import collect_by_doc_id, documents, edited, random_words
from tests.llm.test_jaccard import (
    TEXTS,
    connected_components,
    get_shingles,
    similar_pairs,
)


@pytest.mark.parametrize(("width", "percent"), [(2, 80), (5, 60)])
def test_components_match_brute_force(spark, width, percent):
    result_df = find_near_duplicates(documents(spark, TEXTS), width, percent)
    components = connected_components(len(TEXTS), similar_pairs(TEXTS, width, percent))
    expected = [
        (len(get_shingles(TEXTS[i], width)), root_id, root_id == i)
        for i, root_id in enumerate(components)
    ]
    assert (
        collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == expected
    )


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(2)
    words = random_words(rng, 600_000)
    texts = [
        " ".join(text)
        for text in (
            words,
            edited(rng, words, 50),
            words[:450_000] + random_words(rng, 150_000),
        )
    ]
    result_df = find_near_duplicates(documents(spark, texts), shingle_words=2)
    shingle_counts = [len(get_shingles(text, 2)) for text in texts]
    assert collect_by_doc_id(result_df, "n_shingles", "component_id") == list(
        zip(shingle_counts, [0, 0, 2])
    )


def test_table_count_grows_quadratically_with_signature_length():
    banding = LshBanding.for_threshold(80)
    assert (banding.n_tables, banding.n_minimums) == (378, 112)
    assert (
        banding.miss_chance(0.8)
        <= 1e-5
        < LshBanding(banding.n_halves - 1, 4).miss_chance(0.8)
    )
    assert LshBanding.for_threshold(100).n_tables == 1


@pytest.mark.parametrize("n_common", [10, 40, 60, 80])
def test_miss_rate_matches_theoretical_probability(n_common):
    banding = LshBanding.for_threshold(80)
    n_exclusive = (100 - n_common) // 2
    unions = np.random.default_rng(n_common).integers(
        0, 2**64, (4000, 100), dtype=np.uint64
    )
    offsets = np.arange(4000) * (100 - n_exclusive)
    a, b = (
        compute_half_keys(s.ravel(), offsets, banding.n_halves, 4, 0)
        for s in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    miss_rate = np.mean((a == b).sum(axis=1) < 2)
    expected_rate = banding.miss_chance(n_common / 100)
    assert miss_rate == pytest.approx(
        expected_rate, abs=4 * np.sqrt(expected_rate * (1 - expected_rate) / 4000)
    )
