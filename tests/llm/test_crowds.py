import random

import numpy as np
import pyarrow as pa

from junctura.llm import crowds, tiles
from junctura.llm.jaccard import find_jaccard_groups
from tests.llm.corpora import collect_by_doc_id, documents, random_words
from tests.llm.test_jaccard import connected_components, get_shingles


def make_templated_documents(rng, n_documents, n_replaced=8):
    """Generate texts from one 400-word template, filling ``n_replaced`` of its 80 slots with one of 20 variants each."""
    template, texts = random_words(rng, 400), []
    for _ in range(n_documents):
        words = list(template)
        for slot in rng.sample(range(80), n_replaced):
            words[5 * slot + 2] = f"slot{slot}variant{rng.randrange(20)}"
        texts.append(" ".join(words))
    return texts


def brute_force_similar_pairs(sets, threshold_pct=80):
    columns = {element: n for n, element in enumerate(set().union(*sets))}
    incidence = np.zeros((len(sets), len(columns)), dtype=np.float32)
    for row, elements in zip(incidence, sets):
        row[[columns[element] for element in elements]] = 1
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    return np.argwhere(
        np.triu(
            100 * overlaps >= threshold_pct * (sizes[:, None] + sizes - overlaps), 1
        )
    ).tolist()


def _make_mixed_feature_sets(rng):
    """Generate variants of three templates with a shared footer, some near-duplicates, plus sets of uniform features."""
    sets = []
    for template, n_sets in ((1000, 260), (2000, 150), (3000, 30)):
        for _ in range(n_sets):
            slots = rng.sample(range(20), rng.choice([1, 3, 4, 4, 4, 5, 5, 6]))
            variant_offsets = {slot: rng.randrange(1, 4) * 10_000 for slot in slots}
            body = {
                template + 10 * slot + n + variant_offsets.get(slot, 0)
                for slot in range(20)
                for n in range(2 + slot % 3)
            }
            sets.append(
                body
                | set(range(6))
                | {rng.randrange(10**9) for _ in range(rng.randrange(3))}
            )
    return sets + [
        {5000 + 2 * n + rng.randrange(2) for n in range(18)} | set(range(6))
        for _ in range(120)
    ]


def test_components_match_brute_force_with_tiny_partitions(spark, monkeypatch):
    monkeypatch.setattr(crowds, "SHIPPING_COST", 0)
    sets = _make_mixed_feature_sets(random.Random(1))
    edges = brute_force_similar_pairs(sets)
    initial_components = connected_components(len(sets), edges[::9])
    serialized_sets = [np.array(sorted(features)).tobytes() for features in sets]
    sets_df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": range(len(sets)),
                "shingles": serialized_sets,
                "component": initial_components,
            }
        )
    )
    actual_edges = crowds.link_skewed_sets(sets_df, 80, sets_per_block=12).collect()
    expected = connected_components(len(sets), edges)
    assert (
        connected_components(len(sets), [*actual_edges, *enumerate(initial_components)])
        == expected
    )
    assert 200 < len(set(expected)) < len(set(initial_components)) - 40


def test_templated_documents_are_grouped_exactly_with_few_comparisons(
    spark, monkeypatch
):
    texts = make_templated_documents(random.Random(4), 4000, n_replaced=7)
    original_compare = tiles.compare
    comparison_counts = []

    def spy_compare(pairs, blocks, kernel, within):
        sizes = dict(blocks.selectExpr("block", "size(sets)").collect())
        comparison_counts.append(sum(sizes[a] * sizes[b] for a, b in pairs.collect()))
        comparison_counts.append(
            within * sum(size * (size - 1) // 2 for size in sizes.values())
        )
        return original_compare(pairs, blocks, kernel, within)

    monkeypatch.setattr(tiles, "compare", spy_compare)
    expected = connected_components(
        len(texts), brute_force_similar_pairs([get_shingles(text) for text in texts])
    )
    assert (
        collect_by_doc_id(find_jaccard_groups(documents(spark, texts)), "component_id")
        == expected
    )
    assert len(set(expected)) < len(texts) - 10
    assert sum(comparison_counts[2:]) < len(texts) ** 2 / 2 / 5
