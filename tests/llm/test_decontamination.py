import random

import pytest

from junctura.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    edited,
    random_words,
)
from tests.llm.test_licenses import plain_words


@pytest.mark.parametrize(("window", "shingle"), [(10, 5), (4, 2)])
def test_contamination_matches_brute_force_window_search(spark, window, shingle):
    rng = random.Random(5)
    shared_prefix = random_words(rng, 11)
    items = [random_words(rng, n) for n in (1, 2, 4, 5, 6, 9, 10, 11, 40)] + [
        shared_prefix + random_words(rng, 8) for _ in range(5)
    ]
    items += [["la"] * 12, ["Émile"], [rng.choice("ab") for _ in range(30)]]
    texts = [
        random_words(rng, n % 3) + edited(rng, item, n // 2) + random_words(rng, n % 2)
        for item in items
        for n in range(6)
    ]
    texts += [
        items[8][5:14],
        items[8][5:15],
        items[8] * 2,
        [rng.choice("ab") for _ in range(500)],
    ]
    texts = [
        rng.choice([" ", ", ", "_"]).join(words).replace("w", "W") for words in texts
    ] + EDGE_CASE_TEXTS
    rows = [(n, " ".join(words)) for n, words in enumerate(items)]
    rows += [rows[3], (3, rows[5][1]), (None, "one"), (50, None), (51, "?!")]

    expected = []
    for words in map(plain_words, texts):
        hit_positions, item_ids = set(), set()
        for item_id, text in rows:
            item = plain_words(text)
            size = min(window, len(item))
            ngrams = [
                item[start : start + size]
                for start in range(len(item) - size + 1)
                if item
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + size] in ngrams
            ):
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
        expected.append((len(words), sorted(hit_positions), sorted(item_ids - {None})))
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string")
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, window, shingle
    )
    assert collect_by_doc_id(result_df, "n_words", "hit_words", "item_ids") == expected


def test_empty_benchmark_yields_no_contamination(spark):
    benchmark_df = spark.createDataFrame([], "item_id string, text string")
    result_df = find_contamination(documents(spark, ["a b", None]), benchmark_df)
    assert collect_by_doc_id(result_df, "n_words", "hit_words", "item_ids") == [
        (2, [], []),
        (0, [], []),
    ]
