import hashlib

from junctura.llm import corpus, exact_dedup
from junctura.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents

TEXTS = [
    *EDGE_CASE_TEXTS,
    "ÉMILE",
    "éMILE",
    "émile",
    "x" * 4999 + "y",
    "X" * 5000,
    "two",
    "one ",
    *["hot"] * 50,
]


def _expected_dedup_rows(normalize):
    groups = [
        [
            n
            for n, other in enumerate(TEXTS)
            if normalize(other or "") == normalize(text or "")
        ]
        for text in TEXTS
    ]
    return [(max(group), len(group), max(group) == n) for n, group in enumerate(groups)]


def test_dedup_ignores_only_ascii_case_and_keeps_max_id(spark):
    result_df = find_exact_duplicates(documents(spark, TEXTS))
    assert collect_by_doc_id(
        result_df, "keep_id", "group_size", "kept"
    ) == _expected_dedup_rows(lambda text: text.encode().lower())


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(corpus, "SIEVE_ROW_BITS", 1)
    result_df = find_exact_duplicates(
        documents(spark, TEXTS), prefix_chars=1, fold_case=False
    )
    assert collect_by_doc_id(
        result_df, "keep_id", "group_size", "kept"
    ) == _expected_dedup_rows(str)
    docs_df = spark.range(500).toDF("doc_id")
    odd_ids_df = spark.range(1, 500, 2).toDF("doc_id")
    assert collect_by_doc_id(
        corpus.semi_join_ids(docs_df, odd_ids_df), "doc_id"
    ) == list(range(1, 500, 2))
    assert collect_by_doc_id(
        corpus.anti_join_ids(docs_df, odd_ids_df), "doc_id"
    ) == list(range(0, 500, 2))


def test_scans_texts_twice_and_hashes_only_candidates_with_saturated_prefilter(
    spark, monkeypatch
):
    staged = []

    def spy_stage(df):
        staged.append(
            (df._jdf.queryExecution().optimizedPlan().toString(), corpus.stage(df))
        )
        return staged[-1][1]

    monkeypatch.setattr(corpus, "SIEVE_ROW_BITS", 1)
    monkeypatch.setattr(exact_dedup, "stage", spy_stage)
    find_exact_duplicates(
        documents(spark, [f"{n // 2 if n < 2000 else n:05d}" for n in range(3000)])
    )
    assert [df.count() for plan, df in staged if "text#" in plan] == [3000, 2000]


def test_digest_all_returns_sha256_for_every_text(spark):
    result_df = find_exact_duplicates(documents(spark, TEXTS), digest_all=True)
    digests = [
        hashlib.sha256((text or "").encode().lower()).hexdigest() for text in TEXTS
    ]
    expected = [
        (*row, digest)
        for row, digest in zip(
            _expected_dedup_rows(lambda text: text.encode().lower()), digests
        )
    ]
    assert (
        collect_by_doc_id(result_df, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )
