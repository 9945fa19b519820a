"""Check that results are unchanged when tasks fail after emitting partial output and are retried."""

import random

import pytest
from pyspark import TaskContext

from junctura.llm import jobs
from tests.llm.corpora import EDGE_CASE_TEXTS, edited, random_words, write_documents


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(6)
    originals = [random_words(rng, 90) for _ in range(10)]
    texts = [
        " ".join(edited(rng, words, n_edits))
        for words in originals
        for n_edits in range(4)
    ]
    return write_documents(tmp_path_factory.mktemp("corpus"), texts + EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "job",
    [jobs.jaccard_join, jobs.minhash_dedup, jobs.substring_dedup, jobs.token_counts],
)
def test_result_is_unchanged_when_every_python_task_fails_once(
    spark, folder, monkeypatch, job
):
    expected_df = job(spark, folder)
    original_map_in_arrow = type(expected_df).mapInArrow

    def flaky_map_in_arrow(df, kernel, schema):
        def fail_first_attempt(batches):
            for batch in kernel(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(expected_df), "mapInArrow", flaky_map_in_arrow)
    assert sorted(job(spark, folder).collect()) == sorted(expected_df.collect())
