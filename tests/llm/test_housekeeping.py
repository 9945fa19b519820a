"""Tests that operators restore session state and avoid redundant work."""

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from junctura.llm.corpus import (
    STEP_SPARK_CONF,
    deduplicate_documents,
    stage,
    select_texts,
)
from tests.llm.corpora import documents


def test_concurrent_or_failed_steps_restore_spark_conf(spark, pool):
    session, (unset_key, overridden_key) = spark.newSession(), STEP_SPARK_CONF
    session.conf.unset(unset_key)
    session.conf.set(overridden_key, "false")
    original_conf = session.conf.getAll

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    texts_df = session.range(0, 20, 1, 1).selectExpr("repeat('x', 1000000)")
    staged_dfs = pool.map(
        lambda _: stage(texts_df.mapInArrow(get_batch_sizes, "n bigint")), range(4)
    )
    assert all(row["n"] <= 5 for df in staged_dfs for row in df.collect())
    with pytest.raises(PySparkException, match="lost"):
        stage(session.range(1).filter("raise_error('lost') IS NULL"))
    assert session.conf.getAll == original_conf


def test_duplicate_id_check_runs_only_once(spark, monkeypatch):
    docs_df = deduplicate_documents(documents(spark, ["a", None]))
    duplicated_df = docs_df.union(docs_df)
    assert select_texts(duplicated_df).count() == 2
    monkeypatch.setattr(type(docs_df), "count", None)
    assert sorted(select_texts(select_texts(docs_df)).collect()) == [(0, "a"), (1, "")]
