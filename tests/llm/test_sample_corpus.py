"""Integration tests for the jobs and the pipeline, using the sample tables."""

from importlib.resources import files

import duckdb
import pytest

import corpus_pipeline
from junctura.llm import jobs
from junctura.llm.__main__ import main
from junctura.sources.warehouse import Warehouse
from tests.llm.corpora import collect_by_doc_id
from tests.llm.test_jaccard import connected_components, similar_pairs

SQL_FILES = {
    path.name.removesuffix(".sql"): path
    for path in (files("junctura.llm") / "sql").iterdir()
}


def _database(folder):
    conn = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        conn.sql(f"CREATE TABLE {name} AS FROM '{folder}/{name}.parquet'")
    return conn


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_reference_sql(spark, sample_data, name):
    expected = _database(sample_data / "sf0.01").sql(SQL_FILES[name].read_text())
    result_df = getattr(jobs, name)(spark, sample_data / "sf0.01")
    assert result_df.columns == expected.columns
    assert collect_by_doc_id(result_df, *result_df.columns) == sorted(
        expected.fetchall()
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_data):
    folder = sample_data / "sf0.1"
    labels_df = jobs.read_table(spark, folder, "labels")
    predictions_df = (
        jobs.toxicity_scores(spark, folder).filter("held_out").join(labels_df, "doc_id")
    )
    n_true_positives, n_flagged, n_toxic = predictions_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert n_true_positives / n_flagged >= 0.9
    assert n_true_positives / n_toxic >= 0.85


def test_pipeline_applies_each_stage_to_previous_stage_output(spark, sample_data):
    folder = sample_data / "sf0.001"
    conn = _database(folder)

    def delete_documents(ids):
        assert ids
        conn.execute("DELETE FROM documents WHERE list_contains(?, doc_id)", [ids])

    def select_doc_ids(job, condition):
        return [
            row[0]
            for row in conn.sql(
                f"FROM ({SQL_FILES[job].read_text()}) WHERE {condition}"
            ).fetchall()
        ]

    delete_documents(
        collect_by_doc_id(
            jobs.toxicity_scores(spark, folder).filter("predicted = 1"), "doc_id"
        )
    )
    delete_documents(select_doc_ids("exact_dedup", "NOT kept"))
    ids, texts = zip(
        *conn.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )
    delete_documents(
        [
            ids[i]
            for i, root in enumerate(
                connected_components(len(ids), similar_pairs(texts))
            )
            if root != i
        ]
    )
    delete_documents(select_doc_ids("benchmark_contamination", "contaminated"))
    expected = [
        (doc_id, True)
        for (doc_id,) in conn.sql(
            "SELECT doc_id FROM documents ORDER BY doc_id"
        ).fetchall()
    ]
    assert (
        collect_by_doc_id(corpus_pipeline.run(spark, folder), "doc_id", "round_trip")
        == expected
    )


def test_cli_writes_report(spark, sample_data, tmp_path):
    main(["secret_spans", str(sample_data / "sf0.001"), "--output", str(tmp_path)])
    expected = collect_by_doc_id(
        jobs.secret_spans(spark, sample_data / "sf0.001"), "spans"
    )
    assert (
        any(expected)
        and collect_by_doc_id(Warehouse(spark, tmp_path).read("secret_spans"), "spans")
        == expected
    )
