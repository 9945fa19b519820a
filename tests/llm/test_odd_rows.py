"""Check that all jobs and pipeline stages handle dirty and empty input tables consistently."""

import pyarrow as pa
import pytest

import corpus_pipeline
from junctura.llm import jobs
from tests.llm.corpora import DOCUMENT_SCHEMA, write_tables
from tests.llm.test_merkle import expected_report

SPAN_SCHEMA = "base_sha256 string, spans string"
SCHEMAS = {
    jobs.license_scan: "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
    "labels string, score double",
    jobs.jaccard_join: "n_shingles bigint, component_id bigint, representative bigint",
    jobs.piece_encoding: "n_tokens bigint, ids array<int>, round_trip boolean",
    jobs.substring_dedup: "n_words bigint, n_removed bigint, kept_sha256 string",
    jobs.token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    jobs.secret_spans: f"n_assign bigint, n_access bigint, n_hex bigint, {SPAN_SCHEMA}",
    jobs.toxicity_scores: "held_out boolean, score double, predicted int",
    jobs.personal_data_spans: f"n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, {SPAN_SCHEMA}",
    jobs.benchmark_contamination: "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
    "contaminated boolean",
    jobs.exact_dedup: "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    jobs.fill_in_middle: "n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, "
    "restored_sha256 string",
    jobs.minhash_dedup: "n_shingles bigint, component_id bigint, kept boolean",
    jobs.merkle_manifest: "leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
    "verified boolean",
}
LONG_TEXT = (
    " ".join(f"w{n * n % 70001}" for n in range(120_000)) + " under the MIT license"
)
CLEAN_ROWS = [
    (-5, ""),
    (1, ""),
    (2, "the same row twice"),
    (3, "the greater text"),
    (4, "a leaked item"),
    (2**40, LONG_TEXT),
]
DIRTY_ROWS = [
    (-5, None),
    *CLEAN_ROWS[1:],
    CLEAN_ROWS[2],
    (3, "a lesser text"),
    (3, None),
    (None, "no id"),
    (None, None),
]
# Extra input columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "words",
    "key",
    "count",
    "position",
    "listed_id",
    "sieve_row",
    "version",
    "a.b",
]
CONFLICTING_COLUMNS += ["digest", "form", "tree", "level", "halves"]


def _folder(tmp_path_factory, rows, extra_columns=(), with_others=True):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in ("source", "lang", "n_chars"):
        table = table.append_column(name, pa.nulls(len(rows), pa.string()))
    for name in extra_columns:
        table = table.add_column(
            0,
            name,
            pa.array([None if i % 2 else "x" for i in range(len(rows))], pa.string()),
        )
    labels = pa.table(
        {"doc_id": [1, 1, 2, 3, 4, None, 99], "toxic": [0, 0, None, 0, 0, 1, 0]}
    )
    benchmark = pa.table(
        {
            "item_id": [7, 7, 8, 9, None],
            "text": ["A leaked item!", "A leaked item!", None, "", "?"],
        }
    )
    aux_tables = {"labels": labels, "benchmark": benchmark}
    if not with_others:
        aux_tables = {
            name: aux_table.slice(0, 0) for name, aux_table in aux_tables.items()
        }
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=table, **aux_tables
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "tidy": _folder(tmp_path_factory, CLEAN_ROWS),
        "untidy": _folder(tmp_path_factory, DIRTY_ROWS, CONFLICTING_COLUMNS),
        "empty": _folder(tmp_path_factory, [], with_others=False),
    }


@pytest.fixture(scope="module")
def results(spark, pool, folders):
    def run_job(job, folder):
        result_df = job(spark, folder)
        return result_df.dtypes, result_df.toArrow().sort_by("doc_id")

    def wrap_as_job(stage_fn):
        return lambda spark, folder: stage_fn(
            spark, jobs.read_table(spark, folder, "documents"), folder
        )

    futures = {
        (job, name): pool.submit(run_job, job, folder)
        for job in SCHEMAS
        for name, folder in folders.items()
    }
    for stage, stage_fn in corpus_pipeline.STAGES:
        futures |= {
            (stage, name): pool.submit(run_job, wrap_as_job(stage_fn), folders[name])
            for name in ("untidy", "empty")
        }
    return futures


@pytest.mark.parametrize("job", SCHEMAS, ids=lambda job: job.__name__)
def test_dirty_and_clean_inputs_produce_same_output(results, folders, job):
    (dtypes, clean_output), (_, dirty_output), (empty_dtypes, empty_output) = (
        results[job, name].result() for name in folders
    )
    assert ", ".join(map(" ".join, dtypes)) == f"doc_id bigint, {SCHEMAS[job]}"
    assert clean_output["doc_id"].to_pylist() == [doc_id for doc_id, _ in CLEAN_ROWS]
    if job is jobs.merkle_manifest:
        # Only the manifest job distinguishes null text from an empty string.
        for actual, input_rows in (
            (clean_output, CLEAN_ROWS),
            (dirty_output, [(-5, None), *CLEAN_ROWS[1:]]),
        ):
            rows = [(doc_id, None, None, None, text) for doc_id, text in input_rows]
            assert [
                tuple(row.values())[1:] for row in actual.to_pylist()
            ] == expected_report(rows, rows)
    else:
        assert dirty_output.to_pylist() == clean_output.to_pylist()
    assert (empty_dtypes, len(empty_output)) == (dtypes, 0)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("toxicity", []),
        ("exact_dedup", [-5]),
        ("jaccard_join", []),
        ("decontamination", [4]),
    ],
)
def test_filter_stages_leave_retained_rows_unchanged(results, stage, dropped):
    _, filtered = results[stage, "untidy"].result()
    assert filtered.column_names == [
        *reversed(CONFLICTING_COLUMNS),
        "doc_id",
        "text",
        "source",
        "lang",
        "n_chars",
    ]
    expected = [row for row in [(-5, None), *CLEAN_ROWS[1:]] if row[0] not in dropped]
    assert (
        list(zip(filtered["doc_id"].to_pylist(), filtered["text"].to_pylist()))
        == expected
    )
    assert len(results[stage, "empty"].result()[1]) == 0


def test_last_stage_encodes_every_document(results):
    _, encoded = results["sentencepiece", "untidy"].result()
    assert (
        encoded.to_pylist()
        == results[jobs.piece_encoding, "tidy"].result()[1].to_pylist()
    )
    assert all(encoded["round_trip"].to_pylist())
    assert len(results["sentencepiece", "empty"].result()[1]) == 0
