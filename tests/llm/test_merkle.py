import hashlib
import random

import pyarrow as pa
import pytest

from junctura.llm.jobs import amend_seal, audit_corpus, build_proof_report, seal_corpus
from junctura.llm.merkle import (
    DEFAULT_FIELDS,
    update_manifest,
    build_manifest,
    load_manifest,
    build_proofs,
    verify_proofs,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, write_tables

SCHEMA = pa.schema(
    zip(DEFAULT_FIELDS, [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string()])
)
# U+1F600 sorts after U+FF5E in UTF-8, but before it in UTF-16.
SOURCE_SIZES = {
    None: 4,
    "": 1,
    "Z": 3,
    "a": 9,
    "b": 10,
    "hot": 250,
    "é": 2,
    "～": 27,
    "😀": 28,
    "one": 1,
}


def _make_rows():
    rng = random.Random(5)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a line\n" * 700_000,
        *(f"text\n{n}" for n in range(len(sources))),
    ]
    ids = rng.sample(range(-500, 5000), len(sources))
    return [
        (i, s, rng.choice([None, "en", "-"]), rng.choice([None, 0, -7]), t)
        for i, s, t in zip(ids, sources, texts)
    ]


def _to_arrow(rows):
    return pa.Table.from_pylist(
        [dict(zip(DEFAULT_FIELDS, row)) for row in rows], SCHEMA
    )


def _to_dataframe(spark, rows):
    return spark.createDataFrame(_to_arrow(rows)).repartition(3)


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf_hash(row):
    return _hash(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof: the sibling hashes before and after its ancestor at each level."""
    paths, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for n, path in enumerate(paths):
            group, offset = divmod(n // leaves_per_node, fanout)
            path.append(
                {
                    "before": "".join(sibling_groups[group][:offset]),
                    "after": "".join(sibling_groups[group][offset + 1 :]),
                }
            )
        nodes, leaves_per_node = [
            _hash(*group) for group in sibling_groups
        ], leaves_per_node * fanout
    return nodes[0], paths


def expected_proofs(rows, rows_to_verify, fanout=3):
    """Return (leaf hash, subroot, root, proof, recomputed root, verified) for each document, ordered by id."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    groups = [sorted(row for row in rows if row[1] == source) for source in sources]
    trees = [_tree([_leaf_hash(row) for row in group], fanout) for group in groups]
    root, subroot_paths = _tree([subroot for subroot, _ in trees], fanout)
    leaves_to_verify = {row[0]: _leaf_hash(row) for row in rows_to_verify}
    proofs = {}
    for group, (subroot, paths), subroot_path in zip(groups, trees, subroot_paths):
        for row, path in zip(group, paths):
            computed_hash = leaves_to_verify.get(row[0])
            for step in path + subroot_path:
                computed_hash = computed_hash and _hash(
                    step["before"], computed_hash, step["after"]
                )
            proofs[row[0]] = (
                _leaf_hash(row),
                subroot,
                root,
                path + subroot_path,
                computed_hash,
                computed_hash == root,
            )
    return [proofs[doc_id] for doc_id in sorted(proofs)]


def expected_report(rows, rows_to_verify):
    return [
        (
            leaf,
            subroot,
            root,
            _hash(*(step["before"] + step["after"] for step in proof)),
            computed_root,
            verified,
        )
        for leaf, subroot, root, proof, computed_root, verified in expected_proofs(
            rows, rows_to_verify
        )
    ]


@pytest.mark.parametrize(("fanout", "stride"), [(3, 2), (7, 9)])
def test_proofs_match_reference_tree_and_detect_changed_and_missing_rows(
    spark, fanout, stride
):
    rows = _make_rows()
    rows_to_verify = [
        (*row[:4], row[4].replace("\n", "")) if row[4] and row[0] % 2 else row
        for row in rows[:-3]
    ]
    manifest = build_manifest(_to_dataframe(spark, rows), fanout=fanout)
    proofs_df = build_proofs(
        manifest,
        _to_dataframe(spark, [*rows_to_verify, (9999, "a", None, None, "a stranger")]),
        stride,
    )
    expected = expected_proofs(rows, rows_to_verify, fanout)
    assert collect_by_doc_id(proofs_df, *proofs_df.columns[1:]) == expected
    assert (
        manifest.root() == expected[0][2]
        and 100 < sum(row[-1] for row in expected) < 250
    )


def test_single_leaf_is_its_own_root(spark):
    rows = [(1, None, None, None, None)]
    report_df = build_proof_report(
        _to_dataframe(spark, rows), _to_dataframe(spark, rows)
    )
    leaf = _hash("1:1----")
    assert (
        collect_by_doc_id(report_df, *report_df.columns[1:])
        == expected_report(rows, rows)
        == [(*[leaf] * 3, _hash(), leaf, True)]
    )


def test_proofs_are_unaffected_by_cte_recursion_row_limit(spark):
    session = spark.newSession()
    rows = _make_rows()[:8]
    session.conf.set("spark.sql.cteRecursionRowLimit", "5")
    report_df = build_proof_report(
        _to_dataframe(session, rows), _to_dataframe(session, rows)
    )
    assert collect_by_doc_id(report_df, *report_df.columns[1:]) == expected_report(
        rows, rows
    )


def test_deep_tree_uses_one_recursive_query_with_paths_bounded_by_stride(
    spark, monkeypatch
):
    session = spark.newSession()
    rows = [(n, "a", "en", n, f"text {n}") for n in range(33)]
    query_results = []
    manifest = build_manifest(_to_dataframe(session, rows), fanout=2)
    original_sql = session.sql

    def spy_sql(query, **tables):
        query_results.append(original_sql(query, **tables))
        return query_results[-1]

    monkeypatch.setattr(session, "sql", spy_sql)
    proofs_df = build_proofs(manifest, _to_dataframe(session, rows), stride=2)
    assert collect_by_doc_id(proofs_df, *proofs_df.columns[1:]) == expected_proofs(
        rows, rows, fanout=2
    )
    assert [df.selectExpr("max(size(path))").first()[0] for df in query_results] == [2]


def test_audit_and_proofs_work_from_saved_manifest_alone(spark, tmp_path):
    rows = _make_rows()[:9]
    manifest_path = f"{tmp_path}/seal"
    updated_rows = [
        (*rows[0][:4], ""),
        *rows[2:],
        rows[2],
        (9999, "a", None, None, "a stranger"),
    ]
    expected = expected_proofs(rows, updated_rows)
    summary_df = seal_corpus(
        spark, write_tables(tmp_path, documents=_to_arrow(rows)), manifest_path
    )
    assert summary_df.collect() == [(9, expected[0][2], manifest_path)]

    (tmp_path / "later").mkdir()
    audit_df = audit_corpus(
        spark,
        write_tables(tmp_path / "later", documents=_to_arrow(updated_rows)),
        manifest_path,
    )
    expected_states = {row[0]: "intact" for row in rows} | {
        rows[0][0]: "changed",
        rows[1][0]: "missing",
        9999: "added",
    }
    assert collect_by_doc_id(audit_df, "doc_id", "state") == sorted(
        expected_states.items()
    )
    proofs_df = build_proofs(
        load_manifest(spark, manifest_path),
        _to_dataframe(spark, updated_rows),
        stride=2,
    )
    assert collect_by_doc_id(proofs_df, *proofs_df.columns[1:]) == expected


def test_incremental_manifest_update_matches_full_rebuild(spark, tmp_path):
    rows = [
        (n, source, "en", n, f"text {n}")
        for n, source in enumerate([None, "a", "a", "a", "a", "lone", "z", "z"])
    ]
    manifest_path = f"{tmp_path}/seal"
    seal_corpus(spark, write_tables(tmp_path, documents=_to_arrow(rows)), manifest_path)

    upserts = [
        (2, "a", "en", 2, None),
        (3, None, "en", 3, "text 3"),
        (-1, "a", None, None, ""),
        (50, "b", "en", 1, "new"),
    ]
    updated_rows = [rows[0], rows[4], *rows[6:], *upserts]
    (tmp_path / "today").mkdir()
    removed_ids = pa.table({"doc_id": [1, 1, 5, 50, 777, None]})
    input_dir = write_tables(
        tmp_path / "today",
        documents=_to_arrow([*upserts, upserts[0]]),
        removed=removed_ids,
    )
    expected = expected_proofs(updated_rows, updated_rows)
    assert amend_seal(
        spark, input_dir, manifest_path, f"{input_dir}/removed.parquet"
    ).collect() == [(8, expected[0][2], manifest_path)]

    updated_manifest = load_manifest(spark, manifest_path)
    proofs_df = build_proofs(updated_manifest, _to_dataframe(spark, updated_rows))
    assert collect_by_doc_id(proofs_df, *proofs_df.columns[1:]) == expected
    subroots = {row[1]: proof[1] for row, proof in zip(sorted(updated_rows), expected)}
    source_sizes = {None: 2, "a": 3, "b": 1, "z": 2}
    assert set(updated_manifest.subroots().collect()) == {
        (source, n, subroots[source]) for source, n in source_sizes.items()
    }


def test_empty_manifest_keeps_fanout_on_update_and_can_be_emptied_again(spark):
    rows = [(n, "a", None, None, "text") for n in range(3)]
    empty_df = _to_dataframe(spark, [])
    updated_manifest = update_manifest(
        build_manifest(empty_df, fanout=2), _to_dataframe(spark, rows)
    )
    assert updated_manifest.root() == expected_proofs(rows, rows, fanout=2)[0][2]
    assert (
        update_manifest(
            updated_manifest, empty_df, removed=_to_dataframe(spark, rows)
        ).root()
        is None
    )


def test_empty_corpus_manifest_has_no_root(spark, tmp_path):
    input_dir = write_tables(tmp_path, documents=_to_arrow([]))
    manifest_path = f"{tmp_path}/seal"
    assert seal_corpus(spark, input_dir, manifest_path).collect() == [
        (0, None, manifest_path)
    ]
    assert audit_corpus(spark, input_dir, manifest_path).isEmpty()


def test_verifies_only_authentic_documents_with_valid_proofs(spark):
    # Simulate a second-preimage attack: one document's text is the forged row's hash, so its leaf poses as that row's parent.
    forged_row = (100, "a", None, None, "never in the corpus")
    rows = [
        (0, "a", None, None, _leaf_hash(forged_row)),
        *((n, "ab"[n % 2], "en", 1, f"text {n}") for n in range(1, 12)),
    ]
    expected = expected_proofs(rows, rows)
    root = expected[0][2]
    paths = [proof for _, _, _, proof, _, _ in expected]
    forged_step = {"before": "1:01:a--64:", "after": ""}
    assert _hash(forged_step["before"], _leaf_hash(forged_row)) == _leaf_hash(rows[0])

    proof_rows = [
        *enumerate(paths[:9]),
        (8, paths[7]),
        (9, paths[10]),
        (10, None),
        (100, [forged_step, *paths[0]]),
    ]
    proofs_df = spark.createDataFrame(
        pa.Table.from_pylist([{"doc_id": i, "proof": proof} for i, proof in proof_rows])
    )
    docs_df = _to_dataframe(
        spark, [rows[0], (*rows[1][:4], "edited"), *rows[2:], forged_row]
    )
    assert collect_by_doc_id(verify_proofs(docs_df, proofs_df, root), "verified") == [
        True,
        False,
        *[True] * 7,
        *[False] * 4,
    ]
    assert not any(
        collect_by_doc_id(verify_proofs(docs_df, proofs_df, None), "verified")
    )
