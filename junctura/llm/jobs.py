"""Jobs that run the corpus operators with production settings on an input folder and report results per document.

The folder contains ``documents.parquet``, plus ``labels.parquet`` and ``benchmark.parquet`` for jobs that need them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.functions.sql import exprs
from junctura.llm import infilling, merkle, pieces, pii, secret_scan
from junctura.llm.corpus import mark_deduplicated, select_texts
from junctura.llm.decontamination import find_contamination
from junctura.llm.exact_dedup import find_exact_duplicates
from junctura.llm.jaccard import find_jaccard_groups
from junctura.llm.license_templates import BASE_PHRASES
from junctura.llm.licenses import scan_licenses
from junctura.llm.minhash import find_near_duplicates
from junctura.llm.substrings import remove_repeats
from junctura.llm.token_counts import count_tokens
from junctura.llm.toxicity import score_toxicity, train_toxicity
from junctura.sources.scratch import resolve_output_folder, scratch_scope

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3
# Hold out 25% of the documents from training to evaluate model accuracy.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a file name against ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _join_sorted_distinct(values: str) -> str:
    return f"array_join(sort_array(array_distinct({values})), ',')"


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return detections.selectExpr(
        "*", "filter(spans, s -> s.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of the three most common declarations."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.selectExpr(
        "*", f"filter(spans, s -> s.template < {len(BASE_PHRASES)}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{_join_sorted_distinct('base.label')} AS base_labels",
        f"{_join_sorted_distinct('spans.label')} AS labels",
        "coalesce(array_max(spans.score), 0D) AS score",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return find_jaccard_groups(read_table(spark, folder, "documents"))


def piece_encoding(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return pieces.encode(
        read_table(spark, folder, "documents"), model_path, verify=True
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages. Report the removed word count and a digest of the remaining text."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of passwords, access keys, private keys and signed tokens in each document."""
    return _build_span_report(
        secret_scan.scan_secrets(read_table(spark, folder, "documents")),
        secret_scan.BASE_KINDS,
    )


def predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on the training split and return each ``doc_id`` with ``held_out``, ``score`` and ``predicted``.

    The ``toxic`` labels supply the positive examples, and their positive rate is the class prior. Null labels are
    ignored, and a document with multiple labels is toxic if any is positive. A score equal to the threshold is
    predicted toxic.
    """
    train_labels = labels.select("doc_id", "toxic").filter(
        f"NOT {IS_HELD_OUT} AND toxic IS NOT NULL"
    )
    doc_labels = train_labels.groupBy("doc_id").agg(
        *exprs("max(int(toxic = 1)) AS toxic")
    )
    prior = doc_labels.selectExpr("coalesce(avg(toxic), 0D)").first()[0]
    texts = select_texts(docs)
    model = train_toxicity(
        mark_deduplicated(texts.filter(f"NOT {IS_HELD_OUT}")),
        doc_labels.filter("toxic = 1"),
        prior,
    )
    return score_toxicity(texts, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood of being toxic with a model trained on the confirmed toxic examples."""
    return predict_toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of PII (personal addresses, numbers and names) in each document."""
    return _build_span_report(
        pii.detect_pii(read_table(spark, folder, "documents")), pii.BASE_KINDS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark passages, and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({_join_sorted_distinct('CAST(item_ids AS array<string>)')}, 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and report the id to keep and a text digest for each document."""
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), digest_all=True
    )


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each document is split for infilling, with digests of the output and the text restored from it."""
    transformed = infilling.fill_in_middle(read_table(spark, folder, "documents"))
    return infilling.restore_original_text(transformed).selectExpr(
        "doc_id",
        "n_chars AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(text, 256) AS restored_sha256",
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Select one document to keep per near-duplicate group, using word bigrams and a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def build_proof_report(docs: DataFrame, docs_to_verify: DataFrame) -> DataFrame:
    """Report each document's entry in the manifest of ``docs``, its Merkle proof digest and its verification result."""
    siblings_expr = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    return merkle.build_proofs(merkle.build_manifest(docs), docs_to_verify).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def merkle_manifest(
    spark: SparkSession, folder: str, copy: str | None = None
) -> DataFrame:
    """Compute the corpus's Merkle root and verify the documents in ``copy`` (by default ``folder``) against it."""
    return build_proof_report(
        read_table(spark, folder, "documents"),
        read_table(spark, copy or folder, "documents"),
    )


def _build_manifest_report(spark: SparkSession, location: str) -> DataFrame:
    saved_manifest = merkle.load_manifest(spark, location)
    metadata_cols = F.lit(saved_manifest.root()).cast("string").alias("root"), F.lit(
        location
    ).alias("location")
    return saved_manifest.groups[0].agg(
        F.count("*").alias("n_documents"), *metadata_cols
    )


def seal_corpus(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the Merkle manifest of the documents for later audits, and return its root and location."""
    location = resolve_output_folder(spark, output)
    with scratch_scope():
        merkle.save_manifest(
            merkle.build_manifest(read_table(spark, folder, "documents")), location
        )
    return _build_manifest_report(spark, location)


def amend_seal(
    spark: SparkSession, folder: str, manifest: str, removed: str | None = None
) -> DataFrame:
    """Upsert a folder containing only new and changed documents into the manifest saved at ``manifest``.

    ``removed`` is the path to a Parquet table of ``doc_id`` values to delete. The update is idempotent.
    """
    docs = read_table(spark, folder, "documents")
    removed_ids = spark.read.parquet(removed) if removed else None
    with scratch_scope():
        merkle.save_manifest(
            merkle.update_manifest(
                merkle.load_manifest(spark, manifest), docs, removed_ids
            ),
            manifest,
        )
    return _build_manifest_report(spark, manifest)


def audit_corpus(spark: SparkSession, folder: str, manifest: str) -> DataFrame:
    """Report which documents are intact, changed, missing or added relative to the manifest saved at ``manifest``."""
    return merkle.audit_documents(
        merkle.load_manifest(spark, manifest), read_table(spark, folder, "documents")
    )
