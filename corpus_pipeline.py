"""Turn raw documents into training token ids: filter toxic content, deduplicate, decontaminate, then tokenize.

Each stage takes a session, the previous stage's output, and the directory containing ``labels.parquet`` and
``benchmark.parquet``. All but the last return the retained rows with their input schema. Null text is treated as
empty, rows without a ``doc_id`` are dropped, rows are deduplicated by ``doc_id``, and empty input gives empty output.
Text is never truncated for filtering or tokenization; it only has to fit in a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from junctura.llm import pieces
from junctura.llm.corpus import (
    deduplicate_documents,
    mark_deduplicated,
    stage,
    anti_join_ids,
)
from junctura.llm.decontamination import find_contamination
from junctura.llm.exact_dedup import find_exact_duplicates
from junctura.llm.jaccard import find_jaccard_groups
from junctura.llm.jobs import (
    SENTENCEPIECE_MODEL_FILE,
    predict_toxicity,
    read_table,
    resolve_tokenizer_path,
)
from junctura.sources.scratch import materialize_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on this corpus. Drops none without confirmed toxic examples."""
    docs = deduplicate_documents(docs)
    predictions = predict_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return anti_join_ids(docs, predictions.filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Empty texts are duplicates of each other."""
    docs = deduplicate_documents(docs)
    return anti_join_ids(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8). Texts without words are all kept."""
    docs = deduplicate_documents(docs)
    return anti_join_ids(
        docs, find_jaccard_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    docs = deduplicate_documents(docs)
    matches = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return anti_join_ids(docs, matches.filter("size(hit_words) > 0"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SentencePiece ``ids`` and whether they decode to the text (``round_trip``)."""
    return stage(
        pieces.encode(
            docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), verify=True
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents.parquet``, materializing each result as Parquet in the shared directory.

    Ids are deduplicated only once. A stage's input and intermediate tables are deleted once its output is written.
    """

    def run_stage(
        stage_fn: Callable[[SparkSession, DataFrame, str], DataFrame], docs: DataFrame
    ) -> DataFrame:
        return stage_fn(spark, mark_deduplicated(docs), sf_dir)

    documents = deduplicate_documents(read_table(spark, sf_dir, "documents"))
    return materialize_steps(
        documents, [partial(run_stage, stage_fn) for _, stage_fn in STAGES]
    )
