"""Utilities for reading, tokenizing and filtering documents without shuffling the whole corpus."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from typing import Any
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.functions.sql import with_columns_evaluated_once, exprs, literal
from junctura.sources.scratch import materialize, materialize_with_metrics

# Matches a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z are already lowercased.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Caps a BitmapFilter at 2 ** SIEVE_ROW_BITS rows of 64 bits, regardless of the number of keys.
SIEVE_ROW_BITS = 20

# Keep Arrow batches small, since each is copied several times off-heap on its way to Python. Clean up shuffle files,
# which are no longer needed once a table is materialized.
STEP_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_conf_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_deduplicated_dfs: WeakSet[DataFrame] = WeakSet()


@contextmanager
def _apply_step_conf(spark: SparkSession) -> Iterator[None]:
    """Apply the ``STEP_SPARK_CONF`` entries the session has not set, and unset them when its last active step ends."""
    with _conf_lock:
        managed_keys = [
            key
            for key in STEP_SPARK_CONF
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, STEP_SPARK_CONF[key])
    try:
        yield
    finally:
        with _conf_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared scratch folder with bounded memory, and clean up its shuffle files."""
    with _apply_step_conf(rows.sparkSession):
        return materialize(rows)


def stage_with_metrics(
    rows: DataFrame, *metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage``, but also return named aggregates collected during the write."""
    with _apply_step_conf(rows.sparkSession):
        return materialize_with_metrics(rows, *metrics)


class BitmapFilter:
    """A bounded-size broadcast bitmap for testing key membership, with false positives but no false negatives.

    Use it as a join pre-filter to avoid shuffling rows that cannot match. More keys raise the false positive rate,
    which affects the cost of the join but never its result. Keys are SQL expressions and must have the same types
    on both sides.
    """

    def __init__(self, keys: DataFrame, key: str) -> None:
        row_index, bit_mask = self._place(key)
        self._bitmap = F.broadcast(
            keys.groupBy(row_index.alias("sieve_row")).agg(
                F.bit_or(bit_mask).alias("sieve_bits")
            )
        )

    @staticmethod
    def _place(key: str) -> list[Column]:
        key_hash = f"xxhash64({key})"
        return exprs(
            f"shiftrightunsigned({key_hash}, {64 - SIEVE_ROW_BITS})",
            f"shiftleft(1L, int({key_hash} & 63))",
        )

    def _join(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        row_index, bit_mask = self._place(key)
        condition = (self._bitmap["sieve_row"] == row_index) & (
            self._bitmap["sieve_bits"].bitwiseAND(bit_mask) != 0
        )
        return rows.join(self._bitmap, condition, how)

    def passing(self, rows: DataFrame, key: str) -> DataFrame:
        return self._join(rows, key, "left_semi")

    def stopped(self, rows: DataFrame, key: str) -> DataFrame:
        return self._join(rows, key, "left_anti")

    def marked(self, rows: DataFrame, key: str) -> DataFrame:
        """Return all rows with a boolean ``passes`` column that flags possible matches."""
        return self._join(rows, key, "left").selectExpr(
            *rows.columns, "sieve_bits IS NOT NULL AS passes"
        )


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = ids.selectExpr("doc_id AS listed_id")
    return docs.join(join_keys, F.col("doc_id") == join_keys["listed_id"], how)


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, keeping all columns."""
    return _join_on_doc_id(
        BitmapFilter(ids, "bigint(doc_id)").passing(docs, "bigint(doc_id)"),
        ids,
        "left_semi",
    )


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, keeping all columns."""
    ids = stage(ids.select("doc_id"))
    id_filter = BitmapFilter(ids, "bigint(doc_id)")
    false_positives = _join_on_doc_id(
        id_filter.passing(docs, "bigint(doc_id)"), ids, "left_anti"
    )
    return id_filter.stopped(docs, "bigint(doc_id)").union(false_positives)


def sample_by_hash(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """Sample the ``bound`` rows with the lowest key hashes, pre-filtering so few extra rows reach the final task."""
    fraction = (1.2 * bound + 100) / max(rows.count(), 1)
    normalized_hash = f"(xxhash64({key}) / pow(2, 64) + 0.5)"
    return (
        rows.filter(f"{normalized_hash} <= {literal(fraction)}")
        .orderBy(F.expr(normalized_hash))
        .limit(bound)
    )


def mark_deduplicated(docs: DataFrame) -> DataFrame:
    """Mark this DataFrame instance as having a unique id on every row, so operators skip the duplicate check."""
    _deduplicated_dfs.add(docs)
    return docs


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns. If the ids are unique, this costs one scan of the ids."""
    if docs in _deduplicated_dfs:
        return docs
    valid_docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_docs.select("doc_id").groupBy("doc_id").count().filter("count > 1")
    )
    if not duplicate_ids.count():
        return mark_deduplicated(valid_docs)
    versions = semi_join_ids(valid_docs, duplicate_ids).selectExpr(
        "doc_id", "struct(*) AS version"
    )
    selected = versions.groupBy("doc_id").agg(
        *exprs("max_by(version, struct(version.text, string(version))) AS chosen")
    )
    return mark_deduplicated(
        anti_join_ids(valid_docs, duplicate_ids).union(
            stage(selected.select("chosen.*"))
        )
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, deduplicated by id. Null texts become empty strings."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return (
        mark_deduplicated(texts)
        if docs in _deduplicated_dfs
        else deduplicate_documents(texts)
    )


def folded(text: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def tokenize_words(text: str) -> str:
    """Return a SQL expression that splits the case-folded text into words on ASCII punctuation and whitespace."""
    return f"regexp_extract_all({folded(text)}, {literal(WORD_PATTERN)}, 0)"


def explode_word_positions(texts: DataFrame) -> DataFrame:
    """Return one row per word with ``doc_id``, the document's ``words`` array and the word's ``position``.

    A text without words gets a single row at position 0. A document's rows share one array only within a Spark
    stage, so drop ``words`` before a shuffle.
    """
    position_expr = (
        "explode_outer(sequence(0, greatest(size(words) - 1, 0))) AS position"
    )
    return with_columns_evaluated_once(texts, words=tokenize_words("text")).selectExpr(
        "doc_id", "words", position_expr
    )
