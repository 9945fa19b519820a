"""Per-document token counts, computed without encoding the documents."""

from __future__ import annotations

from functools import partial
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.functions.sql import exprs
from junctura.llm.corpus import stage, select_texts
from junctura.llm.kernels import pretokens
from junctura.llm.vocabularies import read_vocabulary

# Limits on the number and byte length of the pre-tokens that are broadcast.
MAX_COMMON_PRETOKENS = 500_000
MAX_COMMON_PRETOKEN_BYTES = 32


def _min_common_frequency_level(vocabulary: DataFrame, max_common: int) -> int:
    """Return the lowest positive frequency ``level`` with at most ``max_common`` pre-tokens at or above it."""
    level_counts = sorted(
        vocabulary.filter("level > 0").groupBy("level").count().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in level_counts)
    return next(
        (
            level + 1
            for (level, _), total in zip(level_counts, running_totals)
            if total > max_common
        ),
        1,
    )


def _explode_postings(postings: DataFrame) -> DataFrame:
    entries = postings.selectExpr("*", "posexplode(doc_ids) AS (entry, doc_id)")
    return entries.selectExpr(
        "* EXCEPT (doc_ids, frequencies, entry)", "frequencies[entry] AS frequency"
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, max_common: int = MAX_COMMON_PRETOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, using a byte-level BPE tokenizer (.json).

    Each distinct pre-token is tokenized once, and its token count is joined to its per-document frequencies.
    Up to ``max_common`` of the most frequent pre-tokens use a broadcast join, so only the rare ones are shuffled.

    No special tokens are added, but one that appears in a text counts as a single token. Null and empty texts have a
    count of 0. See ``junctura.llm`` for other edge cases.
    """
    tokenizer_json = read_vocabulary(tokenizer_path)
    build_postings = partial(
        pretokens.list_postings, pretokens.get_added_tokens(tokenizer_json)
    )
    postings = stage(
        select_texts(docs).mapInArrow(
            build_postings,
            "pretoken string, doc_ids array<bigint>, frequencies array<int>",
        )
    )
    count_pieces = partial(
        pretokens.count_pieces,
        docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json}),
    )
    # Bucket by log document frequency. Four levels per doubling gives a few hundred levels at most.
    level_sql = f"IF(octet_length(pretoken) <= {MAX_COMMON_PRETOKEN_BYTES}, int(4 * log2(sum(size(doc_ids)))), 0) AS level"
    distinct_pretokens = postings.groupBy("pretoken").agg(*exprs(level_sql))
    vocabulary = stage(
        distinct_pretokens.mapInArrow(
            count_pieces, "pretoken string, level int, n_pieces bigint"
        )
    )

    is_common = f"level >= {_min_common_frequency_level(vocabulary, max_common)}"
    common_pretokens = F.broadcast(vocabulary.filter(is_common).drop("level"))
    entries = _explode_postings(postings.join(common_pretokens, "pretoken", "left"))
    rare_entries = (
        entries.filter("n_pieces IS NULL")
        .drop("n_pieces")
        .join(vocabulary.filter(f"NOT {is_common}"), "pretoken")
    )
    aggregations = (
        "sum(bigint(frequency) * octet_length(pretoken)) AS n_bytes",
        "sum(frequency * n_pieces) AS n_tokens",
    )
    return (
        entries.filter("n_pieces IS NOT NULL")
        .unionByName(rare_entries.drop("level"))
        .groupBy("doc_id")
        .agg(*exprs(*aggregations))
    )
