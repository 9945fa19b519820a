"""Exact duplicate detection by progressive refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame

from junctura.functions.sql import exprs
from junctura.llm.corpus import semi_join_ids, folded, stage, select_texts


def _find_duplicate_groups(df: DataFrame, *key: str) -> DataFrame:
    """Return the rows with a duplicate key, adding each group's ``group_size`` and its largest id as ``keep_id``.

    Groups are partially aggregated before the shuffle and joined back with a salt derived from the id, which spreads
    a skewed key across all tasks.
    """
    n_salts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted = df.selectExpr("*", f"int(pmod(xxhash64(doc_id), {n_salts})) AS salt").drop(
        "keep_id", "group_size"
    )
    group_aggs = exprs(
        "max(doc_id) AS keep_id", "count(*) AS group_size", "collect_set(salt) AS salts"
    )
    groups = salted.groupBy(*key).agg(*group_aggs).filter("group_size > 1")
    return salted.join(
        stage(groups.selectExpr("* EXCEPT (salts)", "explode(salts) AS salt")),
        [*key, "salt"],
    )


def find_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = 128,
    fold_case: bool = True,
    digest_all: bool = False,
) -> DataFrame:
    """Find identical texts and return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    The largest id in each group is kept. Documents are grouped by length, then by the hash of their first
    ``prefix_chars`` characters, then by the SHA-256 of the full text. Each step processes only the documents that
    collided in the previous one, however many there are. The texts are scanned twice. With ``digest_all``, the second
    scan hashes every document and adds a ``text_sha256`` column.

    ``fold_case`` ignores ASCII case. Null and empty texts are all duplicates of each other. See ``junctura.llm`` for
    other edge cases.
    """
    texts = select_texts(docs)
    normalize = folded if fold_case else str
    prefix_expr = f"xxhash64({normalize(f'left(text, {prefix_chars})')}) AS prefix"

    fingerprints = stage(
        texts.selectExpr("doc_id", "octet_length(text) AS n_bytes", prefix_expr)
    )
    candidate_ids = stage(
        _find_duplicate_groups(
            _find_duplicate_groups(fingerprints, "n_bytes").drop("salt"),
            "n_bytes",
            "prefix",
        ).select("doc_id")
    )
    texts_to_hash = texts if digest_all else semi_join_ids(texts, candidate_ids)
    digests = stage(
        texts_to_hash.selectExpr(
            "doc_id", f"unhex(sha2({normalize('text')}, 256)) AS digest"
        )
    )
    duplicates = _find_duplicate_groups(
        digests.join(candidate_ids, "doc_id") if digest_all else digests, "digest"
    )

    all_docs = digests if digest_all else fingerprints
    return all_docs.join(
        stage(duplicates.select("doc_id", "keep_id", "group_size")), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        *(["lower(hex(digest)) AS text_sha256"] if digest_all else []),
    )
