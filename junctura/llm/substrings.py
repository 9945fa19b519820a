"""Find and remove duplicate substrings across a corpus using seed-and-extend matching.

Words are split on ASCII whitespace and compared without normalization. A passage is a repeat if the same word
sequence starts earlier, either in a document with a smaller id or in the same document, even if the two overlap.
Null and empty texts have no words; see ``junctura.llm`` for other input edge cases.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from junctura.functions.sql import with_columns_evaluated_once, exprs
from junctura.llm.corpus import BitmapFilter, stage, select_texts
from junctura.llm.kernels import winnowing
from junctura.llm.shared_keys import find_shared_key_entries
from junctura.operators.skew import join_spread

# Estimate used only to size the anchor shuffle.
BYTES_PER_WORD = 6


def _find_seed_matches(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the anchors that occur more than once, with the context words ``before`` and ``after`` them."""
    n_words = (
        texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    ) / BYTES_PER_WORD
    n_anchors = 2 * n_words / (min_words - anchor_words + 2)
    extract_anchors = partial(winnowing.list_anchors, min_words, anchor_words)
    shared_anchors = find_shared_key_entries(
        texts, extract_anchors, {"doc_id": "bigint", "position": "int"}, n_anchors
    )
    seeds_by_doc = stage(
        shared_anchors.groupBy("doc_id").agg(
            *exprs("collect_list(struct(position, is_first)) AS seeds")
        )
    )
    texts_with_seeds = (
        BitmapFilter(seeds_by_doc, "doc_id")
        .passing(texts, "doc_id")
        .join(seeds_by_doc, "doc_id")
    )
    schema = "key bigint, doc_id bigint, position int, is_first boolean, before array<bigint>, after array<bigint>"
    sorted_seeds = texts_with_seeds.selectExpr(
        "doc_id", "text", "sort_array(seeds) AS seeds"
    )
    return sorted_seeds.mapInArrow(
        partial(winnowing.flank_seeds, min_words, anchor_words), schema
    )


def _common_prefix_length_sql(left: str, right: str) -> str:
    """Return SQL for the length of the common prefix of two word arrays."""
    matches_sql = f"zip_with({left}, {right}, (a, b) -> coalesce(a = b, false))"
    return f"if({left} = {right}, size({left}), int(array_position({matches_sql}, false)) - 1)"


def _extend_seed_matches(seeds: DataFrame) -> DataFrame:
    """Join later seeds to their anchor's first occurrence and extend each match by ``n_left`` and ``n_right`` words.

    Context words are retained only for seeds whose match does not cover their full context.
    """
    first_seeds = seeds.filter("is_first").selectExpr(
        "key", "struct(doc_id, position, before, after) AS source"
    )
    seed_pairs = join_spread(seeds.filter("NOT is_first"), first_seeds, "key")
    matches = with_columns_evaluated_once(
        seed_pairs,
        n_left=_common_prefix_length_sql("before", "source.before"),
        n_right=_common_prefix_length_sql("after", "source.after"),
    )
    return matches.selectExpr(
        "doc_id",
        "position",
        "n_left",
        "n_right",
        "source.doc_id AS source_id",
        "source.position - position AS shift",
        "if(n_left < size(before) OR n_right < size(after), struct(key, before, after), NULL) AS unmatched",
    )


def _match_later_seeds(
    extended_seeds: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Match each extension that differs from its anchor's first occurrence to the earliest identical extension."""
    context_words = min_words - anchor_words
    extensions = (
        extended_seeds.filter("unmatched IS NOT NULL")
        .select("doc_id", "position", "n_left", "n_right", "unmatched.*")
        .selectExpr(
            "*",
            f"explode(sequence({context_words} - size(after), size(before))) AS back",
        )
        .filter(f"back > n_left OR {context_words} - back > n_right")
        .selectExpr(
            "key",
            f"xxhash64(back, slice(before, 1, back), slice(after, 1, {context_words} - back)) AS extension",
            "doc_id",
            "position - back AS start",
        )
    )
    extension_stats = extensions.groupBy("key", "extension").agg(
        *exprs("min(struct(doc_id, start)) AS source", "count(*) AS n")
    )
    duplicates = join_spread(
        extensions, extension_stats.filter("n > 1"), ["key", "extension"]
    ).filter("struct(doc_id, start) != source")
    return duplicates.selectExpr(
        "doc_id",
        "start",
        f"start + {min_words} AS stop",
        "source.doc_id AS source_id",
        "source.start - start AS shift",
    )


def _find_maximal_repeats(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    anchor_words = min(anchor_words, min_words)
    extended_seeds = stage(
        _extend_seed_matches(stage(_find_seed_matches(texts, min_words, anchor_words)))
    )
    matches = extended_seeds.selectExpr(
        "doc_id",
        "position - n_left AS start",
        f"position + {anchor_words} + n_right AS stop",
        "source_id",
        "shift",
    )
    diagonal_window = "PARTITION BY doc_id, source_id, shift ORDER BY start, stop"
    prev_max_stop_sql = f"max(stop) OVER ({diagonal_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches.filter(f"stop - start >= {min_words}")
        .union(_match_later_seeds(extended_seeds, min_words, anchor_words))
        .repartition("doc_id")
        .selectExpr("*", f"start > {prev_max_stop_sql} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({diagonal_window}) AS chain")
        .groupBy("doc_id", "source_id", "shift", "chain")
        .agg(*exprs("min(start) AS start", "max(stop) AS stop"))
        .selectExpr(
            "doc_id", "start", "stop", "source_id", "start + shift AS source_start"
        )
    )


def find_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return repeats of at least ``min_words`` as ``doc_id``, ``start``, ``stop``, ``source_id``, ``source_start``.

    Positions are zero-based word offsets and ``stop`` is exclusive. Every window of ``min_words`` contains an anchor.
    Each anchor is joined only to its first occurrence, and the match is extended in both directions up to the bounds
    of its windows. Extensions that differ from the first occurrence are matched among the later ones, so no repeat
    is missed. Matches that are contiguous in both documents are merged. Repeats from different sources may overlap.
    """
    return _find_maximal_repeats(select_texts(docs), min_words, anchor_words)


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``text`` with repeats removed and words joined by one space.

    Repeats are detected on the original input, so a passage's first occurrence is kept unless it is in another repeat.
    """
    texts = select_texts(docs)
    repeats = _find_maximal_repeats(texts, min_words, anchor_words)
    repeats_by_doc = stage(
        repeats.groupBy("doc_id").agg(
            *exprs("collect_list(struct(start, stop)) AS repeats")
        )
    )
    bitmap_filter = BitmapFilter(repeats_by_doc, "doc_id")
    candidate_texts = bitmap_filter.passing(texts, "doc_id").join(
        repeats_by_doc, "doc_id", "left"
    )
    all_texts = candidate_texts.unionByName(
        bitmap_filter.stopped(texts, "doc_id"), allowMissingColumns=True
    )
    return all_texts.mapInArrow(
        winnowing.cut_passages,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )
