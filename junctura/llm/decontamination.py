"""Benchmark contamination detection using a prefix-filtered set join built from DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from junctura.functions.sql import with_columns_evaluated_once, exprs, literal
from junctura.llm.corpus import (
    BitmapFilter,
    tokenize_words,
    stage,
    select_texts,
    explode_word_positions,
)
from junctura.operators.skew import join_spread


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id`` and ``passage`` for every sliding window of each item. A shorter item yields one passage."""
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text"), words=tokenize_words("text")
    ).filter("size(words) > 0")
    window_starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS start",
    )
    return window_starts.selectExpr(
        "item_id", f"slice(words, start, {window_words}) AS passage"
    )


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each distinct passage into shingles, each with its offset (``place``) and hash (``token``)."""
    offset_expr = (
        f"explode(sequence(0, greatest(size(passage) - {shingle_words}, 0))) AS place"
    )
    passage_offsets = (
        windows.select("passage").distinct().selectExpr("passage", offset_expr)
    )
    return passage_offsets.selectExpr(
        "*", f"xxhash64(slice(passage, place + 1, {shingle_words})) AS token"
    )


def _find_token_occurrences(
    texts: DataFrame, shingles: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Find candidate occurrences of each benchmark ``token``, with the surrounding words in ``nearby``.

    Position 0 is always kept, so every text appears in the result.
    """
    widths = [
        row[0]
        for row in shingles.selectExpr(f"least(size(passage), {shingle_words})")
        .distinct()
        .collect()
    ]
    context_words = window_words - shingle_words
    tokens = (
        explode_word_positions(texts)
        .selectExpr("*", f"explode({literal(widths or [shingle_words])}) AS width")
        .selectExpr(
            "* EXCEPT (width)", "xxhash64(slice(words, position + 1, width)) AS token"
        )
    )
    return (
        BitmapFilter(shingles, "token")
        .marked(tokens, "token")
        .filter("passes OR position = 0")
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "position",
            "if(passes, token, NULL) AS token",
            f"greatest(position - {context_words}, 0) AS nearby_start",
            f"if(passes, slice(words, greatest(position - {context_words}, 0) + 1, {window_words + context_words}), NULL) AS nearby",
        )
    )


def _select_prefix_tokens(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each passage's rarest token. A match must contain all its tokens, so a one-token prefix is sufficient."""
    corpus_counts = occurrences.groupBy("token").agg(*exprs("count(*) AS n_places"))
    benchmark_counts = shingles.groupBy("token").agg(*exprs("count(*) AS n_passages"))
    token_counts = benchmark_counts.join(corpus_counts, "token", "left")
    by_passage = join_spread(shingles, token_counts, "token").groupBy("passage")
    rarest = by_passage.agg(
        *exprs(
            "min(struct(coalesce(n_places, 0) AS n_places, n_passages, token, place)) AS rarest"
        )
    )
    return rarest.filter("rarest.n_places > 0").select(
        "passage", "rarest.token", "rarest.place"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Find benchmark passages in each document and return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids``.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if
    it is shorter. Matching ignores ASCII case and punctuation. ``hit_words`` holds the sorted, zero-based positions
    of the words covered by any matching window, and ``item_ids`` holds the sorted ids of the matched items.

    Each window is a set of shingles ordered by corpus frequency. Only its prefix is joined to the corpus, so a phrase
    common to many items and documents does not cause a join explosion. Candidates are checked against the document's
    bounds at the shingle's position, then verified word by word. The corpus is scanned once, and the benchmark can be
    of any size.

    Items without words match nothing, and duplicate items count once. An item with a null id contributes to
    ``hit_words`` but not to ``item_ids``. Null or empty texts have no words. See ``junctura.llm`` for other edge cases.
    """
    shingle_words = min(shingle_words, window_words)
    windows = _build_item_windows(benchmark, window_words)
    shingles = stage(_build_window_shingles(windows, shingle_words))
    positions = stage(
        _find_token_occurrences(
            select_texts(docs), shingles, window_words, shingle_words
        )
    )
    occurrences = positions.filter("token IS NOT NULL")

    hits = (
        join_spread(
            occurrences, stage(_select_prefix_tokens(shingles, occurrences)), "token"
        )
        .selectExpr("*", "position - place AS start")
        .filter("start >= 0 AND start + size(passage) <= n_words")
        .filter(
            "slice(nearby, greatest(start - nearby_start, 0) + 1, size(passage)) = passage"
        )
        .groupBy("doc_id", "passage")
        .agg(
            *exprs(
                "array_distinct(flatten(collect_list(sequence(start, start + size(passage) - 1)))) AS hit_words"
            )
        )
    )
    hits = stage(hits)
    matched_items = hits.join(windows.distinct(), "passage").select("doc_id", "item_id")
    return (
        positions.filter("position = 0")
        .select("doc_id", "n_words")
        .unionByName(hits.select("doc_id", "hit_words"), allowMissingColumns=True)
        .unionByName(matched_items, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *exprs(
                "bigint(max(n_words)) AS n_words",
                "sort_array(array_distinct(flatten(collect_list(hit_words)))) AS hit_words",
                "sort_array(collect_set(item_id)) AS item_ids",
            )
        )
    )
