"""License text detection by diagonal voting, using only DataFrame operations."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junctura.functions.sql import with_columns_evaluated_once, exprs, literal
from junctura.llm.corpus import stage, select_texts, explode_word_positions
from junctura.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Templates are broadcast, so their total word count must not exceed this limit.
MAX_TEMPLATE_WORDS = 200_000

_MATCH_TYPE = "struct<position: int, place: int, agrees: boolean>"


def _tokenize(text: str) -> list[str]:
    return re.findall("[a-z0-9\x80-\U0010ffff]+", text.encode().lower().decode())


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    rows = [
        {
            "template": template_id,
            "label": template.label,
            "wording": _tokenize(template.text),
            "min_score": float(template.min_score),
            "keys": [f" {' '.join(_tokenize(key))} " for key in template.keys] or [" "],
        }
        for template_id, template in enumerate(templates)
    ]
    word_counts = [len(row["wording"]) for row in rows]
    if (
        not word_counts
        or min(word_counts) < gram_words
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need {gram_words} words or more each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    return spark.range(1, numPartitions=1).selectExpr(f"inline({literal(rows)})")


def _find_kgram_matches(
    texts_df: DataFrame, templates_df: DataFrame, gram_words: int
) -> DataFrame:
    """Return a row per k-gram match (text ``position``, template ``place``), always keeping each text's position 0."""
    positions_df = templates_df.selectExpr(
        "*", f"explode(sequence(0, size(wording) - {gram_words})) AS place"
    )
    kgrams_df = positions_df.selectExpr(
        "template", "place", f"slice(wording, place + 1, {gram_words}) AS wanted"
    )
    text_kgram = f"slice(words, position + 1, {gram_words})"
    return (
        explode_word_positions(texts_df)
        .join(
            F.broadcast(kgrams_df),
            F.expr(f"xxhash64({text_kgram}) = xxhash64(wanted)"),
            "left",
        )
        .filter("position = 0 OR template IS NOT NULL")
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "position",
            "template",
            "place",
            f"{text_kgram} = wanted AS agrees",
        )
    )


def _merge_diagonals(
    votes_df: DataFrame, templates_df: DataFrame, gram_words: int, max_drift: int
) -> DataFrame:
    """Group votes into runs of nearby diagonals. A diagonal that matches its entire template is never merged."""
    window_spec = "OVER (PARTITION BY doc_id, template ORDER BY diagonal)"
    is_run_start = f"diagonal - lag(diagonal) {window_spec} > {max_drift} OR is_whole OR lag(is_whole) {window_spec}"
    return (
        votes_df.filter("template IS NOT NULL")
        .repartition("doc_id")
        .groupBy("doc_id", "template", F.expr("position - place AS diagonal"))
        .agg(*exprs("collect_list(struct(position, place, agrees)) AS votes"))
        .join(F.broadcast(templates_df), "template")
        .selectExpr("*", f"size(votes) > size(wording) - {gram_words} AS is_whole")
        .selectExpr("*", f"{is_run_start} AS opens_run")
        .selectExpr("*", f"count_if(opens_run) {window_spec} AS run")
        .groupBy("doc_id", "template", "run")
        .agg(*exprs("sort_array(flatten(collect_list(votes))) AS votes"))
    )


def _score_spans(
    runs_df: DataFrame, templates_df: DataFrame, gram_words: int
) -> DataFrame:
    """Score each run by its verified, in-order word matches, keeping spans that satisfy ``min_score`` and ``keys``."""
    is_in_order = "coalesce(vote.position > get(kept, 0).position AND vote.place > get(kept, 0).place, true)"
    match_chain = f"""reverse(aggregate(votes, CAST(array() AS array<{_MATCH_TYPE}>),
        (kept, vote) -> if(vote.agrees AND {is_in_order}, array_prepend(kept, vote), kept)))"""
    covered_words = f"""sort_array(array_distinct(flatten(transform({match_chain}, vote -> transform(sequence(0, {gram_words - 1}),
        step -> named_struct('position', vote.position + step, 'place', vote.place + step))))))"""
    gap_marker = "if(word.position > get(covered, i - 1).position + 1, '| ', '')"
    spans_df = with_columns_evaluated_once(
        runs_df.join(F.broadcast(templates_df), "template"), covered=covered_words
    ).selectExpr(
        "* EXCEPT (votes, covered)",
        "bigint(array_min(covered.position)) AS first_word",
        "bigint(array_max(covered.position)) AS last_word",
        "least(size(array_distinct(covered.position)), size(array_distinct(covered.place))) AS n_matched",
        f"concat_ws(' ', '', transform(covered, (word, i) -> {gap_marker} || wording[word.place]), '') AS matched",
    )
    scored_df = spans_df.selectExpr(
        "*", "n_matched / greatest(size(wording), last_word - first_word + 1) AS score"
    )
    return scored_df.filter(
        "score >= min_score AND forall(keys, key -> contains(matched, key))"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``spans`` that match a license template for every document.

    Each span has ``first_word`` and ``last_word`` (zero-based), ``template`` (its index), ``label`` and ``score``: the
    number of matched words divided by the length of the template or the span, whichever is longer. Text k-grams are
    joined to template k-grams, and each match votes for a diagonal, the difference between the two positions. An
    inserted or deleted word shifts later votes to an adjacent diagonal, so diagonals up to ``max_drift`` apart are
    merged and then verified.

    Overlapping and repeated occurrences each produce a span. Null or empty text has no words and no spans; see
    ``junctura.llm`` for other edge cases. The corpus is read once, and only votes are shuffled.
    """
    templates_df = _build_template_table(docs.sparkSession, templates, gram_words)
    votes_df = stage(_find_kgram_matches(select_texts(docs), templates_df, gram_words))
    spans_df = _score_spans(
        _merge_diagonals(votes_df, templates_df, gram_words, max_drift),
        templates_df,
        gram_words,
    )
    matches_df = spans_df.selectExpr(
        "doc_id", "struct(first_word, last_word, template, label, score) AS span"
    )
    return (
        matches_df.unionByName(
            votes_df.filter("position = 0").select("doc_id", "n_words"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            *exprs(
                "bigint(max(n_words)) AS n_words",
                "sort_array(collect_list(span)) AS spans",
            )
        )
    )
