"""Learn abbreviation and rewrite rules from pairs of spellings of the same street name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from junctura.functions.sql import (
    with_columns_evaluated_once,
    exprs,
    literal,
    map_lookup,
)
from junctura.operators.search import deduplicate_requests, with_sides
from junctura.operators.skew import join_spread
from junctura.operators.ways import street_ways
from junctura.rules import RuleBook, build_abbreviation_lookup, build_keyword_lookup
from junctura.sources.scratch import materialize

PAIR_SOURCES = ("aliases", "adjoining", "searches")


def build_spelling_pairs(
    way_tags: DataFrame, street_pairs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return distinct pairs ``a``, ``b`` that may name the same street, with the ``source`` of each pair.

    A pair is a way's name and an alias, the names of two adjoining ways, or one side of a search query and a street
    name at the junction the user picked.
    """
    aliases = street_ways(way_tags).selectExpr(
        "'aliases' AS source", "name AS a", "explode(names) AS b"
    )
    adjoining = street_pairs.selectExpr("'adjoining'", "street_1", "street_2")
    searches = (
        with_sides(
            deduplicate_requests(
                requests, "query_text", "string(picked_node_id) AS xstr_id"
            )
        )
        .selectExpr("xstr_id", "explode(array(side_1, side_2)) AS side")
        .distinct()
        .join(street_pairs.select("xstr_id", "street_1").distinct(), "xstr_id")
        .selectExpr("'searches'", "side", "street_1")
    )
    spelling_pairs = aliases.union(adjoining).union(searches).filter("a != b")
    return spelling_pairs.selectExpr(
        "source", "lower(least(a, b)) AS a", "lower(greatest(a, b)) AS b"
    ).distinct()


def build_variant_pairs(way_tags: DataFrame, variants: DataFrame) -> DataFrame:
    """Return distinct rows of ``way_id``, its name ``a``, a spelling variant ``b`` and the variant's ``source``."""
    way_variants = variants.selectExpr(
        "way_id", "IF(source = 'alias', 'aliases', 'searches') AS source", "variant"
    )
    with_names = join_spread(way_variants.distinct(), street_ways(way_tags), "way_id")
    return (
        with_names.selectExpr(
            "way_id", "source", "lower(name) AS a", "lower(variant) AS b"
        )
        .filter("a != b")
        .distinct()
    )


def _split_words(text: str) -> str:
    return rf"regexp_extract_all({text}, '[^\\s.]+', 0)"


def _is_abbreviation(word: str, abbrev: str) -> str:
    """Return SQL testing for a subsequence of ``word`` with the same initial. One dropped letter counts as a typo."""
    n_matched = f"aggregate(split({word}, ''), 0, (n, letter) -> n + int(letter = substr({abbrev}, n + 1, 1)))"
    return f"length({abbrev}) <= length({word}) - 2 AND left({abbrev}, 1) = left({word}, 1) AND {n_matched} = length({abbrev})"


def _is_typo(typo: str, correct: str) -> str:
    """Return SQL testing whether words of four or more letters are within one edit, or two if they are anagrams."""
    is_anagram = f"sort_array(split({typo}, '')) = sort_array(split({correct}, ''))"
    return f"least(length({typo}), length({correct})) >= 4 AND levenshtein({typo}, {correct}) <= 1 + int({is_anagram})"


def _find_word_substitutions(
    token_pairs: DataFrame, kind: str, predicate: str
) -> DataFrame:
    """Find substitutions in equal-length texts where every differing ``w.given``, ``w.wanted`` meets ``predicate``."""
    return (
        token_pairs.filter("size(given) = size(wanted)")
        .filter(
            f"forall(arrays_zip(given, wanted), w -> w.given = w.wanted OR ({predicate}))"
        )
        .selectExpr(
            "source",
            "given",
            f"'{kind}' AS kind",
            "posexplode(arrays_zip(given, wanted)) AS (place, w)",
        )
        .selectExpr("* EXCEPT (w)", "w.given AS str", "w.wanted AS replacement")
        .filter("str != replacement")
    )


def _find_initialisms(token_pairs: DataFrame) -> DataFrame:
    """Find phrases that are replaced by their initials in an otherwise identical text."""
    n_words = "greatest(size(given) - size(wanted) + 1, 1)"
    substituted = f"concat(slice(given, 1, place), array(replacement), slice(given, place + {n_words} + 1, size(given)))"
    return (
        token_pairs.filter("size(given) > size(wanted)")
        .selectExpr("*", "posexplode(wanted) AS (place, replacement)")
        .selectExpr("*", f"slice(given, place + 1, {n_words}) AS phrase")
        .filter(
            f"replacement = array_join(transform(phrase, word -> left(word, 1)), '') AND {substituted} = wanted"
        )
        .selectExpr(
            "source",
            "given",
            "'initials' AS kind",
            "place",
            "array_join(phrase, ' ') AS str",
            "replacement",
        )
    )


def _find_substitutions(spelling_pairs: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Find the abbreviations, initialisms and keyword typo corrections that map one text of a pair to the other."""
    overlapping = with_columns_evaluated_once(
        spelling_pairs, p=_split_words("a"), q=_split_words("b")
    ).filter("arrays_overlap(p, q)")
    token_pairs = materialize(
        overlapping.selectExpr("source", "stack(2, p, q, q, p) AS (given, wanted)")
    )
    keywords = f"CAST({literal(list(build_keyword_lookup(rule_book.types + rule_book.directions)))} AS array<string>)"
    is_correction = f"array_contains({keywords}, w.wanted) AND NOT array_contains({keywords}, w.given)"
    return (
        _find_word_substitutions(
            token_pairs, "short form", _is_abbreviation("w.given", "w.wanted")
        )
        .union(
            _find_word_substitutions(
                token_pairs,
                "misspelling",
                f"{is_correction} AND {_is_typo('w.given', 'w.wanted')}",
            )
        )
        .union(_find_initialisms(token_pairs))
        .filter(r"replacement RLIKE '\\A\\p{L}+\\z'")
    )


def propose_rules(
    spelling_pairs: DataFrame, rule_book: RuleBook, min_names: int
) -> DataFrame:
    """Return substitutions found in at least ``min_names`` distinct names, as rows for the rule table.

    ``confidence`` is the replacement's share of all replacements of the same kind for that text. ``is_known`` is true
    if the rule book already normalises both to the same form; the remaining rows are new rules.
    """
    known_forms = {
        form: {"rule_set": rule.rule_set, "short": rule.replacement}
        for rules in (rule_book.rewrites, rule_book.directions, rule_book.types)
        for form, rule in build_abbreviation_lookup(rules).items()
    }
    value_type = "struct<rule_set: string, short: string>"
    flags = {
        "leads": "place = 0",
        "ends": "place = size(given) - 1",
        **{s: f"source = '{s}'" for s in PAIR_SOURCES},
    }
    candidates = (
        _find_substitutions(spelling_pairs, rule_book)
        .groupBy("kind", "str", "replacement", "given")
        .agg(
            *exprs(
                *(
                    f"bool_or({condition}) AS {flag}"
                    for flag, condition in flags.items()
                )
            )
        )
        .groupBy("kind", "str", "replacement")
        .agg(
            *exprs(
                "count(*) AS n_names",
                *(f"count_if({flag}) AS n_{flag}" for flag in flags),
            )
        )
        .selectExpr(
            "*", "n_names / sum(n_names) OVER (PARTITION BY kind, str) AS confidence"
        )
        .filter(f"n_names >= {min_names}")
    )
    rule_set_by_position = """CASE WHEN 2 * n_ends > n_names THEN 'type'
        WHEN 2 * n_leads > n_names AND length(replacement) <= 2 THEN 'direction' ELSE 'rewrite' END"""
    capitalised = "IF(rule_set = 'direction' OR kind = 'initials', upper(replacement), initcap(replacement))"
    return with_columns_evaluated_once(
        candidates,
        old=map_lookup(known_forms, value_type, "str"),
        new=map_lookup(known_forms, value_type, "replacement"),
    ).selectExpr(
        f"IF(kind = 'initials', 'rewrite', coalesce(old.rule_set, new.rule_set, {rule_set_by_position})) AS rule_set",
        "initcap(str) AS str",
        f"coalesce(new.short, {capitalised}) AS replacement",
        "kind",
        "n_names",
        *(f"n_{source}" for source in PAIR_SOURCES),
        "confidence",
        "coalesce(old.short = new.short, false) AS is_known",
    )


def compute_rule_coverage(
    spelling_pairs: DataFrame, proposed_rules: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Count pairs that differ by word substitutions, and the share resolved with and without the proposed rules."""
    abbreviations = {
        form: rule.replacement.lower()
        for form, rule in build_abbreviation_lookup(
            rule_book.types + rule_book.directions
        ).items()
    }
    mismatched_words = (
        with_columns_evaluated_once(
            spelling_pairs.select("a", "b").distinct(),
            given=_split_words("a"),
            wanted=_split_words("b"),
        )
        .filter("size(given) = size(wanted) AND arrays_overlap(given, wanted)")
        .selectExpr("a", "b", "inline(arrays_zip(given, wanted))")
        .filter("given != wanted")
        .selectExpr(
            "a",
            "b",
            "given",
            f"coalesce({map_lookup(abbreviations, 'string', 'wanted')}, wanted) AS wanted",
        )
        .selectExpr(
            "*",
            f"{map_lookup(abbreviations, 'string', 'given')} <=> wanted AS is_listed",
        )
    )
    rules = proposed_rules.selectExpr(
        "lower(str) AS given", "lower(replacement) AS wanted", "true AS is_proposed"
    ).distinct()
    return (
        join_spread(mismatched_words, rules, ["given", "wanted"], "left")
        .groupBy("a", "b")
        .agg(
            *exprs(
                "min(int(is_listed OR is_proposed IS NOT NULL)) AS after",
                "min(int(is_listed)) AS before",
            )
        )
        .selectExpr(
            "count(*) AS n_held_out",
            "avg(after) AS accuracy",
            "avg(before) AS baseline_accuracy",
        )
    )
