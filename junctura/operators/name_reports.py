"""Reports that help to maintain the name rules and to find misspelt or synonymous street names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from junctura.functions.sql import with_columns_evaluated_once, exprs, literal
from junctura.operators.graph import connected_components, build_star_edges
from junctura.operators.names import HAS_PARSE_ERROR, normalize, distinct_raw_names
from junctura.operators.skew import join_spread
from junctura.operators.ways import way_names, count_ways_per_name
from junctura.rules import RuleBook
from junctura.sources.scratch import materialize

# Number of 64-bit words in the bitmap sketch of a trigram set. Even the longest street names leave it half empty.
SKETCH_WORDS = 8


def find_invalid_names(
    way_tags: DataFrame, pairs: DataFrame, rule_book: RuleBook
) -> DataFrame:
    """Return names that are rejected or truncated by the parser, with counts of affected ways and cross-street rows."""
    row_counts = (
        pairs.selectExpr("explode(array(street_1, street_2)) AS raw_name")
        .groupBy("raw_name")
        .count()
    )
    return (
        normalize(count_ways_per_name(way_tags), rule_book)
        .filter(HAS_PARSE_ERROR)
        .join(row_counts, "raw_name", "left")
        .selectExpr(
            "raw_name",
            "status AS reason",
            "label_text AS kept_text",
            "n_ways",
            "coalesce(count, 0) AS n_rows",
        )
    )


def count_rule_usage(way_tags: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Return every rule with the number of names it applies to and the first in sort order as an example."""
    usage = (
        normalize(distinct_raw_names(way_tags), RuleBook.from_table(name_rules))
        .selectExpr("explode(rules_used) AS rule_no", "raw_name")
        .groupBy("rule_no")
        .agg(*exprs("count(*) AS n", "min(raw_name) AS example"))
    )
    return name_rules.join(usage, "rule_no", "left").selectExpr(
        "rule_no", "rule_set", "coalesce(n, 0) AS n_names", "example"
    )


def find_untyped_last_words(way_tags: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return the last words of names that parse successfully but have no street type."""
    last_words = (
        normalize(distinct_raw_names(way_tags), rule_book)
        .filter("status = 'ok' AND type IS NULL AND contains(name, ' ')")
        .selectExpr("raw_name", "lower(substring_index(name, ' ', -1)) AS word")
        .filter(r"word RLIKE '\\A\\p{L}+\\z'")
    )
    aggregations = exprs(
        "count(DISTINCT raw_name) AS n_names",
        "count(DISTINCT way_id) AS n_ways",
        "min(raw_name) AS example",
    )
    return (
        join_spread(way_names(way_tags), last_words, "raw_name")
        .groupBy("word")
        .agg(*aggregations)
    )


def find_spelling_collisions(way_tags: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return raw names that normalize to the same display text, along with the spelling used by the most ways."""
    names = normalize(count_ways_per_name(way_tags), rule_book).filter(
        "status != 'rejected'"
    )
    spellings = materialize(
        names.selectExpr("raw_name", "lower(label_text) AS label_key", "n_ways")
    )
    groups = spellings.groupBy("label_key").agg(
        *exprs(
            "count(*) AS n_spellings",
            "min_by(raw_name, struct(-n_ways, raw_name)) AS main_spelling",
        )
    )
    return join_spread(spellings, groups.filter("n_spellings > 1"), "label_key").select(
        "raw_name", "label_key", "n_spellings", "n_ways", "main_spelling"
    )


def find_near_duplicate_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Return name pairs that share a junction and have a Levenshtein distance of at most ``max_distance``."""
    return (
        pairs.filter(
            f"levenshtein(lower(street_1), lower(street_2), {max_distance}) >= 0"
        )
        .groupBy(
            *exprs(
                "least(street_1, street_2) AS name_a",
                "greatest(street_1, street_2) AS name_b",
            )
        )
        .agg(*exprs("count(DISTINCT xstr_id) AS n_junctions"))
        .selectExpr(
            "name_a",
            "name_b",
            "levenshtein(lower(name_a), lower(name_b)) AS distance",
            "n_junctions",
        )
    )


def _count_direct_aliases(multi_name_ways: DataFrame) -> DataFrame:
    """Count, for each name, the other names that share a way with it.

    For each name, aliases on its way with the most names are counted rather than enumerated. This avoids expanding
    that way into all pairs of its names.
    """
    main_ways = multi_name_ways.groupBy("raw_name").agg(
        *exprs("max_by(way_id, struct(n, way_id)) AS main_way", "max(n) - 1 AS on_main")
    )
    aliases = multi_name_ways.selectExpr("way_id", "raw_name AS other")
    extra_alias_counts = (
        join_spread(multi_name_ways, main_ways, "raw_name")
        .filter("way_id != main_way")
        .join(aliases, "way_id")
        .select("raw_name", "main_way", "other")
        .distinct()
        .join(aliases.toDF("main_way", "other"), ["main_way", "other"], "left_anti")
        .groupBy("raw_name")
        .count()
    )
    return main_ways.join(extra_alias_counts, "raw_name", "left").selectExpr(
        "raw_name AS name", "on_main + coalesce(count, 0) AS n_direct"
    )


def group_aliases(way_tags: DataFrame) -> DataFrame:
    """Group names that share a way, directly or transitively, into connected components."""
    names = way_names(way_tags).distinct()
    name_counts = names.groupBy("way_id").agg(*exprs("count(*) AS n"))
    multi_name_ways = materialize(
        join_spread(names, name_counts.filter("n > 1"), "way_id")
    )
    members = connected_components(
        build_star_edges(multi_name_ways, "raw_name", ["way_id"])
    ).toDF("name", "group_name")
    group_sizes = members.groupBy("group_name").agg(*exprs("count(*) AS group_size"))
    return (
        join_spread(members, group_sizes, "group_name")
        .join(_count_direct_aliases(multi_name_ways), "name")
        .select("name", "group_name", "group_size", "n_direct")
    )


def _trigrams_sql(column: str) -> str:
    return f"array_distinct(transform(sequence(1, length({column}) - 2), i -> substr({column}, i, 3)))"


def find_similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of distinct ``name`` values with a trigram Jaccard similarity of at least ``threshold``.

    Uses prefix filtering with the prefix extended by one (Wang, Li and Feng, "Can we beat the prefix
    filtering?", 2012). With trigrams sorted by ascending frequency, sufficiently similar sets share two trigrams in
    their prefixes, so joining on pairs of rare trigrams has no false negatives. The smaller set needs a shorter prefix.

    The trigram vocabulary is finite, so false positives grow with the input. Each name therefore has a bitmap sketch
    with a bit set for each trigram. The Hamming distance between sketches is a lower bound on the size of the sets'
    symmetric difference, which prunes false positives within the join, before they are shuffled.
    """
    t = literal(threshold)
    word_indices = range(SKETCH_WORDS)
    trigrams = (
        names.filter("length(name) >= 3")
        .distinct()
        .selectExpr("name", f"explode({_trigrams_sql('name')}) AS gram")
    )
    sketch_exprs = (
        f"bit_or(IF(bit div 64 = {w}, shiftleft(1L, int(bit % 64)), 0L)) AS word_{w}"
        for w in word_indices
    )
    trigram_sets = materialize(
        join_spread(trigrams, trigrams.groupBy("gram").count(), "gram")
        .selectExpr("*", f"pmod(xxhash64(gram), {64 * SKETCH_WORDS}) AS bit")
        .groupBy("name")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(count, gram))).gram AS grams",
                *sketch_exprs,
            )
        )
    )

    def build_signatures(side: str, min_overlap_ratio: str) -> DataFrame:
        """Hash each trigram pair in the prefix, including self-pairs where one shared trigram can be enough."""
        min_overlap = f"int(ceil({min_overlap_ratio} * size(grams) - 1e-9))"
        side_exprs = (
            f"name AS {side}",
            f"n AS n_{side}",
            *(f"word_{w} AS {side}_{w}" for w in word_indices),
        )
        return (
            trigram_sets.selectExpr("*", "size(grams) AS n", f"{min_overlap} AS needed")
            .selectExpr("* EXCEPT (grams)", "slice(grams, 1, n - needed + 2) AS head")
            .selectExpr("*", "posexplode(head) AS (i, first)")
            .selectExpr(
                "* EXCEPT (head)",
                "explode(slice(head, i + IF(needed > 1, 2, 1), n)) AS second",
            )
            .selectExpr("xxhash64(first, second) AS signature", *side_exprs)
        )

    hamming_distance = " + ".join(
        f"bit_count(small_{w} ^ large_{w})" for w in word_indices
    )
    candidates = (
        build_signatures("small", f"2 * {t} / (1 + {t})")
        .join(build_signatures("large", t).hint("merge"), "signature")
        .filter(
            f"{hamming_distance} <= (1 - {t}) / (1 + {t}) * (n_small + n_large) + 1e-9"
        )
        .filter(
            f"struct(n_small, small) < struct(n_large, large) AND n_small >= {t} * n_large - 1e-9"
        )
        .select("small", "large")
        .distinct()
    )
    return (
        with_columns_evaluated_once(
            with_columns_evaluated_once(
                candidates, p=_trigrams_sql("small"), q=_trigrams_sql("large")
            ),
            common="size(array_intersect(p, q))",
        )
        .selectExpr(
            "least(small, large) AS name_a",
            "greatest(small, large) AS name_b",
            "common / (size(p) + size(q) - common) AS similarity",
        )
        .filter(f"similarity >= {t}")
    )
