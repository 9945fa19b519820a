"""Jobs that parse and abbreviate street names, and reports for maintaining the name rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.operators import name_reports, names
from junctura.operators.junctions import PAIR_KEY, cross_streets
from junctura.plans.common import (
    CROSS_STREETS,
    origin,
    get_or_compute_pairs,
    load_rule_book,
)
from junctura.rules import RuleBook
from junctura.sources.scratch import materialize, scratch_scope
from junctura.sources.tables import Inputs
from junctura.sources.warehouse import Warehouse, publish_table


def _load_names_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RuleBook]:
    way_tags, name_rules = Inputs(spark, data_dir).several("way_tags", "name_rules")
    return names.distinct_raw_names(way_tags), RuleBook.from_table(name_rules)


def name_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the phrase rewrite rules in order to each street name and count the rules that changed it."""
    rewritten = names.rewrite(*_load_names_and_rules(spark, data_dir))
    return rewritten.selectExpr(
        "raw_name", "rewritten", "size(rewrite_rules) AS n_applied"
    )


def name_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street names whose parts come from an override rule instead of the parser."""
    raw_names, rule_book = _load_names_and_rules(spark, data_dir)
    overridden = names.override(names.rewrite(raw_names, rule_book), rule_book).filter(
        "override IS NOT NULL"
    )
    return overridden.selectExpr("raw_name", "override.*")


def name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rewritten street name into direction prefix, name, street type and direction suffix."""
    raw_names, rule_book = _load_names_and_rules(spark, data_dir)
    return names.split(names.rewrite(raw_names, rule_book), rule_book).select(
        "raw_name", *names.NAME_PARTS, "status"
    )


def name_abbreviate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed prefix, type and suffix of each street name alongside their abbreviations."""
    raw_names, rule_book = _load_names_and_rules(spark, data_dir)
    parts = ("prefix", "type", "suffix")
    parsed = names.split(names.rewrite(raw_names, rule_book), rule_book).selectExpr(
        "*", *(f"{part} AS long_{part}" for part in parts)
    )
    columns = [
        f"{column_prefix}{part}" for part in parts for column_prefix in ("long_", "")
    ]
    return names.abbreviate(parsed, rule_book).select("raw_name", *columns)


def name_label_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display text of each street name."""
    return names.normalize(*_load_names_and_rules(spark, data_dir)).select(
        "raw_name", "label_text"
    )


def name_label_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each street name should be displayed. Alleys and placeholders are hidden."""
    return names.normalize(*_load_names_and_rules(spark, data_dir)).select(
        "raw_name", "label"
    )


def name_normalize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the lookup table mapping each raw street name to its abbreviated parts, display text and label flag."""
    return publish_table(
        names.name_dictionary(*_load_names_and_rules(spark, data_dir)),
        output,
        "name_dictionary",
    )


def attach_name_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the parsed parts of both names to the cross-street table. Parse failures go to ``rejected_names``."""
    inputs = Inputs(spark, data_dir, output)
    warehouse = Warehouse(spark, output)
    with scratch_scope(), warehouse.commit(origin=origin(inputs)) as transaction:
        pairs = get_or_compute_pairs(inputs)
        name_lookup = materialize(
            names.name_dictionary(
                names.distinct_pair_names(pairs), load_rule_book(inputs)
            )
        )
        transaction.replace_all(
            cross_streets=names.attach_parts(pairs, name_lookup),
            rejected_names=name_lookup.filter(names.HAS_PARSE_ERROR),
        )
    return warehouse.read(CROSS_STREETS).selectExpr(*PAIR_KEY, *names.SIDE_COLUMNS)


def name_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the street names that fail to parse or are truncated, and how much of the output they affect."""
    inputs = Inputs(spark, data_dir)
    with scratch_scope():
        report = name_reports.find_invalid_names(
            inputs["way_tags"],
            cross_streets(inputs.street_map()),
            load_rule_book(inputs),
        )
        return publish_table(report, output, "name_rejects")


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the street names each rule applies to, to identify unused and shadowed rules."""
    return name_reports.count_rule_usage(
        *Inputs(spark, data_dir).several("way_tags", "name_rules")
    )


def unknown_street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last words of names with no recognized street type, as candidates for new rules."""
    inputs = Inputs(spark, data_dir)
    return name_reports.find_untyped_last_words(
        inputs["way_tags"], load_rule_book(inputs)
    )


def abbreviation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct raw spellings that normalize to the same display text."""
    inputs = Inputs(spark, data_dir)
    return name_reports.find_spelling_collisions(
        inputs["way_tags"], load_rule_book(inputs)
    )


def street_name_typos(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find near-duplicate names at a junction, usually a false intersection caused by a typo in one way's name."""
    return name_reports.find_near_duplicate_pairs(
        cross_streets(Inputs(spark, data_dir).street_map()), max_distance
    )


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names that are direct or transitive aliases of each other, as candidates for search synonyms."""
    return name_reports.group_aliases(Inputs(spark, data_dir)["way_tags"])


def similar_street_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find all pairs of base names across the map with high trigram similarity, for spelling suggestions."""
    base_names = names.normalize(*_load_names_and_rules(spark, data_dir)).selectExpr(
        "lower(name) AS name"
    )
    return name_reports.find_similar_names(materialize(base_names), threshold)
