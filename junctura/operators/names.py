"""From raw street names to their abbreviated parts, in native expressions compiled from the rule book.

Each step adds columns to rows that have a ``raw_name``. None shuffles, so they work on streams too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.functions.grammar import BLANK_PATTERN, PARTS_TEMPLATE, SEPARATOR, Grammar
from junctura.functions.sql import (
    with_columns_evaluated_once,
    exprs,
    literal,
    map_lookup,
)
from junctura.operators.lots import Lookup, apply_lookups
from junctura.operators.ways import way_names
from junctura.rules import (
    Rule,
    RuleBook,
    build_abbreviation_lookup,
    build_keyword_lookup,
)

NAME_PARTS = ("prefix", "name", "type", "suffix")
DICTIONARY_COLUMNS = (*NAME_PARTS, "label_text", "label")
SIDE_COLUMNS = tuple(
    f"s{side}_{field}" for side in (1, 2) for field in DICTIONARY_COLUMNS
)
HAS_PARSE_ERROR = "status IN ('rejected', 'truncated')"


def distinct_raw_names(way_tags: DataFrame) -> DataFrame:
    """Each non-empty street name once, however many ways carry it."""
    return way_names(way_tags).select("raw_name").distinct()


def distinct_pair_names(pairs: DataFrame) -> DataFrame:
    """Each non-empty name on either side of the pairs once."""
    return (
        pairs.selectExpr("explode(array(street_1, street_2)) AS raw_name")
        .filter("raw_name != ''")
        .distinct()
    )


def _rule_array_sql(rules: Sequence[Rule]) -> str:
    fields = ("text", "replacement", "street_type", "prefix", "suffix")
    rows = [
        {"rule_no": rule.rule_no, **{field: getattr(rule, field) for field in fields}}
        for rule in rules
    ]
    return f"CAST({literal(rows)} AS array<struct<rule_no: bigint, {', '.join(f'{f}: string' for f in fields)}>>)"


def rewrite(names: DataFrame, book: RuleBook) -> DataFrame:
    """Add ``rewritten`` and ``rewrite_rules``, the numbers of the rules that replaced something.

    A rule that occurs in the original name, in any case, replaces its first exact occurrence in the running text.
    """
    result = f"""aggregate(
        filter({_rule_array_sql(book.rewrites)}, r -> contains(_lowered, lower(r.text))),
        struct(raw_name AS text, CAST(array() AS array<bigint>) AS applied),
        (s, r) -> IF(
            contains(s.text, r.text),
            named_struct(
                'text', overlay(s.text PLACING r.replacement FROM instr(s.text, r.text) FOR length(r.text)),
                'applied', array_append(s.applied, r.rule_no)),
            s))"""
    return with_columns_evaluated_once(
        with_columns_evaluated_once(names, _lowered="lower(raw_name)"), _result=result
    ).selectExpr(
        "* EXCEPT (_lowered, _result)",
        "trim(_result.text) AS rewritten",
        "_result.applied AS rewrite_rules",
    )


def override(names: DataFrame, book: RuleBook) -> DataFrame:
    """Add ``override``: the ``rule_no`` and fixed parts for a ``rewritten`` name in the override list, else NULL."""
    listed = literal(
        "".join(f"{rule.text} {rule.replacement} " for rule in book.overrides)
    )

    def first_found(field: str) -> str:
        return f"get(filter({_rule_array_sql(book.overrides)}, r -> contains(lower(rewritten), lower(r.{field}))), 0)"

    rule = f"""IF(contains(lower({listed}), lower(rewritten)),
        coalesce({first_found("text")}, {first_found("replacement")}), NULL)"""
    fields = zip(NAME_PARTS, ("prefix", "replacement", "street_type", "suffix"))
    parts = ", ".join(f"nullif(_rule.{field}, '') AS {part}" for part, field in fields)
    return with_columns_evaluated_once(names, _rule=rule).selectExpr(
        "* EXCEPT (_rule)",
        f"IF(_rule IS NULL, NULL, struct(_rule.rule_no AS rule_no, {parts})) AS override",
    )


def split(names: DataFrame, book: RuleBook) -> DataFrame:
    """Add the unabbreviated ``prefix``, ``name``, ``type`` and ``suffix`` of ``rewritten``, and a ``status``.

    The status is 'rejected' if no name was found, 'truncated' if text was left unread and otherwise 'ok'.
    """
    types = build_keyword_lookup(book.types)
    directions = build_keyword_lookup(book.directions)
    grammar = Grammar(types.values(), directions.values())

    def spelt(spellings: dict[str, str], word: str) -> str:
        return f"IF({word} = '', NULL, coalesce({map_lookup(spellings, 'string', f'lower({word})')}, {word}))"

    def items(group: int) -> str:
        return f"regexp_extract_all(substr(rewritten, length(_found[0]) + 1), {literal(grammar.item)}, {group})"

    marked = f"regexp_replace(rewritten, {literal(grammar.parts)}, {literal(PARTS_TEMPLATE)})"
    words = f"zip_with({items(1)}, {items(2)}, (word, kind) -> coalesce({spelt(types, 'kind')}, word))"
    bearings = f"regexp_extract_all(_found[4], {literal(grammar.direction)}, 1)"
    letters = f"transform({bearings}, bearing -> {spelt(directions, 'bearing')})"
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            names, _found=f"split({marked}, {literal(SEPARATOR)}, 6)"
        ),
        prefix=spelt(directions, "_found[1]"),
        name=f"IF(_found[2] = '', NULL, array_join({words}, ' '))",
        type=spelt(types, "_found[3]"),
        suffix=f"IF(_found[4] = '', NULL, array_join({letters}, ''))",
        status=f"CASE WHEN _found[2] = '' THEN 'rejected' WHEN _found[5] RLIKE {literal(BLANK_PATTERN)} THEN 'ok' "
        "ELSE 'truncated' END",
    ).drop("_found")


def abbreviate(names: DataFrame, book: RuleBook) -> DataFrame:
    """Shorten ``prefix``, ``type`` and ``suffix``, keeping unknown values, and add ``abbreviation_rules``."""

    def chosen(rules: Sequence[Rule], part: str) -> str:
        table = {
            form: {"rule_no": rule.rule_no, "short": rule.replacement}
            for form, rule in build_abbreviation_lookup(rules).items()
        }
        return map_lookup(
            table, "struct<rule_no: bigint, short: string>", f"lower(trim({part}))"
        )

    sets = {"prefix": book.directions, "type": book.types, "suffix": book.directions}
    return with_columns_evaluated_once(
        names, **{f"_{part}": chosen(rules, part) for part, rules in sets.items()}
    ).selectExpr(
        "* EXCEPT (prefix, type, suffix, _prefix, _type, _suffix)",
        *(f"nullif(coalesce(_{part}.short, {part}), '') AS {part}" for part in sets),
        "array(_prefix.rule_no, _type.rule_no, _suffix.rule_no) AS abbreviation_rules",
    )


def with_label_text(names: DataFrame) -> DataFrame:
    """Add ``label_text``, the parts that are present joined by spaces; NULL if there are none."""
    return names.selectExpr(
        "*", f"nullif(concat_ws(' ', {', '.join(NAME_PARTS)}), '') AS label_text"
    )


def with_label_flag(names: DataFrame) -> DataFrame:
    """Add ``label``: false for alleys and placeholder names, which are not shown; NULL for a rejected name."""
    hidden = "lower(name) <=> 'unnamed' OR type <=> 'Aly'"
    return names.selectExpr(
        "*", f"IF(status = 'rejected', NULL, NOT ({hidden})) AS label"
    )


def normalize(names: DataFrame, book: RuleBook) -> DataFrame:
    """Add the abbreviated parts, ``label_text``, ``label``, ``status`` and ``rules_used`` of ``raw_name``."""
    kept = names.columns
    parsed = abbreviate(split(override(rewrite(names, book), book), book), book)
    settled = parsed.selectExpr(
        *kept,
        *(
            f"IF(override IS NULL, {part}, override.{part}) AS {part}"
            for part in NAME_PARTS
        ),
        "IF(override IS NULL, status, 'override') AS status",
        """array_compact(array_union(rewrite_rules, IF(override IS NULL, abbreviation_rules, array(override.rule_no))))
            AS rules_used""",
    )
    return with_label_flag(with_label_text(settled))


def name_dictionary(names: DataFrame, book: RuleBook) -> DataFrame:
    """The dictionary from each ``raw_name`` to its parts, display text, label flag and status."""
    return normalize(names, book).selectExpr("raw_name", *DICTIONARY_COLUMNS, "status")


def attach_parts(pairs: DataFrame, dictionary: DataFrame, *more: Lookup) -> DataFrame:
    """Set the six ``s1_`` and six ``s2_`` columns from the dictionary, which has one entry per name.

    Pairs with ``x`` and ``y`` should be stored. They go through ``look_up`` once, for both names and ``more``.
    """
    if not more and not {"x", "y"} <= {*pairs.columns}:
        return _join_parts(pairs, dictionary)
    entries = dictionary.select("raw_name", *DICTIONARY_COLUMNS)
    uses = {f"s{side}_": [f"street_{side}"] for side in (1, 2)}
    return apply_lookups(
        pairs,
        [
            Lookup(
                ["raw_name"],
                DICTIONARY_COLUMNS,
                lambda asked: asked.join(entries, "raw_name"),
                uses,
            ),
            *more,
        ],
    )


def _join_parts(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Like ``attach_parts``, for pairs without positions.

    The smaller name is looked up first, whichever side it is on. So the two orders of a crossing travel side by side
    as nearly equal rows, and the second takes hardly any room in a shuffle.
    """

    def turned(rows: DataFrame, *templates: str) -> DataFrame:
        twins = [
            (template.format(side), template.format(3 - side))
            for template in templates
            for side in (1, 2)
        ]
        return rows.withColumns(
            {own: F.expr(f"IF(_turned, {other}, {own})") for own, other in twins}
        )

    pairs = pairs.drop(*SIDE_COLUMNS)
    columns = pairs.columns
    pairs = turned(pairs.selectExpr("*", "street_1 > street_2 AS _turned"), "street_{}")
    for side in (1, 2):
        renamed = [f"{field} AS s{side}_{field}" for field in DICTIONARY_COLUMNS]
        pairs = pairs.join(
            dictionary.selectExpr(f"raw_name AS street_{side}", *renamed),
            f"street_{side}",
            "left",
        )
    return turned(
        pairs, "street_{}", *("s{}_" + field for field in DICTIONARY_COLUMNS)
    ).selectExpr(*columns, *SIDE_COLUMNS)


def grammar_keywords(name_rules: DataFrame) -> DataFrame:
    """The type and direction ``keyword``s with their ``position`` by first appearance and their ``short_form``."""
    forms = name_rules.filter("rule_set IN ('type', 'direction')").selectExpr(
        "rule_set",
        "rule_no",
        "replacement",
        "posexplode(array(str, replacement)) AS (form_no, form)",
    )
    words = (
        forms.selectExpr(
            "*",
            r"posexplode(regexp_extract_all(form, '(?U)\\S+', 0)) AS (word_no, word)",
        )
        .selectExpr(
            "rule_set",
            "word",
            "lower(word) AS folded",
            "struct(rule_no, form_no, word_no) AS place",
        )
        .groupBy("rule_set", "folded")
        .agg(*exprs("min_by(word, place) AS keyword", "min(place) AS place"))
    )
    short_forms = forms.groupBy(*exprs("rule_set", "lower(trim(form)) AS folded")).agg(
        *exprs("min_by(replacement, struct(form_no, rule_no)) AS short")
    )
    return words.join(short_forms, ["rule_set", "folded"], "left").selectExpr(
        "rule_set",
        "keyword",
        "row_number() OVER (PARTITION BY rule_set ORDER BY place) AS position",
        "coalesce(short, keyword) AS short_form",
    )
