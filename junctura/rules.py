"""The four ordered rule sets that configure street name parsing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

RULE_SETS = ("type", "direction", "rewrite", "override")
# Rules are configuration compiled into expressions. A larger table is rejected rather than truncated.
MAX_RULES = 10_000


class Rule(NamedTuple):
    """One row of the rule table. The last three fields are set only for overrides."""

    rule_no: int
    rule_set: str
    text: str
    replacement: str
    street_type: str | None = None
    prefix: str | None = None
    suffix: str | None = None


class RuleBook(NamedTuple):
    """Name rules grouped by rule set and sorted by rule number."""

    types: tuple[Rule, ...]
    directions: tuple[Rule, ...]
    rewrites: tuple[Rule, ...]
    overrides: tuple[Rule, ...]

    @classmethod
    def of(cls, rules: Iterable[Rule]) -> RuleBook:
        sorted_rules = sorted(rules, key=lambda rule: rule.rule_no)
        return cls(
            *(
                tuple(rule for rule in sorted_rules if rule.rule_set == rule_set)
                for rule_set in RULE_SETS
            )
        )

    @classmethod
    def from_table(cls, name_rules: DataFrame) -> RuleBook:
        columns = (
            "rule_no",
            "rule_set",
            "str",
            "replacement",
            "street_type",
            "prefix",
            "suffix",
        )
        rows = name_rules.selectExpr(*columns).take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} name rules")
        return cls.of(Rule(*row) for row in rows)


def build_keyword_lookup(rules: Sequence[Rule]) -> dict[str, str]:
    """Map each lowercased word in the rules' long and short forms to its first spelling, in order of appearance."""
    spellings: dict[str, str] = {}
    for rule in rules:
        for word in f"{rule.text} {rule.replacement}".split():
            spellings.setdefault(word.lower(), word)
    return spellings


def build_abbreviation_lookup(rules: Sequence[Rule]) -> dict[str, Rule]:
    """Map each lowercased form to its rule, preferring long forms over short ones, then earlier rules."""
    by_short_form = {
        rule.replacement.strip(" ").lower(): rule for rule in reversed(rules)
    }
    by_long_form = {rule.text.strip(" ").lower(): rule for rule in reversed(rules)}
    return by_short_form | by_long_form
