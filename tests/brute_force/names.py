"""Reference street name parser that scans character by character, without regular expressions."""

from collections import namedtuple
from functools import cache

Entry = namedtuple("Entry", "prefix name type suffix label_text label status rules")
DIGITS = "0123456789"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, char_b in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (char_a != char_b)
            )
    return row[-1]


def is_within_edit_distance(a, b, max_distance):
    is_candidate = (
        abs(len(a) - len(b)) <= max_distance
        and len(set(a) ^ set(b)) <= 2 * max_distance
    )
    return is_candidate and edit_distance(a, b) <= max_distance


class ReferenceNameParser:
    def __init__(self, rules):
        self.rules = {
            rule_set: sorted(
                (r for r in rules if r["rule_set"] == rule_set),
                key=lambda r: r["rule_no"],
            )
            for rule_set in ("type", "direction", "rewrite", "override")
        }
        self.words = {"type": [], "direction": []}
        for rule_set, words in self.words.items():
            for word in (
                w
                for r in self.rules[rule_set]
                for w in r["str"].split() + r["replacement"].split()
            ):
                if word.lower() not in map(str.lower, words):
                    words.append(word)
        self.entry = cache(self._entry)

    def rewrite(self, raw):
        text, applied_rules = raw, []
        for rule in self.rules["rewrite"]:
            before, match, after = text.partition(rule["str"])
            if match and match.lower() in raw.lower():
                text = before + rule["replacement"] + after
                applied_rules.append(rule["rule_no"])
        return text.strip(" "), applied_rules

    def override(self, text):
        rules, text = self.rules["override"], text.lower()
        if (
            text
            not in "".join(f"{r['str']} {r['replacement']} " for r in rules).lower()
        ):
            return None
        return next(
            (
                r
                for field in ("str", "replacement")
                for r in rules
                if r[field].lower() in text
            ),
            None,
        )

    def rule_for(self, rule_set, part):
        forms = (
            (r, r[field])
            for field in ("str", "replacement")
            for r in self.rules[rule_set]
        )
        return next(
            (
                r
                for r, form in forms
                if part and form.strip(" ").lower() == part.lower()
            ),
            None,
        )

    def _keyword(self, rule_set, text, pos):
        for word in self.words[rule_set]:
            end = pos + len(word)
            next_char = text[end : end + 1]
            if text[pos:end].lower() == word.lower() and not (
                next_char and (next_char.isalpha() or next_char in DIGITS + "_$")
            ):
                return word, end + (next_char == ".")
        return None

    def _suffix(self, text, pos):
        suffix = ""
        while match := self._keyword("direction", text, pos):
            suffix, pos = suffix + match[0], match[1]
        return (suffix, pos) if suffix and pos == len(text) else None

    def _prefix(self, text, pos):
        match = self._keyword("direction", text, pos) if pos == 0 else None
        if match and match[1] == len(match[0]) and text[match[1] :].startswith(" ."):
            return match[0], match[1] + 2
        return match

    def _type(self, text, pos):
        return self._keyword("type", text, pos)

    @staticmethod
    def _skip(text, pos):
        return len(text) - len(text[pos:].lstrip(" \t\r\n"))

    @staticmethod
    def _word(text, pos):
        end = pos
        while end < len(text) and (
            text[end].isalpha() or text[end] in DIGITS + "-.,'\"&;:#@()"
        ):
            end += 1
        return (text[pos:end], end) if end > pos else None

    def _name(self, text, pos):
        tokens = []
        while True:
            start = self._skip(text, pos)
            type_match = self._type(text, start)
            lookahead_pos = self._skip(text, type_match[1]) if type_match else start
            if not self._word(text, lookahead_pos) or self._suffix(text, lookahead_pos):
                return (" ".join(tokens), pos) if tokens else None
            token, pos = type_match or self._word(text, start)
            tokens.append(token)

    def split(self, text):
        for pattern in (
            "name type suffix",
            "name suffix",
            "prefix name type",
            "prefix name",
            "name type",
            "name",
        ):
            parts, pos = {}, 0
            for element in pattern.split():
                if not (
                    match := getattr(self, f"_{element}")(text, self._skip(text, pos))
                ):
                    break
                parts[element], pos = match
            else:
                status = "ok" if self._skip(text, pos) == len(text) else "truncated"
                return (
                    *(parts.get(part) for part in ("prefix", "name", "type", "suffix")),
                    status,
                )
        return None, None, None, None, "rejected"

    def _entry(self, raw):
        text, applied_rules = self.rewrite(raw)
        if override_rule := self.override(text):
            parts = [
                override_rule[field] or None
                for field in ("prefix", "replacement", "street_type", "suffix")
            ]
            status = "override"
            applied_rules.append(override_rule["rule_no"])
        else:
            *parts, status = self.split(text)
            for index, rule_set in ((0, "direction"), (2, "type"), (3, "direction")):
                if rule := self.rule_for(rule_set, parts[index]):
                    parts[index] = rule["replacement"] or None
                    applied_rules.append(rule["rule_no"])
        if status == "rejected":
            return Entry(*parts, None, None, status, set(applied_rules))
        show_label = (parts[1] or "").lower() != "unnamed" and parts[2] != "Aly"
        return Entry(
            *parts,
            " ".join(filter(None, parts)),
            show_label,
            status,
            set(applied_rules),
        )
