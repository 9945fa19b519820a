"""The street-name grammar as Java regular expressions.

Repetitions are possessive and keyword alternations are atomic. The engine therefore never backtracks into a name's
words to let a later part match, and matching runs in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

# Field delimiter in the output of ``PARTS_TEMPLATE``. No field can contain a form feed.
SEPARATOR = "\f"
# Output fields: text before the name, prefix, raw name, type, suffix, unparsed remainder.
PARTS_TEMPLATE = SEPARATOR.join(["$4", "$5", "$1$6", "$2$7", "$3", "$8"])

_OPTIONAL_WHITESPACE = r"[ \t\r\n]*+"
_OPTIONAL_DOT = r"\.?+"
# Characters allowed in a word, and characters that must not directly follow a keyword.
_WORD_CHARACTER = r"""[\p{L}0-9\-.,'"&;:#@()]"""
_KEYWORD_CHARACTER = r"[\p{L}0-9_$]"
BLANK_PATTERN = rf"\A{_OPTIONAL_WHITESPACE}\z"


def _keyword_pattern(words: Iterable[str]) -> str:
    alternatives = "|".join(map(re.escape, words)) or "(?!)"
    return f"(?>(?iu:{alternatives})(?!{_KEYWORD_CHARACTER}))"


class Grammar:
    """Regex patterns for a vocabulary of street types and directions.

    ``parts`` matches any text. It tries a name with a suffix first, then one with an optional prefix, so no name has
    both. ``item`` matches the name's consecutive tokens: a plain word in group 1, a street type in group 2.
    ``direction`` captures each direction of a suffix in group 1.
    """

    def __init__(
        self, type_words: Iterable[str], direction_words: Iterable[str]
    ) -> None:
        type_word = _keyword_pattern(type_words)
        direction = _keyword_pattern(direction_words)
        suffix = rf"(?:{direction}{_OPTIONAL_DOT})++\z"
        plain_word = f"(?!{type_word})(?!{suffix}){_WORD_CHARACTER}++"
        name_lookahead = (
            f"{_OPTIONAL_DOT}(?={_OPTIONAL_WHITESPACE}(?!{suffix}){_WORD_CHARACTER})"
        )
        name = f"((?:{_OPTIONAL_WHITESPACE}(?:{plain_word}|{type_word}{name_lookahead}))++)"
        street_type = f"(?:{_OPTIONAL_WHITESPACE}({type_word}){_OPTIONAL_DOT})?"
        suffixed = f"{name}{street_type}{_OPTIONAL_WHITESPACE}({suffix})"
        prefixed = rf"(({direction})(?: ?\.)?+)?{name}{street_type}"

        self.parts = rf"(?s)\A(?:{suffixed}|{prefixed}|)(.*)"
        self.item = (
            rf"\G{_OPTIONAL_WHITESPACE}(?:({plain_word})|({type_word}){name_lookahead})"
        )
        self.direction = rf"\G({direction}){_OPTIONAL_DOT}"
