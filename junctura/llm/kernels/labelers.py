"""Find candidate PII spans, apply labeling functions to them and extract their features."""

from __future__ import annotations

import ipaddress
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import regex

from junctura.llm.kernels import gazetteers
from junctura.llm.kernels.patterns import prefilter_documents

N_FEATURES = 1 << 14
CONTEXT_CHARS = 40


class CandidateSpan(NamedTuple):
    kind: str
    value: str
    is_valid: bool | None  # None if the pattern has no validator
    words: list[str]
    before: str
    after: str
    lower_case_words: Callable[[], set[str]]  # Computed over the whole document


class PiiPattern(NamedTuple):
    """A regex for one PII format. Group 1 captures the span; valid matches of a base pattern are always kept."""

    kind: str
    hint: str
    pattern: str
    check: Callable[[str], bool] | None = None
    is_base: bool = False


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _is_ip(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_compressed_ipv6(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text).packed[0] and _extract_digits(text))
    except ValueError:
        return False


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(sorted(words))})"


_SENTENCE_STARTER = _regex_alternation(
    word.title()
    for word in gazetteers.FUNCTION_WORDS | gazetteers.CONTEXT_KEYWORDS["name"]
)
_NAME_WORD = rf"(?=\p{{Lu}})(?!{_SENTENCE_STARTER}\b)(?:\p{{Lu}}['’])?\p{{Lu}}\p{{Ll}}{{1,30}}(?:-?\p{{Lu}}\p{{Ll}}{{1,30}})?\b"
_NAME_SEPARATOR = (
    rf" (?:\p{{Lu}}\. |{_regex_alternation(gazetteers.NAME_PARTICLES)} ){{0,3}}"
)
# In "der Brief von Ada King" the name begins after the particle.
_NOUN_WITH_PARTICLE = rf"(?<=\b{_regex_alternation(gazetteers.ARTICLES)} )\w++ {_regex_alternation(gazetteers.NAME_PARTICLES)} "
_FULL_NAME = rf"(?=\p{{Lu}})\b(?!{_NOUN_WITH_PARTICLE})({_NAME_WORD}(?:{_NAME_SEPARATOR}{_NAME_WORD}){{1,5}})"
_NAME_PREFIX = rf"(?:{_regex_alternation(word.title() for word in gazetteers.NAME_PREFIXES)}\.?|[Nn]ame is|Name:) "
_STREET_TYPE = "|".join(sorted(word.title() for word in gazetteers.STREET_TYPES))
_ADDRESS = rf"[0-9]{{1,5}} (?:[A-Z][A-Za-z]{{0,20}} ){{1,3}}(?:{_STREET_TYPE})"
_GROUPED_CARD = "[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}"
_LOCAL_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
_TRUNK_PHONE = (
    r"(?:\(0[0-9]{1,4}\) ?|0[0-9]{1,4}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}"
)
_GROUPED_NUMBER = "[0-9]{2,5}(?:[ -][0-9]{2,5}){1,4}|[0-9]{9,11}"
_DATE = r"[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][12][0-9]{3}"
_IBAN = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7} ?[A-Z0-9]{1,4}"
_SSN = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
_IPV6 = "(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
_COMPRESSED_IPV6 = "(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6}"

# The alternative after a capture group consumes runs that cannot match, keeping the search linear on long words.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        bool,
        True,
    ),
    PiiPattern(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"([0-9]++(?:\.[0-9]++){3})|[0-9]++",
        _is_ip,
        True,
    ),
    PiiPattern(
        "card", "[0-9]([ -]?[0-9]){11}", "([0-9](?:[ -]?[0-9]){11,}+)", _is_card, True
    ),
    PiiPattern(
        "phone",
        r"\+[0-9]",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
        True,
    ),
    PiiPattern(
        "email",
        r"[\[(]at[\])]",
        r"\b([\w.-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)\w{1,63})+)",
    ),
    PiiPattern("ip", _IPV6, f"({_IPV6})", bool),
    PiiPattern(
        "ip", "::", rf"(?<![\w:])({_COMPRESSED_IPV6})(?![\w:])", _is_compressed_ipv6
    ),
    PiiPattern(
        "card", _GROUPED_CARD, f"(?<![0-9])({_GROUPED_CARD})(?![0-9])", _is_card
    ),
    PiiPattern(
        "phone",
        _LOCAL_PHONE,
        f"({_LOCAL_PHONE})",
        lambda text: min(_extract_digits(text)[0:4:3]) >= "2",
    ),
    PiiPattern("iban", _IBAN, rf"\b({_IBAN})\b", _is_iban),
    PiiPattern(
        "ssn",
        _SSN,
        f"({_SSN})",
        lambda text: not re.search("^(000|666|9)|-00-|0000$", text),
    ),
    PiiPattern("birth_date", _DATE, f"({_DATE})"),
    PiiPattern("address", _ADDRESS, rf"\b({_ADDRESS})\b"),
    PiiPattern(
        "phone",
        _TRUNK_PHONE,
        f"(?<![0-9])({_TRUNK_PHONE})(?![0-9])",
        lambda text: 9 <= len(_extract_digits(text)) <= 12,
    ),
    PiiPattern(
        "phone",
        "[0-9]([ -]?[0-9]){6}",
        f"(?<![0-9])(?=(?:[ -]?[0-9]){{7}})({_GROUPED_NUMBER})(?![0-9])",
    ),
    PiiPattern("name", rf"\p{{Lu}}\p{{Ll}}+{_NAME_SEPARATOR}\p{{Lu}}", _FULL_NAME),
    PiiPattern("name", rf"{_NAME_PREFIX}\p{{Lu}}", rf"\b{_NAME_PREFIX}({_NAME_WORD})"),
)


def _has_context_keyword(span: CandidateSpan) -> bool:
    return not gazetteers.CONTEXT_KEYWORDS[span.kind].isdisjoint(
        _tokenize(span.before)[-2 if span.kind == "name" else -4 :]
    )


def well_formed(span: CandidateSpan) -> int:
    """Regex: vote on the result of checksum or range validation, abstaining if the pattern has no validator."""
    return {True: 1, False: -1, None: 0}[span.is_valid]


def monotonous(span: CandidateSpan) -> int:
    """Regex: vote non-PII for placeholders made of a single repeated digit or word."""
    return -bool(
        re.fullmatch(r"(\d)\1{3,}", _extract_digits(span.value))
        or len(span.words) > 1 == len(set(span.words))
    )


def embedded(span: CandidateSpan) -> int:
    """Regex: vote non-PII if the span is part of a longer identifier."""
    return -bool(
        re.search(r"(\w|\d[.-])\Z", span.before) or re.match(r"\w|[.-]\d", span.after)
    )


def listed_start(span: CandidateSpan) -> int:
    """Gazetteer: vote PII if the span starts with a given name or a card issuer prefix."""
    if span.kind == "card":
        return int(span.value.startswith(gazetteers.CARD_PREFIXES))
    return int(not gazetteers.GIVEN_NAMES.isdisjoint(span.words[:1]))


def listed_end(span: CandidateSpan) -> int:
    """Gazetteer: vote PII if the span ends with a surname, a street type or a common top-level domain."""
    return int(
        not gazetteers.LAST_WORDS_BY_KIND.get(span.kind, set()).isdisjoint(
            span.words[-1:]
        )
    )


def impersonal(span: CandidateSpan) -> int:
    """Gazetteer: vote non-PII for roles, institutions and local IP addresses."""
    if span.kind == "ip":
        return -span.value.startswith(gazetteers.LOCAL_IP_PREFIXES)
    return -(
        span.kind in ("email", "name")
        and not gazetteers.NON_PERSON_WORDS.isdisjoint(span.words)
    )


def announced(span: CandidateSpan) -> int:
    """Context: vote PII if a keyword for this PII type precedes the span."""
    return int(_has_context_keyword(span))


def explained_away(span: CandidateSpan) -> int:
    """Context: vote non-PII if a negative keyword, such as "invoice", precedes the span."""
    return -(
        not gazetteers.NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(_tokenize(span.before)[-2:])
    )


def surname_ending(span: CandidateSpan) -> int:
    """Gazetteer: vote PII if a name ends with a common surname suffix."""
    return int(span.kind == "name" and span.value.endswith(gazetteers.SURNAME_ENDINGS))


def ordinary_words(span: CandidateSpan) -> int:
    """Context: vote non-PII if a name contains an abstract noun or all its words also occur in lowercase.

    At the start of a sentence, only the first word needs to occur in lowercase in the document.
    """
    if span.kind != "name":
        return 0
    has_abstract_noun = any(
        len(word) > 7 and word.endswith(gazetteers.NOUN_ENDINGS) for word in span.words
    )
    starts_sentence = re.search(r"(\A|[.!?\n]) *\Z", span.before)
    return -(
        has_abstract_noun
        or span.lower_case_words().issuperset(
            span.words[:1] if starts_sentence else span.words
        )
    )


def determined(span: CandidateSpan) -> int:
    """Context: vote non-PII if a name follows a determiner or preposition typical of objects and places."""
    previous_word = re.search(r"(\w+) \Z", span.before)
    return -bool(
        span.kind == "name"
        and previous_word
        and previous_word[1].lower() in gazetteers.DETERMINERS
    )


def acting(span: CandidateSpan) -> int:
    """Context: vote PII if a name is followed by a verb associated with people."""
    return int(
        span.kind == "name"
        and not gazetteers.PERSON_VERBS.isdisjoint(_tokenize(span.after)[:2])
    )


def name_shaped(span: CandidateSpan) -> int:
    """Regex: vote PII if a name has two or three capitalised words and no evidence of being a non-person."""
    n_words = sum(
        len(word) > 1 and word not in gazetteers.NAME_PARTICLES for word in span.words
    )
    negative_labelers = (monotonous, impersonal, ordinary_words, determined)
    return int(
        span.kind == "name"
        and n_words in (2, 3)
        and not any(labeler(span) for labeler in negative_labelers)
    )


def unsupported(span: CandidateSpan) -> int:
    """Context: vote non-PII if validation, context keywords, last word and name shape give no positive evidence."""
    return -(
        not (
            span.is_valid
            or _has_context_keyword(span)
            or listed_end(span)
            or name_shaped(span)
        )
    )


# Each labeling function returns 1 (PII), -1 (non-PII) or 0 (abstain).
LABELERS = (
    *(well_formed, monotonous, embedded, name_shaped),
    *(listed_start, listed_end, impersonal, surname_ending),
    *(announced, explained_away, ordinary_words, determined, acting, unsupported),
)


def _extract_features(span: CandidateSpan) -> list[int]:
    shape = re.sub(
        "[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]", "0", span.value[:64]))
    )
    feature_names = [
        f"kind {span.kind}",
        f"shape {span.kind} {shape}",
        *(f"word {word}" for word in span.words[:4] if word.isalpha()),
        *(f"before {word}" for word in _tokenize(span.before)[-3:]),
        *(f"after {word}" for word in _tokenize(span.after)[:2]),
    ]
    return [zlib.crc32(name.encode()) % N_FEATURES for name in feature_names]


def _find_candidate_spans(text: str, pii_patterns: list[PiiPattern]) -> list[tuple]:
    """Return candidate spans sorted by start offset.

    Base spans are always kept. Other matches are dropped if they overlap a span already selected, with valid
    matches taking priority.
    """
    matches = [
        (
            pii_pattern,
            *match.span(1),
            pii_pattern.check(match[1]) if pii_pattern.check else None,
        )
        for pii_pattern in pii_patterns
        for match in regex.finditer(pii_pattern.pattern, text)
        if match[1]
    ]
    candidates, covered = [], bytearray(len(text))
    lower_case_words = cache(
        lambda: set(regex.findall(r"(?<!\S)\p{Ll}++(?=[,;:.!?]?(?!\S))", text))
    )
    for pii_pattern, start, end, is_valid in sorted(
        matches, key=lambda match: not match[3]
    ):
        is_base = pii_pattern.is_base and is_valid
        if is_base or covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            before = text[max(0, start - CONTEXT_CHARS) : start]
            after = text[end : end + CONTEXT_CHARS]
            value = text[start:end]
            span = CandidateSpan(
                pii_pattern.kind,
                value,
                is_valid,
                _tokenize(value),
                before,
                after,
                lower_case_words,
            )
            candidates.append(
                (
                    pii_pattern.kind,
                    start,
                    end,
                    is_base,
                    [labeler(span) for labeler in LABELERS],
                    _extract_features(span),
                )
            )
    return sorted(candidates, key=lambda candidate: candidate[1])


def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_base": pa.bool_(),
    }
    candidate_type = pa.struct(
        {**span_fields, "votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
    )
    for docs in batches:
        candidates: list[list] = [[]] * len(docs)
        for row, text, pii_patterns in prefilter_documents(
            docs["text"], [(pattern.hint, pattern) for pattern in PII_PATTERNS]
        ):
            candidates[row] = _find_candidate_spans(text, pii_patterns)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "candidates": pa.array(candidates, pa.list_(candidate_type)),
            }
        )
