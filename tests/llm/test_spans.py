"""Tests for secret and PII detection. All credentials, keys, names and numbers here are synthetic."""

import base64
import hashlib
import json
import random
import re
import textwrap

import numpy as np

from junctura.llm.jobs import personal_data_spans, secret_spans
from junctura.llm.kernels.gazetteers import GIVEN_NAMES, SURNAMES
from junctura.llm.pii import estimate_reliabilities, detect_pii
from junctura.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    write_documents,
)


def _extract_digits(match):
    return [int(character) for character in match[0] if character in "0123456789"]


def _passes_luhn_check(digits):
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and _passes_luhn_check(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def _assert_base_spans(job, spark, folder, patterns, fragments):
    texts = EDGE_CASE_TEXTS + [
        "".join(random.Random(n).choices(fragments, k=n % 30)) for n in range(1500)
    ]
    expected = []
    for text in texts:
        matches = {
            kind: list(filter(is_valid, re.finditer(regex, text or "")))
            for kind, (regex, is_valid) in patterns.items()
        }
        spans = sorted(
            ((kind, *match.span()) for kind in matches for match in matches[kind]),
            key=lambda span: span[1],
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                *map(len, matches.values()),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert all(sum(counts) > 20 for counts in list(zip(*expected))[:-1])
    report_df = job(spark, write_documents(folder, texts))
    assert (
        collect_by_doc_id(report_df, *(f"n_{kind}" for kind in patterns), "base_sha256")
        == expected
    )


def _found(result_df, texts):
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in spans
            if not span["is_base"]
        ]
        for text, spans in zip(texts, collect_by_doc_id(result_df, "spans"))
    ]


def test_base_secret_spans_match_reference_regexes(spark, tmp_path):
    fragments = ["password", "API_KEY=", "token\" : '", "toKen=", "=", " ", "\n", "😀"]
    fragments += ["AKIA", "EXAMPLE", "0123456", "abcdef01", "x"]
    _assert_base_spans(secret_spans, spark, tmp_path, SECRET_PATTERNS, fragments)


def test_base_pii_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        "a@b.c",
        "@",
        "_x",
        ".",
        "1.2.",
        "255.0",
        "256",
        "0007",
        "4111 1111-1111 1111",
    ]
    fragments += ["+1 (", "555) 010", "0", " ", "-", "😀", "٣"]
    _assert_base_spans(personal_data_spans, spark, tmp_path, PII_PATTERNS, fragments)


def _der_element(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def _der_integers(*values):
    return [
        _der_element(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    ]


def _encode_base64(data):
    return base64.b64encode(data).decode()


def _encode_pem(label, data):
    return "\n".join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(_encode_base64(data), 64),
            f"-----END {label}-----",
        ]
    )


def _make_jwt(header, n_signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(n_signature_bytes)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def test_keys_and_tokens_are_reported_only_if_they_parse(spark):
    p, q = 2**521 - 1, 2**607 - 1
    rsa = _der_element(0x30, *_der_integers(0, p * q, 65537, 3, p, q, 5, 7, 11))
    algorithm = _der_element(0x30, _der_element(6, bytes.fromhex("2b6570")))
    pkcs8 = _der_element(
        0x30,
        *_der_integers(0),
        algorithm,
        _der_element(4, _der_element(4, bytes(range(32)))),
    )
    ec_key = _der_element(0x30, *_der_integers(1), _der_element(4, bytes(range(32))))
    encrypted = _der_element(
        0x30,
        _der_element(0x30, _der_element(6, bytes.fromhex("2a864886f70d01050d"))),
        _der_element(4, bytes(48)),
    )
    length_prefixed = [
        len(part).to_bytes(4) + part
        for part in (b"none", b"none", b"", b"public", b"private part")
    ]
    openssh = b"".join(
        [
            b"openssh-key-v1\0",
            *length_prefixed[:3],
            (1).to_bytes(4),
            *length_prefixed[3:],
        ]
    )
    secrets = [
        ("rsa_key", _encode_pem("RSA PRIVATE KEY", rsa)),
        ("rsa_key", "\n".join(textwrap.wrap(_encode_base64(rsa), 64))),
        ("pkcs8_key", _encode_base64(pkcs8)),
        ("pkcs8_key", _encode_pem("PRIVATE KEY", pkcs8).replace("\n", "\\n")),
        ("pkcs8_key", _encode_base64(_encode_pem("PRIVATE KEY", pkcs8).encode())),
        ("ec_key", ec_key.hex().upper()),
        ("ec_key", f"0x{ec_key.hex()}"),
        *(
            ("rsa_key", _encode_pem("RSA PRIVATE KEY", rsa).replace("\n", separator))
            for separator in (
                "\n> > ",
                "\r\n# ",
                "\n//",
                "\n-- ",
                '\\n" +\n  "',
                "\\n'\nkey += b'",
                "\\\\n",
            )
        ),
        ("encrypted_key", _encode_pem("ENCRYPTED PRIVATE KEY", encrypted)),
        ("openssh_key", _encode_pem("OPENSSH PRIVATE KEY", openssh)),
        ("signed_token", _make_jwt({"alg": "HS256", "typ": "JWT"}, 32)),
    ]
    negatives = [
        _encode_pem("RSA PRIVATE KEY", rsa[:-1]),
        _encode_pem(
            "RSA PRIVATE KEY",
            _der_element(0x30, *_der_integers(0, p * q + 2, 65537, 3, p, q, 5, 7, 11)),
        ),
        _encode_pem(
            "PUBLIC KEY", _der_element(0x30, algorithm, _der_element(3, bytes(33)))
        ),
        _encode_pem("OPENSSH PRIVATE KEY", openssh[:-3]),
        _make_jwt({"alg": "none"}, 32),
        _make_jwt({"alg": "HS256"}, 40),
        _make_jwt(["alg", "HS256"], 32),
        *(
            _encode_base64(b"\x30" + random.Random(n).randbytes(n))
            for n in range(30, 400)
        ),
    ]
    texts = [f"😀 {value}." for value in [*(value for _, value in secrets), *negatives]]
    expected = [[secret] for secret in secrets] + [[]] * len(negatives)
    assert _found(scan_secrets(documents(spark, texts)), texts) == expected


def test_expectation_maximisation_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(6)
    reliability = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < reliability, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    assert np.allclose(
        estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True)),
        reliability,
        atol=0.02,
    )


def test_classifier_adds_pii_spans_without_false_positives(spark):
    positives = [
        ("Call me on {} today", "phone", "(503) 555-0142"),
        ("paid by {} 12 27 yesterday", "card", "4111 1111 1111 1111"),
        ("My SSN is {}.", "ssn", "123-45-6789"),
        ("to the account {} please", "iban", "GB82 WEST 1234 5698 7654 32"),
        ("born on {} in a village", "birth_date", "1984-02-29"),
        ("I live at {} now", "address", "12 Invented Oak Street"),
        ("ask Dr. {} about it", "name", "Zorblat Quux"),
        ("a letter from {} came", "name", "Jane Doe"),
        ("write to {} soon", "email", "someone [at] example [dot] org"),
    ]
    negatives = [
        "order 503-555-0142-77 left",
        "released on 2020-05-17",
        "Anna Anna Anna",
        "the Charles Bridge",
    ]
    negatives += [
        "1.2.3.999",
        "see 4111111111111112 there",
        "+1 (503) 555-0142",
        "9" * 200_000,
        "a" * 200_000 + "@",
    ]
    texts = [template.format(value) for template, _, value in positives] + negatives
    expected = [[(kind, value)] for _, kind, value in positives] + [[]] * len(negatives)
    assert _found(detect_pii(documents(spark, texts)), texts) == expected


def test_detects_unlisted_names_and_numbers_by_pattern_and_context(spark):
    rng = random.Random(7)
    given_names = [
        "Kevin",
        "Jessica",
        "Wei",
        "Priya",
        "Mohammed",
        "Olga",
        "Émile",
        "Zoë",
        "Kwame",
        "Anne-Sofie",
        "Ravi K.",
    ]
    surnames = [
        "Zhang",
        "Patel",
        "Ali",
        "Ivanova",
        "O'Neill",
        "McAdams",
        "van der Berg",
        "Okafor",
        "Nguyen",
        "Çelik",
    ]
    assert GIVEN_NAMES.isdisjoint(map(str.lower, given_names)) and SURNAMES.isdisjoint(
        map(str.lower, surnames)
    )
    templates = [
        "Dear {}, hello.",
        "patient {} signed the form",
        "Regards,\n{}",
        "Yesterday {} left early",
        "ask {}.",
    ]
    templates += [
        "a prize for {} and others",
        "{} will attend",
        "photo: {}",
        "der Brief von {} kam",
    ]
    positives = [
        (
            rng.choice(templates),
            "name",
            f"{rng.choice(given_names)} {rng.choice(surnames)}",
        )
        for _ in range(300)
    ]
    phone_numbers = [
        "020 7946 0958",
        "01 99 00 12 34",
        "030/23125000",
        "(02) 5550 1234",
        "612 345 678",
        "5550100142",
    ]
    positives += [("Call me on {} today", "phone", number) for number in phone_numbers]
    positives += [
        ("seen from {}.", "ip", "2001:db8::8a2e:370:7334"),
        ("Hi {}, welcome", "name", "Kwame"),
    ]
    negatives = [
        "the Golden Gate opened",
        "she lives in Buenos Aires",
        "New York is large",
        "Harbour Bridge is closed",
    ]
    negatives += [
        "Quality Assurance matters",
        "Green Tea: why green tea helps",
        "Acme Holdings Ltd grew",
        "It Was Late",
    ]
    negatives += [
        "Six Easy Ways Towards Better Sleep",
        "about 12 000 000 people",
        "std::vector and add::face",
        "::1",
    ]
    texts = [
        template.format(value) for template, _, value in positives
    ] + negatives * 10
    detected = _found(detect_pii(documents(spark, texts)), texts)
    is_detected = [
        (kind, value) in spans for (_, kind, value), spans in zip(positives, detected)
    ]
    recall = np.mean(is_detected)
    precision = sum(is_detected) / sum(map(len, detected))
    assert recall >= 0.95 and precision >= 0.95 and all(is_detected[300:])
