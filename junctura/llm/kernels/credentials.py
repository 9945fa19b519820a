"""Detect credentials in text by regex matching or by decoding and validating their structure."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa

from junctura.llm.kernels.patterns import prefilter_documents

Span = tuple[str, int, int]

_ASSIGNMENT = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY = re.compile(r"(AKIA[A-Z0-9]+)")
_HEX = re.compile(r"([0-9a-f]{16,})")

_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]++|-(?!----))++)-----END \1-----"
)
_BASE64_INLINE = re.compile(r"[A-Za-z0-9+/_-]{40,}+={0,2}")
_BASE64_WRAPPED = re.compile(
    r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,76}\r?\n)++[A-Za-z0-9+/]*+={0,2}"
)
_JWT = re.compile(r"(?a)(?<![\w-])(?=(([\w-]{10,}+)\.([\w-]*+)\.([\w-]{40,}+)))")

# ASN.1 DER tags, and the OID prefixes of the PKCS #5 and #12 password-based encryption schemes.
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_MAX_DER_DEPTH = 16
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid JWT signature lengths in bytes, by algorithm.
_JWT_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(128, 1025, 64)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def _decode_base64(text: str) -> bytes:
    unpadded = text.rstrip("=")
    return base64.b64decode(
        unpadded.replace("-", "+").replace("_", "/") + "=" * (-len(unpadded) % 4),
        validate=True,
    )


def _parse_der(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER into (tag, content) pairs. Raise ``ValueError`` unless the elements span the input exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag, size = data[offset : offset + 2]
        offset += 2
        if size > 0x80:
            size, offset = (
                int.from_bytes(data[offset : offset + size - 0x80]),
                offset + size - 0x80,
            )
        elif size == 0x80:
            raise ValueError("indefinite length")
        if offset + size > len(data) or depth > _MAX_DER_DEPTH:
            raise ValueError("an element is longer than what holds it")
        content = data[offset : offset + size]
        elements.append(
            (tag, _parse_der(content, depth + 1) if tag & _CONSTRUCTED else content)
        )
        offset += size
    return elements


def _classify_der_key(data: bytes) -> str | None:
    ((tag, fields),) = _parse_der(data)
    if tag != _SEQUENCE:
        return None
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_INTEGER] * 9:
        version, modulus, _, _, p, q = map(int.from_bytes, values[:6])
        return "rsa_key" if version == 0 and modulus == p * q else None
    if tags == [_INTEGER] * 6:
        version, p, q = map(int.from_bytes, values[:3])
        return "dsa_key" if version == 0 and q > 1 and p % q == 1 else None
    if tags[:2] == [_INTEGER, _OCTETS]:
        return "ec_key" if values[0] == b"\1" and 20 <= len(values[1]) <= 72 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        (algorithm_tag, _), *_ = values[1]
        is_key = (
            values[0] in (b"\0", b"\1")
            and algorithm_tag == _IDENTIFIER
            and len(_parse_der(values[2])) == 1
        )
        return "pkcs8_key" if is_key else None
    if tags == [_SEQUENCE, _OCTETS]:
        (algorithm_tag, algorithm), *_ = values[0]
        return (
            "encrypted_key"
            if algorithm_tag == _IDENTIFIER and algorithm.startswith(_PBE_OID_PREFIXES)
            else None
        )
    return None


def _is_openssh_key(data: bytes) -> bool:
    """Check the layout after the magic bytes: cipher, KDF, KDF options, key count of 1, public key, private key."""
    offset, lengths = len(_OPENSSH_MAGIC), []
    for field_idx in range(6):
        lengths.append(int.from_bytes(data[offset : offset + 4]))
        offset += 4 if field_idx == 3 else 4 + lengths[-1]
    # AEAD ciphers append a 16-byte authentication tag.
    return lengths[3] == 1 and lengths[5] > 0 and len(data) - offset in (0, 16)


def _classify_private_key(encoded: str) -> str | None:
    """Return the type of a hex or base64 private key, or None for public keys, certificates and malformed keys."""
    try:
        data = (
            bytes.fromhex(encoded)
            if re.fullmatch("[0-9a-fA-F]+", encoded)
            else _decode_base64(encoded)
        )
        if data.startswith(b"-----BEGIN"):
            return next((kind for kind, _, _ in _keys(data.decode("latin-1"))), None)
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key" if _is_openssh_key(data) else None
        return _classify_der_key(data) if data.startswith(bytes([_SEQUENCE])) else None
    except ValueError:
        return None


def _clean_pem_body(body: str) -> str:
    """Extract the base64 from a PEM body, stripping quote and comment prefixes and string literal concatenation."""
    line_prefix = body.rpartition("\n")[2]
    if body.count("\n") > 1 and body.lstrip("\r ").startswith(f"\n{line_prefix}"):
        body = body.replace(f"\n{line_prefix}", "\n")
    return re.sub(r"""["'`][^"'`]*+["'`]|\\++[nr]?|[^A-Za-z0-9+/=]""", "", body)


def _keys(text: str) -> Iterator[Span]:
    covered = bytearray(len(text))
    for pattern in (_PEM_BLOCK, _BASE64_WRAPPED, _BASE64_INLINE):
        for match in pattern.finditer(text):
            encoded = (
                _clean_pem_body(match[2])
                if pattern is _PEM_BLOCK
                else re.sub(r"\s|^0[xX]", "", match[0])
            )
            if not covered[match.start()] and (kind := _classify_private_key(encoded)):
                covered[match.start() : match.end()] = b"\1" * len(match[0])
                yield kind, *match.span()


def _find_jwts(text: str) -> Iterator[Span]:
    for match in _JWT.finditer(text):
        try:
            header, _, signature = map(_decode_base64, match.groups()[1:])
            fields = json.loads(header)
        except (ValueError, RecursionError):
            continue
        if isinstance(fields, dict) and len(signature) in _JWT_SIGNATURE_BYTES.get(
            str(fields.get("alg")), ()
        ):
            yield "signed_token", *match.span(1)


def _find_pattern_matches(
    kind: str, pattern: re.Pattern, min_chars: int, text: str
) -> Iterator[Span]:
    return (
        (kind, *match.span())
        for match in pattern.finditer(text)
        if len(match[1]) >= min_chars
    )


def _find_validated_secrets(text: str) -> Iterator[Span]:
    yield from _keys(text)
    yield from _find_jwts(text)


def find_secrets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    detectors = (
        (
            r"(?i)(password|passwd|secret|token|api_?key)[\x22' ]*[:=]",
            partial(_find_pattern_matches, "assign", _ASSIGNMENT, 12),
        ),
        ("AKIA", partial(_find_pattern_matches, "access", _ACCESS_KEY, 18)),
        ("[0-9a-f]{16}", partial(_find_pattern_matches, "hex", _HEX, 16)),
        ("[A-Za-z0-9+/_-]{40}|-----BEGIN", _find_validated_secrets),
    )
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_base": pa.bool_(),
        }
    )
    for docs in batches:
        spans: list[list] = [[]] * len(docs)
        for row, text, doc_detectors in prefilter_documents(docs["text"], detectors):
            doc_spans = [
                (*span, detector is not _find_validated_secrets)
                for detector in doc_detectors
                for span in detector(text)
            ]
            spans[row] = sorted(doc_spans, key=lambda span: span[1])
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "spans": pa.array(spans, pa.list_(span_type))}
        )
