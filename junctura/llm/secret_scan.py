"""Scan documents for secrets and credentials."""

from __future__ import annotations

from pyspark.sql import DataFrame

from junctura.llm.corpus import select_texts
from junctura.llm.kernels.credentials import find_secrets

BASE_KINDS = ("assign", "access", "hex")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``is_base``) per document, without a shuffle.

    Base spans are matched by pattern alone: a value of 12 or more characters assigned to a keyword such as password,
    starting at the keyword (``assign``), an access key id (``access``), and 16 or more hex digits (``hex``).

    All other spans are structurally validated. Base64 or hex sequences (raw, line-wrapped or PEM-armoured) are decoded
    and must parse as a private key with consistent nested lengths (``rsa_key``, ``dsa_key``, ``ec_key``,
    ``pkcs8_key``, ``encrypted_key``, ``openssh_key``), or as a JSON Web Token whose signature is consistent with the
    algorithm in its header (``signed_token``). PEM blocks are also recognised when quoted, commented out or
    concatenated from string literals, as is hex with a ``0x`` prefix. Structures nested more than 16 levels deep are
    rejected, since no key format nests that deeply.

    Offsets are in code points and ``end`` is exclusive. Spans may overlap and are sorted by start, then by kind in
    the order above. Null and empty texts have no spans; see ``junctura.llm`` for other input edge cases.
    """
    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, is_base: boolean>>"
    return select_texts(docs).mapInArrow(find_secrets, schema)
