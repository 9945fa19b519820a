"""Split text into byte-level BPE pre-tokens and count the subword tokens in each."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from junctura.kernels.batches import build_list_array
from junctura.llm.kernels.text import coalesce_batches

# Pre-tokenization regex used by byte-level BPE tokenizers.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
POSTING_BATCH_BYTES = 12 << 20


def get_added_tokens(definition: bytes) -> list[str]:
    """Return the tokenizer's added tokens, longest first. Raise ``ValueError`` if its configuration is unsupported."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_unsupported_tokens = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or has_unsupported_tokens
        or config.get("normalizer")
    ):
        raise ValueError(
            "the tokenizer must be byte-level, without normaliser, prefix space or stripping tokens"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


class PreTokenizer:
    def __init__(self, added: list[str]) -> None:
        self._added = added
        self._around_added = regex.compile(
            f"({'|'.join(map(regex.escape, added))})"
        ).split
        self._find = regex.compile(PRETOKEN_PATTERN).findall
        self._library = ByteLevel(add_prefix_space=False)

    def _ordinary(self, text: str) -> list[str]:
        # Regex engines disagree on recently added Unicode letters, so fall back to the tokenizers library for those.
        if not text.isascii() and "Cn" in map(unicodedata.category, set(text)):
            return [
                text[start:stop]
                for _, (start, stop) in self._library.pre_tokenize_str(text)
            ]
        return self._find(text, concurrent=False)

    def split(self, text: str) -> list[str]:
        """Return pre-tokens that concatenate to the original text. Empty text produces one empty pre-token."""
        if not any(token in text for token in self._added):
            return self._ordinary(text) or [""]
        parts = enumerate(self._around_added(text))
        return [
            pretoken
            for i, part in parts
            for pretoken in ([part] if i % 2 else self._ordinary(part))
        ]


def _build_postings(
    docs: pa.RecordBatch, pre_tokenizer: PreTokenizer
) -> pa.RecordBatch:
    counters = (Counter(pre_tokenizer.split(text.as_py())) for text in docs["text"])
    doc_pretokens, counts = zip(
        *(
            (
                pa.array(list(counter), pa.string()),
                np.fromiter(counter.values(), np.int32),
            )
            for counter in counters
        )
    )
    encoded = pa.concat_arrays(doc_pretokens).dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy(), kind="stable")
    pretoken_idx = encoded.indices.to_numpy()[order]
    n_pretokens = len(encoded.dictionary)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), list(map(len, doc_pretokens)))
    return pa.record_batch(
        {
            "pretoken": encoded.dictionary,
            "doc_ids": build_list_array(pretoken_idx, n_pretokens, doc_ids[order]),
            "frequencies": build_list_array(
                pretoken_idx, n_pretokens, np.concatenate(counts)[order]
            ),
        }
    )


def list_postings(
    added: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a posting list of document IDs and frequencies for each distinct pre-token in each coalesced batch."""
    pre_tokenizer = PreTokenizer(added)
    for docs in coalesce_batches(batches, POSTING_BATCH_BYTES):
        yield _build_postings(docs, pre_tokenizer)


def count_pieces(
    definition: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the token count of each ``pretoken`` as ``n_pieces``. Workers cache the tokenizer in the broadcast value."""
    worker_cache = definition.value
    if "tokenizer" not in worker_cache:
        worker_cache["tokenizer"] = Tokenizer.from_buffer(worker_cache["definition"])
        worker_cache["tokenizer"].no_truncation()
        worker_cache["tokenizer"].no_padding()
    encode = worker_cache["tokenizer"].encode
    for batch in batches:
        counts = [
            len(encode(pretoken, add_special_tokens=False))
            for pretoken in batch["pretoken"].to_pylist()
        ]
        yield batch.append_column("n_pieces", pa.array(counts, pa.int64()))
