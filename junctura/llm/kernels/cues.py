"""Extract terms (words and word stems, stored in the ``cue`` column) as features for a linear model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from junctura.kernels.batches import (
    columns_to_numpy,
    expand_ranges,
    build_list_array,
    mark_run_starts,
)
from junctura.llm.kernels.text import (
    ALPHANUMERIC_TABLE,
    SMALL_SLICE_BYTES,
    TokenizedTexts,
    mix64,
    coalesce_batches,
    split_batches,
)

STEM_BYTE_LENGTHS = range(3, 13)
# A term that occurs once per this many words gets half the maximum feature value.
HALF_SATURATION_WORDS = 200
COLUMNS_PER_TERM = 2
# Number of leading hash bits the prefilter uses for its approximate membership test.
PREFILTER_BITS = 22
PILE_BYTES = 4 << 20


def _tokenize(docs: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(docs["text"], ALPHANUMERIC_TABLE, fold_case=True)


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and stem. Stems are proper prefixes, to cover inflections."""
    doc_indices = [words.owner]
    hashes = [words.hashes()]
    word_idx = np.arange(len(words.owner))
    for size in STEM_BYTE_LENGTHS:
        word_idx = word_idx[words.lengths[word_idx] > size]
        stem_hashes = mix64(words.eight_bytes(word_idx, 0, size))
        hashes.append(
            mix64(stem_hashes + words.eight_bytes(word_idx, 8, size - 8))
            if size > 8
            else stem_hashes
        )
        doc_indices.append(words.owner[word_idx])
    return np.concatenate(doc_indices), np.concatenate(hashes).view(np.int64)


def _count_occurrences(
    doc_idx: np.ndarray, term_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (document index, term index) pairs and their counts."""
    pairs = np.sort(doc_idx << 32 | term_idx)
    run_starts = np.flatnonzero(mark_run_starts(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def build_prefilter(hash_prefixes: np.ndarray) -> np.ndarray:
    """Build a fixed-size packed bitmap that accepts every term with one of the given hash prefixes."""
    bitmap = np.zeros(1 << PREFILTER_BITS, dtype=bool)
    bitmap[hash_prefixes] = True
    return np.packbits(bitmap)


def _prefilter_terms(
    words: TokenizedTexts, screen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    doc_idx, hashes = _hash_terms(words)
    matched_idx = np.flatnonzero(np.unpackbits(screen)[hashes >> 64 - PREFILTER_BITS])
    return doc_idx[matched_idx], hashes[matched_idx]


def _extract_features(
    known: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield document IDs and sparse (row, column, value) features for the sorted vocabulary ``known``.

    Values depend on relative term frequency, not raw counts. A term's second column is set only when it repeats
    within a document, which lets the model distinguish repeated use from a chance occurrence.
    """
    prefilter = build_prefilter(known >> 64 - PREFILTER_BITS)
    for docs in split_batches(batches):
        words = _tokenize(docs)
        doc_idx, hashes = _prefilter_terms(words, prefilter)
        vocab_idx = np.searchsorted(known[:-1], hashes)
        in_vocab = known[vocab_idx] == hashes
        row, term_idx, count = _count_occurrences(
            doc_idx[in_vocab], vocab_idx[in_vocab]
        )
        pair_idx, column = expand_ranges(
            COLUMNS_PER_TERM * term_idx,
            COLUMNS_PER_TERM * term_idx + np.minimum(count, COLUMNS_PER_TERM),
        )
        yield docs["doc_id"], row[pair_idx], column, (
            count / (count + words.counts[row] / HALF_SATURATION_WORDS)
        )[pair_idx]


def count_cues(
    screen: np.ndarray | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the documents that contain each term and of those that repeat it.

    If the prefilter ``screen`` is given, only terms that pass it are counted.
    """

    def aggregate_counts(
        terms: pa.Array, term_idx: np.ndarray, *counts: np.ndarray | None
    ) -> pa.RecordBatch:
        totals = (
            np.bincount(term_idx, count, len(terms)).astype(np.int64)
            for count in counts
        )
        return pa.record_batch([terms, *totals], ["cue", "n_docs", "n_repeating"])

    def count_batch_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
        doc_idx, hashes = (
            _hash_terms(_tokenize(docs))
            if screen is None
            else _prefilter_terms(_tokenize(docs), screen)
        )
        encoded = pa.array(hashes).dictionary_encode()
        _, term_idx, count = _count_occurrences(doc_idx, encoded.indices.to_numpy())
        return aggregate_counts(encoded.dictionary, term_idx, None, count > 1)

    for batch in coalesce_batches(
        map(count_batch_terms, split_batches(batches, SMALL_SLICE_BYTES)), PILE_BYTES
    ):
        encoded = batch["cue"].dictionary_encode()
        yield aggregate_counts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            *columns_to_numpy(batch, "n_docs", "n_repeating"),
        )


def list_features(
    known: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, row, column, value in _extract_features(known, batches):
        columns, values = (
            build_list_array(row, len(doc_ids), array)
            for array in (column.astype(np.int32), value.astype(np.float32))
        )
        yield pa.record_batch({"doc_id": doc_ids, "columns": columns, "values": values})


def list_margins(
    known: np.ndarray, weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, row, column, value in _extract_features(known, batches):
        margins = np.bincount(row, value * weights[column], len(doc_ids)).astype(float)
        yield pa.record_batch({"doc_id": doc_ids, "margin": margins})
