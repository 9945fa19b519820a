"""Anchor selection by winnowing (Schleimer, Wilkerson and Aiken, 2003), context extraction and passage removal."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa

from junctura.kernels.batches import expand_ranges, build_list_array, mark_run_starts
from junctura.llm.kernels.text import (
    NON_WHITESPACE_TABLE,
    TokenizedTexts,
    hash_ngrams,
    split_batches,
)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class WinnowingFingerprints:
    """Selects the minimum-hash k-gram in each window of words as its anchor, taking the leftmost on ties.

    Selection depends only on the window's contents, so identical windows have the same anchor at the same offset.
    The anchor at word index ``at`` is selected by the windows starting at ``first_window`` through ``last_window``.
    """

    def __init__(self, texts: pa.Array, window_words: int, anchor_words: int) -> None:
        self.words = TokenizedTexts(texts, NON_WHITESPACE_TABLE, fold_case=False)
        self.word_hashes = self.words.hashes()
        kgrams = hash_ngrams(self.word_hashes, anchor_words)
        rolling_min = kgrams & ~_LOW_32_BITS_MASK | np.arange(
            len(kgrams), dtype=np.uint64
        )
        n_covered = 1
        kgrams_per_window = window_words - anchor_words + 1
        while n_covered < kgrams_per_window:
            step = min(n_covered, kgrams_per_window - n_covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered += step
        windows = np.flatnonzero(
            np.arange(len(kgrams)) + window_words
            <= self.words.bounds[self.words.owner + 1]
        )
        anchor_pos = (rolling_min[windows] & _LOW_32_BITS_MASK).astype(np.int64)
        is_run_start = mark_run_starts(anchor_pos)
        self.at = anchor_pos[is_run_start]
        self.first_window = windows[is_run_start]
        self.last_window = windows[np.roll(is_run_start, -1)]
        self.keys = kgrams[self.at].view(np.int64)


def list_anchors(
    window_words: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        anchors = WinnowingFingerprints(docs["text"], window_words, anchor_words)
        doc_idx = anchors.words.owner[anchors.at]
        position = (anchors.at - anchors.words.bounds[doc_idx]).astype(np.int32)
        yield pa.record_batch(
            {
                "key": anchors.keys,
                "doc_id": docs["doc_id"].take(doc_idx),
                "position": position,
            }
        )


def flank_seeds(
    window_words: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode ``seeds``, adding the word hashes before and after each seed within its windows, nearest first."""
    for docs in split_batches(batches):
        anchors = WinnowingFingerprints(docs["text"], window_words, anchor_words)
        doc_idx = np.repeat(
            np.arange(len(docs)), docs["seeds"].value_lengths().to_numpy()
        )
        position, is_first = docs["seeds"].flatten().flatten()
        word_idx = anchors.words.bounds[doc_idx] + position.to_numpy()
        anchor_idx = np.searchsorted(anchors.at, word_idx)
        before_rows, distance = expand_ranges(
            np.ones_like(word_idx), word_idx - anchors.first_window[anchor_idx] + 1
        )
        after_rows, after_idx = expand_ranges(
            word_idx + anchor_words, anchors.last_window[anchor_idx] + window_words
        )
        yield pa.record_batch(
            {
                "key": anchors.keys[anchor_idx],
                "doc_id": docs["doc_id"].take(doc_idx),
                "position": position,
                "is_first": is_first,
                "before": build_list_array(
                    before_rows,
                    len(word_idx),
                    anchors.word_hashes[word_idx[before_rows] - distance].view(
                        np.int64
                    ),
                ),
                "after": build_list_array(
                    after_rows,
                    len(word_idx),
                    anchors.word_hashes[after_idx].view(np.int64),
                ),
            }
        )


def cut_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the word spans listed in ``repeats`` from each text."""
    for docs in split_batches(batches):
        deduplicated_texts = []
        n_words = []
        n_retained = []
        for text, duplicate_spans in zip(
            docs["text"].cast(pa.large_binary()).to_pylist(),
            docs["repeats"].to_pylist(),
        ):
            words = text.split()
            n_words.append(len(words))
            if duplicate_spans:
                keep_mask = np.ones(len(words), dtype=bool)
                for span in duplicate_spans:
                    keep_mask[span["start"] : span["stop"]] = False
                words = list(compress(words, keep_mask.tolist()))
            n_retained.append(len(words))
            deduplicated_texts.append(b" ".join(words))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": n_words,
                "n_removed": np.subtract(n_words, n_retained),
                "text": pa.array(deduplicated_texts, pa.binary()).view(pa.string()),
            }
        )
