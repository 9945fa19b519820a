"""Split UTF-8 text at code point boundaries, without decoding it, for fill-in-the-middle (FIM)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from junctura.kernels.batches import columns_to_numpy
from junctura.llm.kernels.text import lengths_to_offsets, split_batches

# Minimum lead byte of two-, three- and four-byte UTF-8 sequences.
_UTF8_LEAD_BYTES = (0xC0, 0xE0, 0xF0)
FIM_SEGMENTS = ("prefix", "middle", "suffix")


class MultibyteIndex:
    """Index for converting between byte and character offsets in valid UTF-8.

    Stores the start of each multibyte character and the number of continuation bytes before it. All other
    characters are a single byte, so ASCII needs no index entries.
    """

    def __init__(self, utf8: np.ndarray) -> None:
        self.byte_starts = np.flatnonzero(utf8 >= _UTF8_LEAD_BYTES[0])
        self._excess_before = lengths_to_offsets(
            np.searchsorted(_UTF8_LEAD_BYTES, utf8[self.byte_starts], side="right")
        )
        self._char_starts = self.byte_starts - self._excess_before[:-1]

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Return the offset of each character's first byte."""
        return (
            char_offsets
            + self._excess_before[np.searchsorted(self._char_starts, char_offsets)]
        )

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the character that contains each byte."""
        n_preceding = np.searchsorted(self.byte_starts, byte_offsets)
        return np.maximum(
            byte_offsets - self._excess_before[n_preceding],
            np.append(0, self._char_starts)[n_preceding],
        )


def _get_buffer_and_offsets(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the contiguous data buffer of the texts and their zero-based byte offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (data or pa.py_buffer(b"")).slice(
        offsets[0], offsets[-1] - offsets[0]
    ), offsets - offsets[0]


def cut_in_three(
    by_bytes: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each ``text`` into prefix, middle and suffix at the positions sampled by ``draw_1`` and ``draw_2``.

    Positions are in code points. With ``by_bytes``, they are byte offsets rounded down to a character boundary.
    """
    for docs in split_batches(batches):
        data, byte_offsets = _get_buffer_and_offsets(docs["text"])
        index = MultibyteIndex(np.frombuffer(data, np.uint8))
        char_offsets = index.to_chars(byte_offsets)
        offsets = byte_offsets if by_bytes else char_offsets
        split_points = offsets[:-1] + np.sort(
            np.stack(columns_to_numpy(docs, "draw_1", "draw_2"))
            % (np.diff(offsets) + 1),
            axis=0,
        )
        middle_start, suffix_start = (
            index.to_chars(split_points) if by_bytes else split_points
        )
        segment_offsets = np.append(
            np.column_stack([char_offsets[:-1], middle_start, suffix_start]),
            char_offsets[-1],
        )
        segments = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1,
            pa.py_buffer(index.to_bytes(segment_offsets)),
            data,
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "form": docs["form"],
                "n_chars": np.diff(char_offsets),
                "prefix_chars": middle_start - char_offsets[:-1],
                "middle_chars": suffix_start - middle_start,
                **{
                    name: segments[i :: len(FIM_SEGMENTS)].cast(docs["text"].type)
                    for i, name in enumerate(FIM_SEGMENTS)
                },
            }
        )
