"""Word tokenization and hashing for batches of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from junctura.kernels.batches import expand_ranges

SLICE_BYTES = 1 << 20
# For kernels that allocate multiple arrays with several hashes per word.
SMALL_SLICE_BYTES = 1 << 18

# Lookup tables marking which UTF-8 byte values are part of a word.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage.

    Arrow's default allocator retains much of its freed memory, so also switch to the system allocator that NumPy uses.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries into slices of about ``max_bytes`` of ``text`` to bound memory usage."""
    release_memory()
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            split_points = (
                np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
            )
            for start, stop in zip([0, *split_points], [*split_points, batch.num_rows]):
                yield batch.slice(start, stop - start)
        release_memory()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches, for kernels that reduce row counts more effectively on larger inputs."""
    buffer: list[pa.RecordBatch] = []
    n_bytes = 0
    release_memory()
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            buffer, n_bytes = [pa.concat_batches(buffer)], 0
            yield buffer.pop()
            release_memory()
    if buffer:
        yield pa.concat_batches(buffer)
        release_memory()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def salt(seeds: np.ndarray) -> np.ndarray:
    """Derive a deterministic 64-bit salt from each small integer."""
    return mix64((seeds + 1).astype(np.uint64) * _HASH_MULTIPLIER)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_hashes_by_run(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the hashes in each run, modulo 2**64."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])[offsets])


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word n-gram starting at each position, zero-padding past the end of the array."""
    combined = np.zeros_like(word_hashes)
    for offset, multiplier in enumerate(
        salt(np.arange(min(width, len(word_hashes)))) | np.uint64(1)
    ):
        combined[: len(word_hashes) - offset] += word_hashes[offset:] * multiplier
    return mix64(combined)


class TokenizedTexts:
    """A text column tokenized into a flat sequence of words. The words of text ``i`` start at index ``bounds[i]``."""

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes, fold_case: bool
    ) -> None:
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *text_bytes, b" " * 8])
        self._bytes = joined.lower() if fold_case else joined
        word_boundaries = (
            np.flatnonzero(
                np.diff(np.frombuffer(joined.translate(word_byte_table), dtype=bool))
            )
            + 1
        )
        self._starts = word_boundaries[::2].copy()
        self.lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in text_bytes])
        )
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def eight_bytes(
        self, word_idx: np.ndarray, offset: np.ndarray | int, n_bytes: np.ndarray | int
    ) -> np.ndarray:
        """Read ``n_bytes`` bytes (at most eight) at ``offset`` within each given word as a uint64."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        return (
            uint64_view[self._starts[word_idx] + offset]
            & _BYTE_PREFIX_MASKS[np.clip(n_bytes, 0, 8)]
        )

    def hashes(self) -> np.ndarray:
        word_hashes = mix64(
            self.eight_bytes(np.arange(len(self.lengths)), 0, self.lengths)
            + salt(self.lengths)
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        long_idx, chunk_idx = expand_ranges(
            np.ones_like(long_words), n_extra_chunks + 1
        )
        chunks = self.eight_bytes(
            long_words[long_idx],
            8 * chunk_idx,
            self.lengths[long_words[long_idx]] - 8 * chunk_idx,
        )
        word_hashes[long_words] += sum_hashes_by_run(
            mix64(chunks - salt(chunk_idx)), lengths_to_offsets(n_extra_chunks)
        )
        return word_hashes
