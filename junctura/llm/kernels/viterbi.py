"""SentencePiece encoding (using a streaming Viterbi search) and decoding."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from sentencepiece import SentencePieceProcessor

from junctura.llm.kernels.text import lengths_to_offsets, split_batches

SPACE_MARKER = "▁"
# Per-worker cache limits: the number of strings and the number of transitions between windows.
MEMO_ENTRIES, MEMO_STEPS = 300_000, 1_500_000
# Maximum segment length for vectorized encoding. Transitions from longer windows are not cached.
SHORT_SEGMENT_CHARS = 48
# Subtracted from a unigram model's lowest score to score an unknown character.
UNKNOWN_PENALTY = 10.0
IDS_PER_STEP = 1 << 20
# Marks the end of a segment in an array of code points.
_END_SENTINEL = 0x110000

# Field numbers and enum values in the model protobuf.
_PIECES, _TRAINER, _NORMALIZER, _PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX, _TRIMS = (
    1,
    2,
    3,
    3,
    3,
    3,
    4,
)
_NORMAL, _USER_DEFINED, _UNUSED, _UNIGRAM, _BPE = 1, 4, 5, 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


class _BoundedCache(dict):
    """A memoization cache for a single-argument function that is cleared when full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        return self.setdefault(key, self._function(key))


class _IdEncoder(dict):
    """Assigns sequential IDs to values on first lookup. ``listed`` holds the values in ID order."""

    def __init__(self) -> None:
        self.listed: list = []

    def __missing__(self, value) -> int:
        self.listed.append(value)
        return self.setdefault(value, len(self))


class _VectorizedViterbi:
    """Encodes many short segments in lockstep, advancing each by one character per iteration.

    The window fully determines the search state, so each transition from (window, character) to
    (committed token IDs, remaining window) is computed once and cached.
    """

    def __init__(
        self, commit: Callable[[str], tuple[bytes, str]], finish: Callable[[str], bytes]
    ) -> None:
        self._commit, self._finish = commit, finish
        self._forget()

    def _forget(self) -> None:
        self._windows, self._outputs = _IdEncoder(), _IdEncoder()
        self._keys, self._steps = np.array([np.iinfo(np.int64).max]), np.array([0])

    def _step(self, key: int) -> int:
        window = self._windows.listed[key >> 32]
        code_point = key & 0xFFFFFFFF
        ids, rest = (
            (self._finish(window), "")
            if code_point == _END_SENTINEL
            else self._commit(window + chr(code_point))
        )
        return self._windows[rest] << 32 | self._outputs[ids]

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        missing_keys = unique_keys[
            self._keys[np.searchsorted(self._keys, unique_keys)] != unique_keys
        ]
        if len(missing_keys):
            insert_idx = np.searchsorted(self._keys, missing_keys)
            self._keys = np.insert(self._keys, insert_idx, missing_keys)
            self._steps = np.insert(
                self._steps,
                insert_idx,
                [self._step(key) for key in missing_keys.tolist()],
            )
        return self._steps[np.searchsorted(self._keys, unique_keys)][inverse]

    def read(self, segments: pa.Array) -> pa.ListArray:
        if (
            len(self._windows) + len(self._outputs) > MEMO_ENTRIES
            or len(self._keys) > MEMO_STEPS
        ):
            self._forget()
        ends = np.cumsum(pc.utf8_length(segments).to_numpy())
        code_points = np.insert(
            np.frombuffer("".join(segments.to_pylist()).encode("utf-32-le"), "<i4"),
            ends,
            _END_SENTINEL,
        )
        segment_offsets = np.append(0, ends) + np.arange(len(ends) + 1)
        pos = segment_offsets[:-1]
        window_ids = self._windows[""]
        output_ids = np.zeros(len(code_points), dtype=np.int32)
        while len(pos):
            transitions = self._look_up(
                window_ids << 32 | code_points[pos].astype(np.int64)
            )
            is_active = code_points[pos] != _END_SENTINEL
            output_ids[pos] = transitions & 0xFFFFFFFF
            pos = pos[is_active] + 1
            window_ids = transitions[is_active] >> 32
        _, byte_offsets, content = (
            pa.array(self._outputs.listed, pa.binary()).take(output_ids).buffers()
        )
        id_offsets = np.frombuffer(byte_offsets, np.int32)[segment_offsets] // 4
        return pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(content, np.int32, id_offsets[-1])
        )


class SentencePieceCodec:
    """A unigram or BPE codec. SentencePiece loads the model and normalizes text; segmentation is implemented here.

    Each position has a backpointer to the start of the last piece on its best path. A unigram path's score is the sum
    of its piece scores. A BPE path is valid only if re-merging the characters of every adjacent pair of pieces
    reproduces that pair. Exactly one path qualifies: the result of merging the whole text (Berglund and van der Merwe,
    "Formalizing BPE Tokenization", 2023). Token IDs are passed internally as 32-bit integers packed into bytes.
    """

    def __init__(self, model: bytes) -> None:
        specs = dict(_fields(model))
        types = [
            dict(_fields(piece)).get(_PIECE_TYPE, _NORMAL)
            for field, piece in _fields(model)
            if field == _PIECES
        ]
        model_type = dict(_fields(specs.get(_TRAINER, b""))).get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(types):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        normalizer = dict(_fields(specs.get(_NORMALIZER, b"")))
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(piece_id) for piece_id in range(len(types))]
        packed_ids = {
            piece: np.int32(piece_id).tobytes() for piece_id, piece in enumerate(pieces)
        }

        self._normalize = processor.normalize
        self._scores = {
            pieces[i]: processor.get_score(i)
            for i, piece_type in enumerate(types)
            if piece_type == _NORMAL
        }
        self._ids = {piece: packed_ids[piece] for piece in self._scores}
        self._byte_ids = [
            packed_ids[piece]
            for piece_id, piece in enumerate(pieces)
            if processor.is_byte(piece_id)
        ]
        self._unknown_id = processor.unk_id()
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._unfinished = {
            piece[:n] for piece in self._scores for n in range(len(piece))
        }
        self._gain = self._bpe_gain if model_type == _BPE else self._unigram_gain
        self._last_lengths = _BoundedCache(self._last_length)
        self._commits, self._lanes = _BoundedCache(self._commit), _VectorizedViterbi(
            self._commit, self._finish
        )
        # All paths converge between two bytes that are never adjacent within a piece or character, regardless of context.
        self._separates = np.ones((256, 256), dtype=bool)
        self._separates[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            self._separates[byte_pair] = False

        def get_surface_form(piece_id: int) -> bytes:
            if processor.is_byte(piece_id):
                return bytes.fromhex(pieces[piece_id][3:5])
            text = (
                pieces[piece_id].replace(SPACE_MARKER, " ")
                if types[piece_id] == _NORMAL
                else processor.decode([piece_id])
            )
            return text.encode()

        self._surfaces = pa.array(
            map(get_surface_form, range(len(pieces))), pa.binary()
        )
        strip_leading_space = bool(
            normalizer.get(_DUMMY_PREFIX, 1) or normalizer.get(_TRIMS, 1)
        )
        self._has_dummy_space = np.array(
            [strip_leading_space and piece.startswith(SPACE_MARKER) for piece in pieces]
        )

    def _unigram_gain(self, prev_piece: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _bpe_gain(self, prev_piece: str, piece: str) -> float:
        return (
            0.0 if self._last_lengths[prev_piece + piece] == len(piece) else -math.inf
        )

    def _last_length(self, text: str) -> int:
        """Apply BPE merges to a short text and return the length of the last piece."""
        symbols, get_score = list(text), self._scores.get
        while len(symbols) > 1:
            merge_scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            merge_idx = merge_scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return len(symbols[-1])

    def _search(self, window: str) -> tuple[list[int], list[int]]:
        """Return backpointers and the start positions of extendable pieces. ``window`` must start at a piece boundary."""
        backpointers, path_scores, active_starts = [0], [0.0], [0]
        for end in range(1, len(window) + 1):
            best_start, best_score = end - 1, -math.inf
            for start in active_starts:
                piece = window[start:end]
                if piece in self._scores or start == end - 1:
                    score = path_scores[start] + self._gain(
                        window[backpointers[start] : start], piece
                    )
                    if score > best_score:
                        best_start, best_score = start, score
            backpointers.append(best_start)
            path_scores.append(best_score)
            active_starts = [
                start
                for start in active_starts
                if window[start:end] in self._unfinished
            ] + [end]
        return backpointers, active_starts

    def _path_ids(self, window: str, backpointers: list[int], end: int) -> bytes:
        ids = []
        while end:
            piece = window[backpointers[end] : end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.append(b"".join(self._byte_ids[byte] for byte in piece.encode()))
            else:
                ids.append(np.int32(self._unknown_id).tobytes())
            end = backpointers[end]
        return b"".join(reversed(ids))

    def _commit(self, window: str) -> tuple[bytes, str]:
        """Return the token IDs up to the last boundary shared by all active paths, and the remaining window."""
        backpointers, active_starts = self._search(window)
        frontier = set(active_starts)
        while len(frontier) > 1:
            frontier.remove(last := max(frontier))
            frontier.add(backpointers[last])
        boundary = frontier.pop()
        return self._path_ids(window, backpointers, boundary), window[boundary:]

    def _finish(self, window: str) -> bytes:
        return self._path_ids(window, self._search(window)[0], len(window))

    def _stream(self, segment: str) -> np.ndarray:
        """Encode a single segment of any length into token IDs."""
        ids, window, backoff_length = [], "", 0
        for character in segment:
            window += character
            if len(window) > backoff_length:
                committed, window = (
                    self._commit(window) if backoff_length else self._commits[window]
                )
                ids.append(committed)
                # Tied paths may not converge within a run of one character; exponential backoff keeps the cost linear.
                backoff_length = (
                    2 * len(window) if len(window) > SHORT_SEGMENT_CHARS else 0
                )
        return np.frombuffer(b"".join([*ids, self._finish(window)]), dtype=np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts where paths are guaranteed to converge, and encode each distinct segment once."""
        normalized = [self._normalize(text).encode() for text in texts.to_pylist()]
        content = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, normalized)))
        is_boundary = np.zeros(len(content) + 1, dtype=bool)
        is_boundary[1:-1] = self._separates[content[:-1], content[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        segments = segments.dictionary_encode()

        is_long = pc.utf8_length(segments.dictionary).to_numpy() > SHORT_SEGMENT_CHARS
        short_ids = self._lanes.read(segments.dictionary.filter(~is_long))
        long_ids = pa.array(
            map(self._stream, segments.dictionary.filter(is_long).to_pylist()),
            short_ids.type,
        )
        concat_idx = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        encoded = pa.concat_arrays([short_ids, long_ids]).take(
            concat_idx[segments.indices.to_numpy()]
        )
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        if not self._byte_ids:
            # Collapse consecutive unknown characters into a single unknown piece.
            duplicate_idx = (
                np.flatnonzero(
                    (ids[1:] == self._unknown_id) & (ids[:-1] == self._unknown_id)
                )
                + 1
            )
            duplicate_idx = np.setdiff1d(duplicate_idx, offsets)
            ids = np.delete(ids, duplicate_idx)
            offsets = offsets - np.searchsorted(duplicate_idx, offsets)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        surface_forms = self._surfaces.take(ids)
        piece_offsets = lengths_to_offsets(pc.binary_length(surface_forms).to_numpy())
        text_offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty_idx = (
            np.searchsorted(piece_offsets, text_offsets[:-1], side="right") - 1
        )
        starts = (
            text_offsets[:-1]
            + self._has_dummy_space[
                np.append(ids, self._unknown_id)[first_nonempty_idx]
            ]
        )
        content = memoryview(surface_forms.buffers()[2] or b"")
        return pa.array(
            [
                _decode_utf8(content[start:stop])
                for start, stop in zip(starts, text_offsets[1:])
            ],
            pa.string(),
        )


def _decode_utf8(content: memoryview) -> str:
    try:
        return str(content, "utf-8")
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]", "\ufffd", str(content, "utf-8", "surrogateescape")
        )


def _get_cached_codec(shared: Broadcast) -> SentencePieceCodec:
    """Return the codec, storing it on the broadcast value so a worker reuses it and its caches across tasks."""
    if "codec" not in shared.value:
        shared.value["codec"] = SentencePieceCodec(shared.value["model"])
    return shared.value["codec"]


def encode_texts(
    shared: Broadcast, verify: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        codec = _get_cached_codec(shared)
        ids = codec.encode(docs["text"])
        result = pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": ids.value_lengths().cast("int64"),
                "ids": ids,
            }
        )
        yield (
            result.append_column(
                "round_trip", pc.equal(codec.decode(ids), docs["text"])
            )
            if verify
            else result
        )


def decode_ids(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = max(
            1, len(batch) * IDS_PER_STEP // max(1, len(batch["ids"].flatten()))
        )
        for start in range(0, len(batch), rows_per_slice):
            rows = batch.slice(start, rows_per_slice)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text": _get_cached_codec(shared).decode(rows["ids"]),
                }
            )
