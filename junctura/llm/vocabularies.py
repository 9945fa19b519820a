"""Tokenizer file loading. The contents are broadcast to executors, so the file only needs to exist on the driver."""

from __future__ import annotations

from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(path: str | Path) -> bytes:
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()
