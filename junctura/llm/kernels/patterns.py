"""Prefilter documents so that each span detector runs only on those it could match."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def prefilter_documents(
    texts: pa.Array, detectors: Sequence[tuple[str, Callable]]
) -> Iterator[tuple[int, str, list[Callable]]]:
    """Yield the row index, text and applicable detectors (in input order) of each document that matches a hint.

    A hint is an RE2 pattern that must match any text in which its detector finds a span. Arrow evaluates it in
    linear time, so most texts are never converted to Python strings.
    """
    detectors_by_row = defaultdict(list)
    for hint, detector in detectors:
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, hint).to_numpy(zero_copy_only=False)
        ).tolist():
            detectors_by_row[row].append(detector)
    for row, doc_detectors in detectors_by_row.items():
        yield row, texts[row].as_py(), doc_detectors
