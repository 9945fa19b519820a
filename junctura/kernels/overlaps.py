"""Compute pairwise polygon overlap areas, aggregated over batches of faces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATRIX_BLOCK_SIZE = 1024


def shared_areas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of face ``area`` for each pair ``shape_p <= shape_q`` of the ``shapes`` covering a face.

    Neighbouring faces have nearly the same shapes, so one matrix product pre-aggregates them into one row per pair.
    """
    for batch in batches:
        pending = [
            batch[start : start + MATRIX_BLOCK_SIZE]
            for start in range(0, len(batch), MATRIX_BLOCK_SIZE)
        ]
        while pending:
            faces = pending.pop()
            shapes = pc.unique(faces["shapes"].flatten()).sort()
            if len(shapes) > MATRIX_BLOCK_SIZE and len(faces) > 1:
                pending += [faces[: len(faces) // 2], faces[len(faces) // 2 :]]
                continue
            incidence = np.zeros((len(faces), len(shapes)))
            face_idx = np.repeat(
                np.arange(len(faces)), faces["shapes"].value_lengths().to_numpy()
            )
            incidence[
                face_idx,
                pc.index_in(faces["shapes"].flatten(), value_set=shapes).to_numpy(),
            ] = 1
            areas = np.triu((incidence.T * faces["area"].to_numpy()) @ incidence)
            p, q = np.nonzero(areas)
            yield pa.record_batch(
                {
                    "shape_p": shapes.take(p),
                    "shape_q": shapes.take(q),
                    "area": areas[p, q],
                }
            )
