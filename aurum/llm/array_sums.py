"""Sum one long array of counters over all tasks of a job.

Each task fills an array of its own and sends it on in compressed slices; the
slices are added up as they arrive, so no task holds more than one array.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 64


def _packed(counts: np.ndarray) -> bytes:
    """Compressed 32-bit counters, byte by byte: the upper bytes are mostly zero."""
    return zlib.compress(np.ascontiguousarray(counts.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view(np.int32)[:, 0]


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
            totals[part] = totals.get(part, 0) + _unpacked(counts).astype(np.int64)
    for part, total in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())],
                                         ["slice", "counts"])


def summed(df: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], length: int) -> np.ndarray:
    """The sum over all rows of what ``count(batch, array)`` adds to an array of ``length`` counters.

    ``length`` is a multiple of 64 and bounds what reaches the driver.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(length, np.int32)
        for batch in batches:
            count(batch, counts)
        parts = [_packed(x) for x in np.split(counts, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES)), pa.array(parts, pa.binary())], ["slice", "counts"])

    rows = (df.mapInArrow(fill, "slice long, counts binary").repartition(SLICES, "slice")
            .mapInArrow(_add, "slice long, counts binary").collect())
    out = np.zeros(length, np.int64)
    for row in rows:
        out[row.slice * length // SLICES:][:length // SLICES] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    return out
