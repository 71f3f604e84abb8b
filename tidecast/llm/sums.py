"""Sums of large vectors over all partitions, slice by slice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def as_slices(sums: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """One partition's vector as rows (slice, sums) of ``width`` numbers, without zero slices."""
    for k in range(0, len(sums), width):
        part = sums[k:k + width].astype(np.float32)
        if part.any():
            yield pa.record_batch([pa.array([k // width], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["slice", "sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, part in zip(*(c.to_pylist() for c in batch.columns)):
            held[k] = held.get(k, 0) + np.frombuffer(part, np.float32).astype(np.float64)
    for k, part in held.items():
        yield pa.record_batch([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["slice", "sums"])


def summed(parts: DataFrame, size: int, width: int) -> np.ndarray:
    """The total of all partitions' vectors of ``size`` numbers."""
    out = np.zeros(size)
    for row in parts.repartition(-(-size // width), "slice").mapInArrow(_add, "slice int, sums binary").collect():
        part = np.frombuffer(row.sums)
        out[row.slice * width:row.slice * width + len(part)] = part
    return out
