"""Sums of large arrays over the tasks of a job."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENTS = "segment int, content binary"


def segments(array: np.ndarray, size: int) -> pa.RecordBatch:
    """A task's array as rows of ``size`` numbers; the last may be shorter."""
    flat = array.ravel()
    parts = [flat[i : i + size].tobytes() for i in range(0, len(flat), size)]
    return pa.RecordBatch.from_pydict({"segment": pa.array(range(len(parts)), pa.int32()), "content": parts})


def summed(parts: DataFrame, kind: type, length: int, size: int) -> np.ndarray:
    """Add up arrays of ``length`` numbers that tasks have given as ``segments``.

    Each segment is added in one place as its rows arrive.  The driver gets the one sum, whose
    length doesn't depend on the data.
    """
    wide = np.float64 if np.issubdtype(kind, np.floating) else np.int64

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, content in zip(batch["segment"], batch["content"], strict=True):
                sums[segment] = sums.get(segment, 0) + np.frombuffer(content, dtype=kind).astype(wide)
        if sums:
            yield pd.DataFrame({"segment": list(sums), "content": [x.tobytes() for x in sums.values()]})

    total = np.zeros(length, dtype=wide)
    for row in parts.repartition("segment").mapInPandas(add, SEGMENTS).collect():
        values = np.frombuffer(row["content"], dtype=wide)
        total[row["segment"] * size : row["segment"] * size + len(values)] = values
    return total
