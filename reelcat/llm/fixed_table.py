"""Counts over all rows in a table of fixed size, summed across tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 1 << 14
_PARTS = "chunk int, counts binary"


def _batch(parts: dict[int, bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(list(parts.values()), pa.binary())], ["chunk", "counts"])


def summed(rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> np.ndarray:
    """What ``count(batch, table)`` adds up to over all batches. ``size`` is a multiple of CHUNK.

    Each task sends its own table once, compressed; the driver gets one table in all.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, dtype=np.uint32)
        for batch in batches:
            count(batch, table)
        yield _batch({i: zlib.compress(p.tobytes(), 1) for i, p in enumerate(table.reshape(-1, CHUNK)) if p.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                more = np.frombuffer(zlib.decompress(part.as_py()), dtype=np.uint32)
                total[i] = total[i] + more if i in total else more.astype(np.uint64)
        yield _batch({i: zlib.compress(t.tobytes(), 1) for i, t in total.items()})

    out = np.zeros((size // CHUNK, CHUNK), dtype=np.uint64)
    for i, part in rows.mapInArrow(tally, _PARTS).repartition("chunk").mapInArrow(add, _PARTS).toLocalIterator():
        out[i] = np.frombuffer(zlib.decompress(part), dtype=np.uint64)
    return out.reshape(-1)
