"""Words of whole texts as NumPy arrays: byte spans and 64-bit hashes, for a column at a time.

Both word classes used here are defined on ASCII characters only, so they can be decided
byte by byte in UTF-8: every byte of a non-ASCII character is a word byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about this many bytes, so that work arrays stay small.
GROUP_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that end a word: white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.full(n, base, dtype=np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, 2 * GROUP_BYTES), _powers(_BASE_INVERSE, 2 * GROUP_BYTES)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each; long texts get their own."""
    return (_up, _down) if n <= len(_up) else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))


@dataclass
class Words:
    """Words of some texts, in order. Those of text i are at first[i]:first[i + 1]."""

    rows: slice  #: the texts' places in the column
    data: np.ndarray  #: the texts' bytes, A-Z lower-cased
    offsets: np.ndarray  #: where each text's bytes begin, and the end
    first: np.ndarray
    start: np.ndarray  #: byte offsets into data
    end: np.ndarray
    hash: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def column(self, which: np.ndarray) -> pa.Array:
        """The words with these numbers as an Arrow column; they must be whole characters."""
        size = self.end[which] - self.start[which]
        edges = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(edges[-1]) + np.repeat(self.start[which] - edges[:-1], size)
        return pa.StringArray.from_buffers(len(which), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(self.data[at]))

    def texts(self, which: np.ndarray) -> list[str]:
        """The words with these numbers. None holds a line break, so all are decoded at once."""
        size = self.end[which] - self.start[which] + 1
        last = np.cumsum(size)
        at = np.arange(last[-1] if len(last) else 0) + np.repeat(self.start[which] - last + size, size)
        out = np.append(self.data, np.uint8(10))[at]
        out[last - 1] = 10
        return out.tobytes().decode("utf-8", "replace").split("\n")[:-1]


def text_groups(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of consecutive texts; null counts as empty. A longer text makes a group of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + GROUP_BYTES, side="right")))
        group = column.slice(i, j - i).cast(pa.large_string()).fill_null("")
        _, offsets, data = group.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[group.offset : group.offset + len(group) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
        yield slice(i, j), data[offsets[0] : offsets[-1]], offsets - offsets[0]
        i = j


def words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, cuts: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[Words]:
    """The words of a column of texts, group by group. A-Z count as a-z; nothing else is changed.

    ``cuts`` gives offsets into the lower-cased bytes at which words are cut in two.
    """
    for rows, data, offsets in text_groups(column):
        data = _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~separators[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        if cuts:
            edge[cuts(data)] = True
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        up, down = powers(len(data) + 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
        yield Words(rows, data, offsets, np.searchsorted(start, offsets), start, end, mix((total[end] - total[start]) * down[start]))


def windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words, and where each text's begin (one more entry than texts).

    A text of fewer words, but not none, has one window: all its words.
    """
    count = np.diff(w.first)
    sizes = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(w.first[:-1] - first[:-1], sizes)
    length = np.repeat(np.minimum(count, n), sizes)
    out = length.astype(np.uint64)
    short = length.min(initial=n) < n
    for k in range(n):
        step = out * np.uint64(_BASE) + w.hash[np.minimum(at + k, len(w.hash) - 1)] if len(at) else out
        out = np.where(k < length, step, out) if short else step
    return mix(out), first


def slices(batch: pa.RecordBatch, size: int, text: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts in column ``text`` have about ``size`` bytes in each slice, or are one longer text."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
