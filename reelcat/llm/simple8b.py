"""Simple-8b: whole numbers packed into 64-bit words, several a word.

The top four bits of a word select how many numbers it holds and in how many bits each. A number
of over 60 bits is an escape: its word holds its place in a list of such numbers. Numbers come in
blocks of BLOCK, each starting a new word, so that blocks are packed and read side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
#: By selector: numbers a word, bits a number. Selector 0 is the escape.
COUNT = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
BITS = np.array([60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
_MOST = 60
_WIDTH = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.uint8)


@dataclass
class Packed:
    words: np.ndarray
    first: np.ndarray  #: where each block's words begin, and the end
    escapes: np.ndarray


def pack(values: np.ndarray, escaped: int = 0) -> Packed:
    """Pack unsigned numbers. Their last block may be short. ``escaped`` numbers are in the list already."""
    values = values.astype(np.uint64)
    blocks = -(-len(values) // BLOCK)
    grid = np.zeros((blocks, BLOCK + _MOST), dtype=np.uint64)
    full = len(values) // BLOCK
    grid[:full, :BLOCK] = values[: full * BLOCK].reshape(full, BLOCK)
    if full < blocks:
        grid[full, : len(values) - full * BLOCK] = values[full * BLOCK :]
    if grid.max(initial=0) < len(_WIDTH):
        width = _WIDTH[grid]
    else:
        width = np.frexp(grid.astype(np.float64))[1].astype(np.uint8)  # never too small
    flat = width.ravel()
    choice, most, reach = np.zeros(len(flat), np.uint8), flat, 1
    for selector in range(1, 15):
        n = COUNT[selector]
        if n > reach:
            wider = np.full(len(flat), 255, np.uint8)
            wider[: len(flat) - n + reach] = np.maximum(most[: len(flat) - n + reach], most[n - reach :])
            most, reach = wider, n
        choice[most <= BITS[selector]] = selector
    size = np.full(blocks, BLOCK)
    size[full:] = len(values) - full * BLOCK
    at, row, found = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(row):
        place = row * (BLOCK + _MOST) + at
        found.append(place)
        at = at + COUNT[choice[place]]
        more = at < size[row]
        row, at = row[more], at[more]
    places = np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)
    selector, grid = choice[places], grid.ravel()
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(1, 15):
        mine = np.flatnonzero(selector == s)
        for k in range(COUNT[s]) if len(mine) else ():
            words[mine] |= grid[places[mine] + k] << np.uint64(k * BITS[s])
    mine = np.flatnonzero(selector == 0)
    words[mine] = np.arange(escaped, escaped + len(mine), dtype=np.uint64)
    return Packed(words, np.searchsorted(places, np.arange(blocks + 1) * (BLOCK + _MOST)), grid[places[mine]])


def unpack(words: np.ndarray, first: np.ndarray, n: int, escapes: np.ndarray) -> np.ndarray:
    """The ``n`` numbers of whole blocks, all but the last of which are full. ``first`` counts from the first word."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNT[selector]
    end = np.cumsum(count)
    before = np.concatenate([[0], end])
    block = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = before[:-1] - before[first[:-1]][block]
    out = np.zeros((max(len(first) - 1, 0), BLOCK + _MOST), dtype=np.uint64)
    flat, to = out.ravel(), block * (BLOCK + _MOST) + at
    for s in range(1, 15):
        mine = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNT[s]) if len(mine) else ():
            flat[to[mine] + k] = (words[mine] >> np.uint64(k * BITS[s])) & mask
    mine = np.flatnonzero(selector == 0)
    if len(mine):
        flat[to[mine]] = escapes[words[mine].astype(np.int64)]
    return out[:, :BLOCK].ravel()[:n]
