"""Words, lines and hashes of whole Arrow string columns, found on their UTF-8 bytes.

Python tasks get texts as Arrow batches. The functions here treat the bytes of many texts as
one array, so that the work per word is a few array operations. Nothing is cut: a text
longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small blocks keep the arrays of 64-bit numbers made from them within a few megabytes.
BLOCK_BYTES = 1 << 18

# White space between words: \x20 and \x09-\x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of about ``size`` bytes: number of the first text, bytes, and where each text starts and ends.

    Null counts as the empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and for each text the number of words before it."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    heads = offsets[offsets < len(data)]
    before = np.concatenate(([False], inside[:-1]))
    before[heads] = False
    after = np.concatenate((inside[1:], [False]))
    after[heads[heads > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def find_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where the \\n-split lines start and end, and for each text the number of lines before it."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((offsets[1:], breaks)), kind="stable")
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    return starts, ends, np.concatenate(([0], np.cumsum(counts)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_tables.get("power", ())) < n:
        for name, base in (("power", _BASE), ("inverse", _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["power"], _tables["inverse"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes: polynomial prefix sums, so the cost is that of the bytes read once."""
    power, inverse = _powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's windows of ``width`` words, and the word at which each starts.

    ``bounds``: for each text the number of words before it. With ``short``, a text of fewer
    words gives one window of all its words.
    """
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    at = np.arange(len(hashes))
    whole = at + width <= ends
    if short:
        whole |= np.repeat(counts < width, counts) & (at == np.repeat(bounds[:-1], counts))
    at, ends = at[whole], ends[whole]
    total = np.zeros(len(at), np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019 & (1 << 64) - 1 | 1
        there = at + k
        if short:
            inside = there < ends
            there[~inside] = 0
            total += np.where(inside, hashes[there] * np.uint64(factor), np.uint64(0))
        else:
            total += hashes[there] * np.uint64(factor)
    return mix(total), at
