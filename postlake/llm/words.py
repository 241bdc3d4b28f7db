"""Words and their hashes for whole Arrow batches of text, as numpy arrays.

A word is a run of bytes other than space and the characters 0x09 to 0x0D.
Every function works on one batch slice at a time, so the memory in use
depends on the slice and on the longest single text, not on the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_ROOT = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240611)).integers(0, 2**64, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of a slice: byte bounds in ``data``; row i has the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) pieces of about ``max_bytes`` of text each; NULL becomes empty text."""
    row = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.fill_null("")
        ends = text_bytes(chunk)[1][1:]
        at = 0
        while at < len(chunk):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield row + at, chunk.slice(at, to - at)
            at = to
        row += len(chunk)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and each row's bounds in them (rows + 1 offsets)."""
    _, offsets, values = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, dtype=np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array) -> Words:
    """The words of every row."""
    data, bounds = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word never runs on into the next row
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start_at = np.flatnonzero(starts)
    return Words(data, start_at, np.flatnonzero(ends) + 1, np.searchsorted(start_at, bounds))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the root and of its inverse, modulo 2**64."""
    out = []
    for base in (_ROOT, pow(_ROOT, -1, 2**64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[:1] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of ``values[start:end]`` for every range, from one prefix sum."""
    size = 1 << max(12, int(len(values)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return _range_hashes(_BYTE_VALUES[words.data], words.starts, words.ends)


def window_starts(words: Words, length: int) -> np.ndarray:
    """Indexes of the words at which a window of ``length`` words of one row starts."""
    last = np.repeat(words.first[1:], np.diff(words.first))  # one past the last word of each word's row
    return np.flatnonzero(np.arange(len(words.starts)) + length <= last)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of the windows of ``length`` words that start at ``starts``."""
    return _range_hashes(hashes, starts, starts + length)


def joined_words(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the kept words, each followed by one space; each kept word's end (before its space); row bounds.

    Row i has the bytes ``bounds[i]:bounds[i + 1]``, its last space included.
    """
    starts, sizes, before = words.starts, words.ends - words.starts + 1, words.first
    if keep is not None:
        starts, sizes = starts[keep], sizes[keep]
        before = np.concatenate(([0], np.cumsum(keep)))[words.first]
    ends = np.cumsum(sizes)
    source = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
    out = np.append(words.data, np.uint8(0))[source]
    out[ends - 1] = 0x20
    return out, ends - 1, np.concatenate(([0], ends))[before]
