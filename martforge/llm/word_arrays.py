"""Whole columns of text as NumPy arrays of word hashes.

Arrow hands a task its texts as one byte buffer.  The helpers here find and
hash every word of such a buffer with array operations, so that no Python code
runs per word, and work through it in pieces of half a megabyte, so that memory
does not grow with the size of a batch.  A single text longer than a piece is
taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time.
PIECE_BYTES = 1 << 19

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, _U), np.ones(1, _U))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def seeds(n: int, family: int = 0) -> np.ndarray:
    """``n`` fixed 64-bit seeds; another ``family`` gives unrelated ones."""
    return mix(np.arange(1, n + 1, dtype=_U) * _U(_BASE) + _U(family * 0x632BE59B))


#: A random 64-bit value for every byte, so that equal sums need equal words.
_BYTE_VALUES = seeds(256, family=7)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, _U), np.full(size - 1, b, _U)]))
                        for b in (_BASE, _INVERSE))
    return _powers


def byte_table(separators: str) -> np.ndarray:
    """A table that marks which bytes are part of words, given the ASCII separators."""
    table = np.ones(256, bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Words are runs of anything but ASCII white space.
NON_SPACE = byte_table(" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and any character outside ASCII.
ALPHANUMERIC = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, row offsets) of about ``limit`` bytes.

    A null text has no bytes.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """The words of several texts: hash, place in the bytes, and the range of words of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(raw: np.ndarray, offsets: np.ndarray, part_of_word: np.ndarray = NON_SPACE,
               lower: bool = True) -> Words:
    """Find and hash the words of texts that lie end to end in ``raw``.

    With ``lower``, A-Z are folded to a-z first; other letters keep their case.
    """
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = part_of_word[raw]
    change = inside[1:] != inside[:-1]
    # a text border inside a run of word bytes ends one word and starts another
    joined = np.unique(offsets[1:-1])
    joined = joined[inside[joined] & inside[joined + 1]]
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    if len(joined):
        starts, ends = np.sort(np.concatenate([starts, joined])), np.sort(np.concatenate([ends, joined]))
    power, inverse = power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, _U)
    np.cumsum(_BYTE_VALUES[_LOWER[raw] if lower else raw] * power[:len(raw)], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends,
                 np.searchsorted(starts, offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the range of runs of each text.

    A text with fewer words, but at least one, has its whole word sequence as one run.
    """
    h, counts = words.hashes, np.diff(words.bounds)
    factors = seeds(width, family=11) | _U(1)
    n = max(0, len(h) - width + 1)
    runs = np.zeros(n, _U)
    for k in range(width):
        runs += h[k:k + n] * factors[k]
    runs = mix(runs)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    place = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], per_text)
    out = runs[np.minimum(place, max(n - 1, 0))] if n else np.zeros(bounds[-1], _U)
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = h[words.bounds[row]:words.bounds[row + 1]]
        out[bounds[row]] = mix((own * factors[:len(own)]).sum(dtype=_U, keepdims=True) + _U(len(own)))[0]
    return out, bounds


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[start:end]``; equal runs have equal hashes wherever they stand."""
    power, inverse = power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values of a small array."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
