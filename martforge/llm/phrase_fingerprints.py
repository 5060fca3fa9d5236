"""Document fingerprints from Lempel-Ziv phrases.

A compressor of the Lempel-Ziv family (LZ78) cuts a text into phrases, each the
shortest run of words that it hasn't met before.  Texts with much in common compress
each other well because they share phrases.  The fingerprint keeps the smallest hashes
of a text's set of phrases, so that two fingerprints tell how much of the sets is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.llm.word_arrays import find_words, mix, pieces, run_hashes

#: Bins of the hash range, of which each keeps its smallest hash as four hexadecimal digits.
BIN_BITS, DIGITS = 7, 4
BINS = 1 << BIN_BITS

_U = np.uint64
_NONE = np.iinfo(_U).max


def phrase_starts(words: list[int]) -> list[int]:
    """Where the phrases start that LZ78 cuts a row of word hashes into; the last one may be a repeat."""
    known: set[int] = set()
    starts, phrase = [0], 0
    for place, word in enumerate(words, 1):
        phrase = (phrase * 1_000_003 ^ word) & 0xFFFF_FFFF_FFFF_FFFF
        if phrase not in known:
            known.add(phrase)
            starts.append(place)
            phrase = 0
    return starts[:-1] if starts[-1] == len(words) else starts


def minimum_hashes(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The smallest hash in each bin, one row for each text.

    An empty bin copies one that isn't; which one is the same for all texts that have
    the same bins empty.  A text without phrases has the same value everywhere.
    """
    smallest = np.full(n_rows * BINS, _NONE, _U)
    np.minimum.at(smallest, rows * BINS + (hashes >> _U(64 - BIN_BITS)).astype(np.int64), mix(hashes) >> _U(1))
    full = smallest != _NONE
    result = smallest.copy()
    empty = np.flatnonzero(~full & np.repeat(full.reshape(n_rows, BINS).any(axis=1), BINS))
    turn = 0
    while len(empty):
        turn += 1
        source = empty - empty % BINS + (mix((empty % BINS).astype(_U) + _U(turn << 20)) >> _U(64 - BIN_BITS)).astype(np.int64)
        met = full[source]
        result[empty[met]] = mix(smallest[source[met]] + _U(turn))
        empty = empty[~met]
    return result.reshape(n_rows, BINS)


def fingerprints(texts: pa.Array) -> Iterator[str]:
    """The fingerprint of each text: 128 minimum hashes in hexadecimal digits."""
    for _, raw, offsets in pieces(texts):
        words = find_words(raw, offsets, lower=False)
        codes = words.hashes.tolist()
        starts = [np.array(phrase_starts(codes[a:b]), np.int64) + a
                  for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)]
        rows = np.repeat(np.arange(len(starts)), [len(own) for own in starts])
        places = np.concatenate(starts)
        hashes = run_hashes(words.hashes, places, np.append(places[1:], len(codes)))
        smallest = minimum_hashes(hashes, rows, len(starts))
        for row in (mix(smallest) >> _U(48)).astype(">u2"):
            yield row.tobytes().hex()


def phrase_fingerprint(text: Column) -> Column:
    """The fingerprint of a text column.

    Equal texts have equal fingerprints.  Words are runs of anything but ASCII white
    space, in their own case.  Texts without words, null ones included, all have the
    same fingerprint.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(fingerprints(texts), pa.string())

    return F.arrow_udf(run, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """The share (0 to 1) of equal minimum hashes in two fingerprints, an estimate of the phrases in common."""
    places = F.sequence(F.lit(0), F.lit(BINS - 1))
    same = F.filter(places, lambda i: F.substring(one, i * DIGITS + 1, F.lit(DIGITS))
                    == F.substring(other, i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(BINS))
