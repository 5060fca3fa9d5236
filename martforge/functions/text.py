"""Text predicates and transforms over raw, uncleaned text.

Names and cities arrive with mixed letter case, stray spaces and both NFC and
NFD spellings.  Matching here ignores letter case only: spaces, accents and the
Unicode form still count, and a NULL never matches.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def equals_ignoring_case(col: Column, value: str) -> Column:
    """``col`` equals ``value`` when both are lower-cased; NULL when ``col`` is NULL."""
    return F.lower(col) == F.lower(F.lit(value))


def like_ignoring_case(col: Column, pattern: str) -> Column:
    """SQL wildcard match of the whole value, letter case ignored.

    ``%`` stands for any run of characters, ``_`` for exactly one.
    """
    return col.ilike(pattern)


def position_ignoring_case(col: Column, needle: str) -> Column:
    """1-based code-point position of ``needle`` in ``col`` ignoring letter case, 0 if absent.

    Uses the case-insensitive collation rather than lower-casing the text, so the
    position refers to the text as stored even where lower-casing would change
    its length.
    """
    return F.instr(F.collate(col, "UTF8_LCASE"), needle)


def mask_span(col: Column, pos: int, length: int, mask: str) -> Column:
    """Replace code points ``pos`` .. ``pos + length - 1`` of ``col`` with ``mask``.

    Text shorter than ``pos`` is returned unchanged; text ending inside the span
    has everything from ``pos`` replaced.  (A plain overlay would append the mask
    to short text instead.)  A position below 1 leaves the text unchanged, and a
    negative length replaces everything from ``pos`` on.
    """
    if pos < 1:
        return col
    if length < 0:
        return F.when(F.length(col) < pos, col).otherwise(F.concat(F.substring(col, 1, pos - 1), F.lit(mask)))
    return F.when(F.length(col) < pos, col).otherwise(F.overlay(col, F.lit(mask), pos, length))


def composed(col: Column) -> Column:
    """``col`` in composed Unicode form (NFC), in which an accented letter is one character.

    Spark has no function for it.  Plain ASCII text is composed already and passes by
    Python, which gets the rest in whole batches.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())

    plain = ~col.rlike(r"[^\x00-\x7F]")
    return F.when(plain, col).otherwise(F.arrow_udf(run, "string")(F.when(~plain, col)))


def cleaned(col: Column) -> Column:
    """``col`` without outer spaces, tabs and line breaks, in lower case and composed; NULL if nothing is left."""
    return F.nullif(composed(F.lower(F.btrim(col, F.lit(" \t\r\n")))), F.lit(""))


def label(col: Column) -> Column:
    """A brand, model or tag in lower case, without outer spaces."""
    return F.lower(F.trim(col))
