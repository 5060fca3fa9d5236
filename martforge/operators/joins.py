"""Join operators with the semantics the analyses need, planned for scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count broadcast by :func:`sized_broadcast` by default: a
#: dimension of this many narrow rows is a few tens of megabytes.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it is counted to hold at most
    ``max_rows`` rows, otherwise ``df`` unchanged so the planner shuffles it.

    Use it for dimensions that should stay small (stores, a product
    catalogue); the count proves the bound before any executor receives a copy.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def hashed(rows: DataFrame) -> DataFrame:
    """``rows`` marked as the side of an equi-join that is hashed, partition by partition.

    The other side then streams past without being sorted, so a key that holds a
    tenth of its rows takes no memory.  Use it for sides with few rows per key,
    such as a register.
    """
    return rows.hint("shuffle_hash")


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``key`` is ``NOT IN`` the ``right_key`` values of ``right``.

    Standard SQL semantics: with an empty ``right`` every row is kept; if
    ``right`` holds a NULL key no row is kept; otherwise a row is kept when its
    key is not NULL and equals no right key.  Spark's own NULL-aware anti join
    broadcasts the whole right side; here the right side is reduced to its
    distinct keys for an ordinary anti join, plus a one-row summary (row and
    NULL counts) evaluated once as scalar subqueries.
    """
    right_key = right_key or key
    summary = right.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col(right_key).isNull()).alias("nulls"))
    right_rows = summary.select("rows").scalar()
    right_nulls = summary.select("nulls").scalar()
    keys = right.select(F.col(right_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    kept = left.join(keys, key, "left_anti")
    return kept.where((right_rows == 0) | ((right_nulls == 0) & F.col(key).isNotNull()))


def single_value_lookup(left: DataFrame, right: DataFrame, key: str,
                        columns: Sequence[str], what: str = "lookup") -> DataFrame:
    """``left`` with ``columns`` of the one ``right`` row whose ``key`` equals its own.

    NULL when no row matches.  When a key used by ``left`` matches two or more
    ``right`` rows the lookup is not single-valued and evaluating the result
    fails, like a scalar subquery returning several rows.  ``right`` is first
    reduced to one row per key (with its row count), so the join never
    multiplies and a hot key is combined map-side before any shuffle.
    """
    per_key = right.groupBy(key).agg(F.count(F.lit(1)).alias("_matches"),
                                     *[F.first(c).alias(c) for c in columns])
    joined = left.join(hashed(per_key), key, "left")
    message = F.concat(F.lit(f"{what}: more than one row for {key} = "), F.col(key).cast("string"))
    # in a filter, so that it holds whichever columns are read
    single = F.when(F.col("_matches") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return joined.where(single).select(*left.columns, *columns)


def pair_with_pinned(pinned: DataFrame, rows: DataFrame, max_pinned_rows: int = 100_000) -> DataFrame:
    """Every row of ``pinned`` beside every row of ``rows`` (pinned columns first).

    The result has |pinned| x |rows| rows by definition.  ``pinned`` is a
    filter for one key and normally holds a row or two; it is broadcast when
    counted within ``max_pinned_rows``, so each task of ``rows`` emits its pairs
    locally with no shuffle of ``rows``.  A larger pinned side falls back to a
    shuffled product.
    """
    small = sized_broadcast(pinned, max_pinned_rows)
    return small.crossJoin(rows)
