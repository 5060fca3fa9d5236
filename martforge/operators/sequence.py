"""Ordered running aggregates over a whole table, or per key, that never put
the whole table or one hot key into a single task.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves every row to one
partition, and ``PARTITION BY key`` moves every row of a key to one task; both
break when a table holds billions of rows or one member (a walk-in card, a fleet
buyer) holds a third of them.  :func:`running_aggregates` instead

1. tags every row with a unique tie-breaker, so the order is total and even
   identical copies of a row can land in different tasks;
2. range-partitions on (key, order, tie-breaker): Spark samples the sort keys
   and cuts ranges of equal size, splitting hot keys across tasks;
3. computes local running values inside each (range, key) group with an
   ordinary window, and freezes the result (a Parquet table in the checkpoint
   folder) so the range assignment stays fixed for the second pass and
   survives lost executors;
4. totals each (range, key) group and turns those totals into offsets with a
   window over the ranges of each key.  Only the first key of a range can
   have rows in earlier ranges, so at most one offset row per range is
   non-empty;
5. broadcasts those offsets (bounded by the number of ranges) back onto the
   frozen rows and combines them with the local values - the large side is
   never shuffled again.

Every measure is one of ``sum``, ``count``, ``max`` or ``min``; the frame is
``ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW``.  Aggregate equal sort
keys first to get ``RANGE`` (peer) semantics.

:func:`position_in_order` over a whole table needs no window at all: each
range is sorted in place and numbered, so it costs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.sources.storage import freeze

_KEY = "_seq_key"
_TIE = "_seq_tie"
_RANGE = "_seq_range"

_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
# How the totals of earlier groups fold into an offset.
_FOLD = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _sort_column(spec: Column | str) -> Column:
    return F.col(spec).asc_nulls_first() if isinstance(spec, str) else spec


def _combine(kind: str, local: Column, offset: Column) -> Column:
    if kind == "count":
        return local + F.coalesce(offset, F.lit(0))
    if kind == "sum":
        return F.when(offset.isNull(), local).when(local.isNull(), offset).otherwise(local + offset)
    if kind == "max":
        return F.greatest(local, offset)
    return F.least(local, offset)


def running_aggregates(df: DataFrame, order_by: Sequence[Column | str],
                       measures: Mapping[str, tuple[str, Column]],
                       partition_by: Sequence[str] = (),
                       buckets: int | None = None) -> DataFrame:
    """Add one running aggregate column per measure to ``df``.

    ``order_by`` holds sort columns (a plain name sorts ascending, NULLs first);
    ``measures`` maps an output name to ``(kind, expression)``; ``partition_by``
    names the key columns whose rows are aggregated separately (NULL is a key
    of its own).  Rows with equal sort keys follow each other in an arbitrary
    but fixed order.  ``buckets`` is the number of ranges (default: the
    session's shuffle partitions).
    """
    spark = df.sparkSession
    n_ranges = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [_sort_column(c) for c in order_by]
    key = F.struct(*[F.col(c) for c in partition_by]) if partition_by else F.lit(0)
    inputs = {name: expr for name, (_, expr) in measures.items()}

    tagged = df.select("*", key.alias(_KEY), F.monotonically_increasing_id().alias(_TIE),
                       *[expr.alias(f"_in_{name}") for name, expr in inputs.items()])
    range_order = [F.col(c).asc_nulls_first() for c in partition_by] + sort_cols + [F.col(_TIE).asc()]
    ranged = tagged.repartitionByRange(n_ranges, *range_order).withColumn(_RANGE, F.spark_partition_id())

    in_group = (Window.partitionBy(_RANGE, _KEY).orderBy(*sort_cols, F.col(_TIE).asc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select(*[F.col(c) for c in df.columns], _KEY, _RANGE,
                          *[F.col(f"_in_{name}") for name in inputs],
                          *[_LOCAL[kind](F.col(f"_in_{name}")).over(in_group).alias(f"_loc_{name}")
                            for name, (kind, _) in measures.items()])
    local = freeze(local, "running")

    totals = local.groupBy(_RANGE, _KEY).agg(
        *[_LOCAL[kind](F.col(f"_in_{name}")).alias(f"_tot_{name}") for name, (kind, _) in measures.items()])
    earlier = Window.partitionBy(_KEY).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_RANGE, _KEY, F.count(F.lit(1)).over(earlier).alias("_earlier"),
                            *[_FOLD[kind](F.col(f"_tot_{name}")).over(earlier).alias(f"_off_{name}")
                              for name, (kind, _) in measures.items()])
    # Ranges are contiguous in (key, order): only the first key of a range can
    # have rows in earlier ranges, so at most one offset row per range remains
    # - a bound that makes the broadcast safe however many keys there are.
    offsets = F.broadcast(offsets.where(F.col("_earlier") > 0).drop("_earlier"))
    joined = local.join(offsets, [_RANGE, _KEY], "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         *[_combine(kind, F.col(f"_loc_{name}"), F.col(f"_off_{name}")).alias(name)
                           for name, (kind, _) in measures.items()])


def position_in_order(df: DataFrame, order_by: Sequence[Column | str], name: str,
                      partition_by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order,
    over the whole table or within each ``partition_by`` key."""
    if partition_by:
        return running_aggregates(df, order_by, {name: ("count", F.lit(1))}, partition_by, buckets)
    return _table_position(df, order_by, name, buckets)


def _table_position(df: DataFrame, order_by: Sequence[Column | str], name: str,
                    buckets: int | None) -> DataFrame:
    """Whole-table positions with a single shuffle.

    After range partitioning, each range is sorted in place and every row
    takes its index within the range from ``monotonically_increasing_id``,
    which numbers a partition's rows consecutively in output order.  The
    frozen result then needs only one offset per range - the rows of all
    earlier ranges - a table bounded by the number of ranges and broadcast.
    """
    spark = df.sparkSession
    n_ranges = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [_sort_column(c) for c in order_by] + [F.col(_TIE).asc()]
    tagged = df.select("*", F.monotonically_increasing_id().alias(_TIE))
    ranged = (tagged.repartitionByRange(n_ranges, *sort_cols).sortWithinPartitions(*sort_cols)
              .select(*[F.col(c) for c in df.columns], F.spark_partition_id().alias(_RANGE),
                      F.monotonically_increasing_id().alias("_seq_index")))
    frozen = freeze(ranged, "position")
    starts = frozen.groupBy(_RANGE).agg(F.min("_seq_index").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(_RANGE, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    # One row per range: bounded by the number of ranges, safe to broadcast.
    joined = frozen.join(F.broadcast(starts), _RANGE)
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col("_seq_index") - F.col("_first") + F.col("_before") + 1).alias(name))
