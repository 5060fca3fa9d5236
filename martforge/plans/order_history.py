"""Order histories: positions, ranks and running purchase statistics in date
order, per buyer and over the whole order table.

Order rows are counted per date and block of order numbers first.  Running totals
of those counts say how many rows come before each block, so a window has to
number the rows of one block only: neither the whole table nor the walk-in card's
whole history ever meets in one task.  The running statistics are defined per date
(same-day orders share them), so they are computed over one row per (buyer, day)
and joined back to the orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.money import ratio
from martforge.operators.grouping import spread_by
from martforge.sources.tables import read_table

#: Order numbers that differ only in their last 16 bits form a block.
BLOCK_BITS = 16


def _by_date() -> list[F.Column]:
    return [F.col("order_date").asc_nulls_first()]


def _attach(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` of the ``per_key`` row whose keys are equal (NULL-safe)."""
    left, right = rows.alias("l"), per_key.alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return left.join(right, cond, "left").select("l.*", *[F.col(f"r.{c}") for c in columns])


def _ranked(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """``rows`` with their ``rownumber`` (by date, then order number), ``rnk`` and
    ``dense_rnk`` (by date), undated rows first.

    Blocks follow from the order numbers alone, so a recomputed task counts and
    numbers the same rows and nothing has to be stored between the two passes.
    Keys are structs, in which NULLs equal each other.
    """
    keyed = rows.withColumn("_day", F.struct(*partition_by, "order_date")).withColumn(
        "_block", F.struct("_day", F.shiftright("order_no", BLOCK_BITS).alias("block"))).drop("_day")
    blocks = keyed.groupBy("_block").agg(F.count(F.lit(1)).alias("_n")).withColumn("_day", F.col("_block._day"))
    # one row per calendar day in each partition, however many orders there are
    by_date = (Window.partitionBy(*[F.col(f"_day.{c}") for c in partition_by])
               .orderBy(F.col("_day.order_date").asc_nulls_first()))
    through = F.sum("_n").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = blocks.groupBy("_day").agg(F.sum("_n").alias("_n")).select(
        "_day", (through - F.col("_n") + 1).alias("rnk"), F.row_number().over(by_date).alias("dense_rnk"))
    earlier = (Window.partitionBy("_day").orderBy(F.col("_block.block").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (blocks.select("_day", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
              .join(days, "_day")
              .select("_block", "rnk", "dense_rnk", (F.col("rnk") - 1 + F.col("_earlier")).alias("_before")))
    in_block = Window.partitionBy("_block").orderBy(F.col("order_no").asc_nulls_first())
    return keyed.join(starts, "_block").select(
        *rows.columns, (F.row_number().over(in_block) + F.col("_before")).alias("rownumber"), "rnk", "dense_rnk")


def order_number_gaps(orders: DataFrame) -> DataFrame:
    """Each order row's position in date order (undated first, ties by order
    number) and ``gap = order_no - rownumber``; a change in ``gap`` between
    neighbours marks a skipped or late-keyed number."""
    return _ranked(orders.select("order_no", "order_date")).select(
        "order_no", "order_date", "rownumber", (F.col("order_no") - F.col("rownumber")).alias("gap"))


def global_order_ranks(orders: DataFrame) -> DataFrame:
    """Row number, rank and dense rank of every order row by date over the
    whole table."""
    ranked = _ranked(orders.select("order_no", "order_date"))
    return ranked.select("order_no", "order_date", "rownumber", F.col("rnk").cast("bigint").alias("rnk"),
                         F.col("dense_rnk").cast("bigint").alias("dense_rnk"))


def member_order_ranks(orders: DataFrame) -> DataFrame:
    """Row number, rank and dense rank of each order row within its buyer's
    history by date (a NULL buyer is one history)."""
    ranked = _ranked(orders.select("mem_no", "order_no", "order_date"), ["mem_no"])
    return ranked.select("mem_no", "order_no", "order_date", F.col("rownumber").cast("int").alias("rownumber"),
                         F.col("rnk").cast("int").alias("rnk"), F.col("dense_rnk").cast("int").alias("dense_rnk"))


def member_running_stats(orders: DataFrame) -> DataFrame:
    """Each order row with its buyer's running count, sum, mean, maximum and
    minimum of amounts over every order dated on or before its date (orders of
    the same day, and all undated orders, share one value).

    Amounts are first reduced to one row per (buyer, day), which bounds each
    buyer's window by the number of calendar days; the running values are
    then joined back to the order rows.
    """
    per_day = spread_by(orders, "mem_no", "order_date").groupBy("mem_no", "order_date").agg(
        F.count("sales_amt").alias("_count"), F.sum("sales_amt").alias("_sum"),
        F.max("sales_amt").alias("_max"), F.min("sales_amt").alias("_min"))
    upto = (Window.partitionBy("mem_no").orderBy(*_by_date())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = per_day.select(
        "mem_no", "order_date", F.sum("_count").over(upto).alias("running_count"),
        F.sum("_sum").over(upto).alias("running_sum"), F.max("_max").over(upto).alias("running_max"),
        F.min("_min").over(upto).alias("running_min"))
    stats = ["running_count", "running_sum", "running_max", "running_min"]
    joined = _attach(orders.select("mem_no", "order_no", "order_date", "sales_amt"), running,
                     ["mem_no", "order_date"], stats)
    return joined.select(
        "mem_no", "order_no", "order_date", "sales_amt",
        F.col("running_count").cast("bigint").alias("running_count"),
        F.col("running_sum").cast("decimal(28,2)").alias("running_sum"),
        ratio(F.col("running_sum"), F.col("running_count")).alias("running_avg"),
        F.col("running_max").cast("decimal(18,2)").alias("running_max"),
        F.col("running_min").cast("decimal(18,2)").alias("running_min"))


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def run_order_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    return order_number_gaps(_orders(spark, root))


def run_global_order_ranks(spark: SparkSession, root: str) -> DataFrame:
    return global_order_ranks(_orders(spark, root))


def run_member_order_ranks(spark: SparkSession, root: str) -> DataFrame:
    return member_order_ranks(_orders(spark, root))


def run_member_running_stats(spark: SparkSession, root: str) -> DataFrame:
    return member_running_stats(_orders(spark, root))


ORDER_NUMBER_GAPS_SQL = """
SELECT order_no, order_date, rownumber, order_no - rownumber AS gap FROM (
  SELECT order_no, order_date,
         ROW_NUMBER() OVER (ORDER BY order_date ASC NULLS FIRST, order_no ASC) AS rownumber
  FROM shop_orders)
"""

GLOBAL_ORDER_RANKS_SQL = """
SELECT order_no, order_date,
       ROW_NUMBER() OVER (ORDER BY order_date ASC NULLS FIRST, order_no ASC) AS rownumber,
       RANK() OVER (ORDER BY order_date ASC NULLS FIRST) AS rnk,
       DENSE_RANK() OVER (ORDER BY order_date ASC NULLS FIRST) AS dense_rnk
FROM shop_orders
"""

MEMBER_ORDER_RANKS_SQL = """
SELECT mem_no, order_no, order_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY mem_no ORDER BY order_date ASC NULLS FIRST, order_no ASC) AS INT)
         AS rownumber,
       CAST(RANK() OVER (PARTITION BY mem_no ORDER BY order_date ASC NULLS FIRST) AS INT) AS rnk,
       CAST(DENSE_RANK() OVER (PARTITION BY mem_no ORDER BY order_date ASC NULLS FIRST) AS INT) AS dense_rnk
FROM shop_orders
"""

MEMBER_RUNNING_STATS_SQL = """
SELECT mem_no, order_no, order_date, sales_amt,
       COUNT(sales_amt) OVER w AS running_count,
       CAST(SUM(sales_amt) OVER w AS DECIMAL(28,2)) AS running_sum,
       CAST(SUM(sales_amt) OVER w AS DOUBLE) / NULLIF(COUNT(sales_amt) OVER w, 0) AS running_avg,
       MAX(sales_amt) OVER w AS running_max,
       MIN(sales_amt) OVER w AS running_min
FROM shop_orders
WINDOW w AS (PARTITION BY mem_no ORDER BY order_date ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
